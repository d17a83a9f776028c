"""Jobs that train Spark ML models on the observations and evaluate them on later data."""
