"""Jobs that maintain the hourly and daily rollup tables."""
