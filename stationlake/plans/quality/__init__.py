"""Data quality jobs that detect invalid rows, faulty sensors and inactive stations."""
