"""DataFrame operators that are independent of job files and specific tables."""
