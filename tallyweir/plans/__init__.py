"""Batch jobs, grouped by domain. Each takes a SparkSession and the input data directory."""
