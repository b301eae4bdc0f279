"""PySpark batch and streaming analytics for online service data."""
