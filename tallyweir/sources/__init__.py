"""Data sources and storage: input tables, stored tables and incremental loads."""
