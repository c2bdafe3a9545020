"""Schemas, readers and the Parquet tables used to pass results between jobs."""
