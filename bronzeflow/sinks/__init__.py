"""Sinks: the batch-published Parquet store and JDBC delivery."""
