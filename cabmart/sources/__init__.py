"""Readers and writers: landed CSV batches, API pages and Parquet tables."""
