"""Readers and writers: Parquet tables, the JSON message lake, images and CSV."""
