"""Readers and writers: parquet tables, landed pages, delimited files, file trees, images, archives."""
