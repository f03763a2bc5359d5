"""Readers and writers: folders of Parquet tables, landed API pages, rate-service logs and
live HTTP sources."""
