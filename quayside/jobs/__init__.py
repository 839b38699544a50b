"""Batch jobs that ingest raw files, write outputs or maintain tables."""
