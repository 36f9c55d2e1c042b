"""Batch jobs that ingest source files or maintain stored tables, and publish their outputs."""
