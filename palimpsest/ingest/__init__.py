"""Ingest landed API responses as validated, content-addressed snapshots."""
