"""Transformations from raw snapshots to the staging, silver and gold tables."""
