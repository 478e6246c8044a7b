"""Data sources and sinks: input tables, the lake, and scratch space."""
