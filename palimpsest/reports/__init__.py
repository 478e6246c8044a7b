"""Reports on the archive, version histories and revisions."""
