"""Column expressions: strict parsing, calendar arithmetic, headlines and canonical JSON."""
