"""Data quality tests and audits. Each returns its violations, so an empty result means the check passed."""
