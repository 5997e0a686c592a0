"""Data quality checks, gates and audits."""
