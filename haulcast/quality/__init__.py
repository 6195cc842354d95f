"""Data quality rules for landed snapshots, quarantine of violations, and audits of stored data."""
