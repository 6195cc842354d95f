"""Incremental jobs whose final tables match the batch result, regardless of late-arriving data."""
