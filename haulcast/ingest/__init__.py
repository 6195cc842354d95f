"""Ingest CSV extracts into the landing table and the curated history."""
