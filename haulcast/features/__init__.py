"""Versioned feature tables, data splits and numeric model input."""
