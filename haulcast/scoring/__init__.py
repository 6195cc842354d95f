"""Compute and maintain the current failure score of each asset."""
