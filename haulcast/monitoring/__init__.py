"""Monitoring for feature drift, prediction distributions and fleet profiles."""
