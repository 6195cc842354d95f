"""Spark jobs for fleet failure risk, demand forecasting and carrier risk."""

__version__ = "0.1.0"
