"""Demand forecasts and stock recommendations per SKU and distribution center."""
