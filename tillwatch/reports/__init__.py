"""Metrics for the operations, finance and executive dashboards."""
