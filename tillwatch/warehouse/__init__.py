"""The star schema: fact loads, dimensions and materialized views for dashboards."""
