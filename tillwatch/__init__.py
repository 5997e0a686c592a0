"""Payment-fraud data platform on Apache Spark: lake, warehouse, real-time scoring and reports."""

__version__ = "0.1.0"
