"""Clickstream loading, session rollups and query-time funnels on PySpark."""

__version__ = "0.1.0"
