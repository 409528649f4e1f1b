"""Engagement analytics for content-card campaigns, built on PySpark."""

__version__ = "0.1.0"
