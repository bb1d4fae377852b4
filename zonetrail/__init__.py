"""Spark-based location marts, analytics and models for a social network's event log."""

__version__ = "0.1.0"
