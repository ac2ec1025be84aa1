"""Batch and streaming analytics for wearable activity and sleep data, built on PySpark."""

__version__ = "0.1.0"
