"""Batch and streaming jobs for record feeds, built on Spark's DataFrame API."""

__version__ = "0.1.0"
