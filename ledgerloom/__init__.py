"""Spark jobs that transform raw blockchain records into analytics tables."""

__version__ = "0.1.0"
