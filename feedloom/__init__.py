"""Ingest job-board feeds into a data lake and analyse them with PySpark."""

__version__ = "0.1.0"
