"""Ingest, clean and analyse mobile app and ATM logs with Apache Spark."""

__version__ = "0.1.0"
