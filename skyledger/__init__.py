"""Ingest, store and analyse aircraft transponder (ADS-B) messages on Apache Spark."""

__version__ = "0.1.0"
