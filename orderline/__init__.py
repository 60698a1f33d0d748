"""Retail order lines on Spark: ingest, validate, curate, load and report."""

__version__ = "0.1.0"
