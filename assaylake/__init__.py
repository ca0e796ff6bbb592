"""Spark pipeline for laboratory results: CSV ingestion, warehousing and reporting."""

__version__ = "0.1.0"
