"""Cleaning, loading and reporting of monthly housing-market extracts on Apache Spark."""

__version__ = "0.1.0"
