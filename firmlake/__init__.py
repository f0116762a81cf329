"""Spark jobs that turn the monthly dumps of a company registry into analysis-ready tables."""

__version__ = "0.1.0"
