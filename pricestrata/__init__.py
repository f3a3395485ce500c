"""Layered daily price data, return models and nightly grades on Apache Spark."""

__version__ = "0.1.0"
