"""Validation, statistics and model evaluation for coded surveys with a binary outcome, on Spark."""

__version__ = "0.1.0"
