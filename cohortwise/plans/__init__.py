"""Queries and jobs over the health survey tables; each takes a SparkSession and data directory."""
