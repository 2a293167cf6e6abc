"""Spark SQL expressions shared by the operators."""
