"""Sluice: metadata-driven dependency checks for bronze-to-silver loads, built on PySpark."""

__version__ = "0.1.0"
