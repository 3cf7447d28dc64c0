"""A PySpark football data warehouse that builds a star schema and reports from CSV feeds."""

__version__ = "0.1.0"
