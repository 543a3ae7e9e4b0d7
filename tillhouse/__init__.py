"""Tillhouse: a retail data warehouse on Spark, from raw extracts to a tested star schema and its reports."""

__version__ = "0.1.0"
