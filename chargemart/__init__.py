"""A Spark data warehouse for insurance charges, from CSV ingestion to reports and models."""

__version__ = "0.2.0"
