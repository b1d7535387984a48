"""A fleet data warehouse on PySpark: file ingestion, change processing, reporting and analytics."""

__version__ = "0.1.0"
