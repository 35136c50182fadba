"""A daily stock price warehouse on Spark: ingestion, dimensional marts, data quality tests and analytics."""

__version__ = "0.1.0"
