"""Order-book feed ingestion, running price statistics and text counts with PySpark."""

__version__ = "0.1.0"
