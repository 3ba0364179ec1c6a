"""Job-market analytics on Spark: ingest search results, maintain a posting store and report on it."""

__version__ = "0.1.0"
