"""Credit-risk analytics on Spark: loan portfolio ingestion, reporting, modeling and credit decisioning."""

__version__ = "0.1.0"
