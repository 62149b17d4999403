"""Credit-risk analytics on Spark: from raw loan records to scored applications."""

__version__ = "0.1.0"
