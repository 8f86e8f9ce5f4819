"""Package download analytics on Spark: from raw index logs to weekly metrics, charts and open data."""

__version__ = "0.1.0"
