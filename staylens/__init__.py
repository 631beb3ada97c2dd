"""Investment analytics for short-term rental markets, on Spark."""

__version__ = "0.1.0"
