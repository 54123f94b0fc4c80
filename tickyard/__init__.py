"""A Spark pipeline for market quotes: provider feeds, topics, a raw zone, a warehouse and analytics."""

__version__ = "0.1.0"
