"""A Spark sales warehouse that loads raw files into a star schema with customer history."""

__version__ = "0.1.0"
