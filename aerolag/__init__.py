"""Flight delay analytics on Spark: from raw flights and weather to evaluated predictions."""

__version__ = "0.1.0"
