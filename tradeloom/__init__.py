"""Trade-network analytics on Apache Spark: price ladders, stored graphs and rising-price loops."""

__version__ = "0.1.0"
