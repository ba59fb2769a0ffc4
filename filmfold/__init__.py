"""Movie catalog analytics on Spark: build a catalog, then search, recommend and predict from it."""

__version__ = "0.1.0"
