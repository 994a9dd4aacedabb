"""Sales-order analytics on Spark: mart loads, data-quality rules and order reports."""

from martlet.sources.tables import Sources, read_sources

__all__ = ["Sources", "read_sources"]
