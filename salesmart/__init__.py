"""PySpark sales analytics: raw order lines to a star-schema warehouse and the
period reports, audits, streams and models built on it."""

from salesmart.schema import Star

__all__ = ["Star"]
