"""Diagnostics, table maintenance and replication for database server fleets, on Apache Spark."""

__version__ = "0.1.0"
