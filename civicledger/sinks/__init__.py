"""Sinks: published CSV tables with a kept previous version, snapshots, Parquet and JDBC."""

from civicledger.sinks.database import write_jdbc

__all__ = [
           "write_jdbc"]
