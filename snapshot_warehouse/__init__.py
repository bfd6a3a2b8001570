"""Snapshot warehouse: a Spark engine that turns periodic full-snapshot CSV feeds
into a validated staging table, a month dimension, a type-2 provider dimension,
a monthly fact table and business-key audit reports.

Every operator is a function from DataFrames to DataFrames; reads and writes
stay at the edges (``sources`` and ``plans``).
"""

__all__ = ["spec"]
