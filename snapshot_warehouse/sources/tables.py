"""Loading the warehouse tables from a folder of Parquet files.

Every table is read lazily with ``spark.read.parquet`` so that Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..sinks import exists, fingerprint

TABLES = ("feed_files", "return_rows", "provider_dim", "month_dim")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One warehouse table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass
class Warehouse:
    """The four input tables of a feed: delivery log, landed lines and the two dimensions."""

    feed_files: DataFrame
    return_rows: DataFrame
    provider_dim: DataFrame | None = None
    month_dim: DataFrame | None = None
    #: Tells these lines and files from any other state of the same folder.
    source: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        def opt(name: str) -> DataFrame | None:
            path = table_path(tables_dir, name)
            return spark.read.parquet(path) if exists(spark, path) else None

        return cls(
            feed_files=read_table(spark, tables_dir, "feed_files"),
            return_rows=read_table(spark, tables_dir, "return_rows"),
            provider_dim=opt("provider_dim"),
            month_dim=opt("month_dim"),
            source="|".join(fingerprint(spark, table_path(tables_dir, t)) for t in ("feed_files", "return_rows")),
        )
