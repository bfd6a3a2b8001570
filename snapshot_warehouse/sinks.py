"""Versioned table folders with an all-or-nothing publish.

Each write goes to a fresh version folder ``<root>/v=<n>``; several tables of
one step share that folder.  A version becomes visible only when its
``_PUBLISHED`` marker exists, so readers never see half a step, and a failed
step leaves the previous version current.  Paths go through Hadoop's
FileSystem API, so they work on any store Spark can write to.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the store that its address, or the cluster's default, names."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and change time in milliseconds of all files at or below ``path``."""
    fs, p, _ = _fs(spark, path)
    found, folders = [], [p]
    while folders:
        # A plain listing: one with block locations also asks for each file's owner, which takes a process per file on a local disk.
        for f in fs.listStatus(folders.pop()):
            if f.isDirectory():
                folders.append(f.getPath())
            else:
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and change times of all files at or below ``path``."""
    return "|".join(":".join(map(str, f)) for f in list_files(spark, path))


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the latest published version under ``root``, or None."""
    v = _versions(spark, root)
    return f"{root}/v={v[-1]}" if v else None


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of all published versions under ``root``, oldest first."""
    return [f"{root}/v={v}" for v in _versions(spark, root)]


def new_version(spark: SparkSession, root: str) -> str:
    """A fresh, unpublished version folder under ``root``."""
    last = max(_versions(spark, root) + [0])
    return f"{root}/v={max(last + 1, int(time.time() * 1000))}"


def publish(spark: SparkSession, version_path: str) -> None:
    """Make a fully written version visible."""
    fs, p, jvm = _fs(spark, version_path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table of the latest published version, or None when nothing is published."""
    v = current_version(spark, root)
    return spark.read.parquet(f"{v}/{table}") if v else None


def write_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                 partition_by: dict[str, list[str]] | None = None) -> str:
    """Write every table into one new version and publish it as a single step."""
    v = new_version(spark, root)
    for name, df in tables.items():
        w = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            w = w.partitionBy(*cols)
        w.parquet(f"{v}/{name}")
    publish(spark, v)
    return v
