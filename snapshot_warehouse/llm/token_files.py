"""Token counts of the documents in flat token files.

A flat file is nothing but token numbers, with an end-of-document number after
each document and no index.  Files are read in blocks by many tasks; each block
searches its numbers for the separator in one vectorised comparison, and a
prefix scan over the blocks of a file joins the documents that cross a border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import store


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a path or address, as Spark writes them (file:/a/b has one slash)."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def token_counts(spark: SparkSession, folder: str, separator: int, dtype: str = "uint16", block_tokens: int = 1 << 22) -> DataFrame:
    """One row per document in the files of ``folder``: path, doc_index from 0, first_token, n_tokens.

    The separator isn't counted, and two in a row hold an empty document.
    Tokens after a file's last separator are a document too; an empty file has
    none.  A file whose length isn't a whole number of tokens is refused.  All
    memory is bounded by block_tokens, however long a file or document is.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length")
    blocks = (files.where("length > 0")
              .withColumn("length", F.when(F.col("length") % width == 0, F.col("length") / width)
                          .otherwise(F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path"))).cast("bigint"))
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_tokens)))))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, length, start in b[["path", "length", "start"]].itertuples(index=False):
                system, inner = open_path(path)
                with system.open_input_file(inner) as f:
                    f.seek(start * width)
                    tokens = np.frombuffer(f.read(min(block_tokens, length - start) * width), dtype=dtype)
                ends = np.flatnonzero(tokens == separator) + start
                yield pd.DataFrame({"path": [path], "length": [length], "start": [start], "found": [len(ends)],
                                    "last_end": [ends[-1] if len(ends) else -1], "ends": [ends]})

    scanned = store(blocks.repartition("path", "start").mapInPandas(
        scan, "path string, length bigint, start bigint, found bigint, last_end bigint, ends array<bigint>"), "separators")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "start", F.coalesce(F.sum("found").over(before), F.lit(0)).alias("docs_before"),
                             F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("end_before"))
    # The last block also ends the document that no separator ends.
    last = F.col("start") + block_tokens >= F.col("length")
    open_end = last & (F.greatest("last_end", "end_before") < F.col("length") - 1)
    ends = F.when(open_end, F.concat("ends", F.array("length"))).otherwise(F.col("ends"))
    return (scanned.join(carried, ["path", "start"]).withColumn("ends", ends)
            .select("path", "docs_before", F.posexplode(F.arrays_zip(
                F.concat(F.array("end_before"), F.slice("ends", F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0)))).alias("a"),
                F.col("ends").alias("b"))).alias("i", "doc"))
            .where("doc.b IS NOT NULL")
            .select("path", (F.col("docs_before") + F.col("i")).alias("doc_index"), (F.col("doc.a") + 1).alias("first_token"),
                    (F.col("doc.b") - F.col("doc.a") - 1).alias("n_tokens")))
