"""Counts of number pairs in dense vectors, addressed by a minimal perfect hash.

Distinct keys are dealt into shards of bounded size.  Each shard has a hash
function that sends its n keys to the slots 0 to n - 1: keys are thrown into
twice as many places, those alone in theirs keep it, and the others go on to
the next level; a key's slot is the number of places taken before its own.
Counts are then plain vectors, summed over a tree, and a slot's stored key tells
a known key from an unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, store
from .arrays import mix
from .token_files import open_path

#: Keys of a shard, about; rows that one task counts, about; vectors that one task adds up.
SHARD, LEAF, FAN = 1 << 17, 1 << 20, 16


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 48)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the levels, and which of their places are taken, for distinct keys."""
    sizes, taken = [], [np.zeros(0, dtype=bool)]
    while len(keys):
        sizes.append(2 * len(keys) + 1)
        at = _places(keys, len(sizes), sizes[-1])
        taken.append(np.bincount(at, minlength=sizes[-1]) == 1)
        keys = keys[~taken[-1][at]]
    return sizes, np.concatenate(taken)


class Slots:
    """The slots of one shard's keys."""

    def __init__(self, sizes: list[int], taken: np.ndarray, keys: np.ndarray | None = None):
        self.sizes, self.taken, self.keys = sizes, taken, keys
        self.before = np.cumsum(taken, dtype=np.int32) - taken

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for a key that isn't among the shard's."""
        out, open_, first = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            at = first + _places(keys[open_], level, size)
            found = self.taken[at]
            out[open_[found]] = self.before[at[found]]
            open_, first = open_[~found], first + size
        if self.keys is not None:
            out[self.keys[out] != keys] = -1
        return out


def _shard_row(folder: str, shard: int) -> dict:
    """The one row that a table written by shard holds for it."""
    system, inner = open_path(folder)
    file = next(f.path for f in system.get_file_info(fs.FileSelector(f"{inner}/shard={shard}")) if f.path.endswith(".parquet"))
    with system.open_input_file(file) as source:
        return pq.ParquetFile(source).read().to_pylist()[0]


@lru_cache(maxsize=64)
def _slots(folder: str, shard: int) -> Slots:
    row = _shard_row(f"{folder}/functions", shard)
    taken = np.unpackbits(np.frombuffer(row["taken"], dtype=np.uint8), count=sum(row["sizes"])).astype(bool)
    return Slots(row["sizes"], taken, np.frombuffer(row["keys"], dtype=np.int64))


@lru_cache(maxsize=64)
def _counts(folder: str, shard: int) -> np.ndarray:
    return np.frombuffer(_shard_row(f"{folder}/counts", shard)["counts"], dtype=np.int64)


def _shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)


@dataclass
class KeyCounts:
    """Counts kept in a shared folder; a task reads the shards it needs and keeps 64 of them at most."""

    folder: str
    shards: int

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key; 0 for unknown ones."""
        out, shard = np.zeros(len(keys), dtype=np.int64), _shards(keys, self.shards)
        for k in np.unique(shard).tolist():
            here = np.flatnonzero(shard == k)
            slot = _slots(self.folder, k).of(keys[here])
            out[here] = np.where(slot >= 0, _counts(self.folder, k)[slot], 0)
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        """All keys with their counts: key, n."""
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                for shard in b["shard"].tolist():
                    yield pd.DataFrame({"key": _slots(self.folder, shard).keys, "n": _counts(self.folder, shard)})

        return spark.read.schema("counts binary, shard int").parquet(f"{self.folder}/counts").select("shard").mapInPandas(rows, "key bigint, n bigint")


def count_keys(parts: DataFrame) -> KeyCounts:
    """Add up ``parts`` (key bigint, n bigint), in which a key may have many rows."""
    spark, folder = parts.sparkSession, scratch_path(parts.sparkSession, "key-counts")
    parts = store(parts, "counted")
    keys = store(parts.select("key").distinct(), "keys")
    shards = max(1, -(-keys.count() // SHARD))

    @F.pandas_udf("int")
    def shard(key: pd.Series) -> pd.Series:
        return pd.Series(_shards(key.to_numpy(), shards))

    def build(held: pd.DataFrame) -> pd.DataFrame:
        found = held["key"].to_numpy()
        sizes, taken = perfect_hash(found)
        by_slot = np.empty_like(found)
        by_slot[Slots(sizes, taken).of(found)] = found
        return pd.DataFrame({"shard": held["shard"][:1], "sizes": [sizes], "taken": [np.packbits(taken).tobytes()], "keys": [by_slot.tobytes()]})

    (keys.withColumn("shard", shard("key")).groupBy("shard").applyInPandas(build, "shard int, sizes array<bigint>, taken binary, keys binary")
     .write.partitionBy("shard").parquet(f"{folder}/functions"))

    def count(where: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = _slots(folder, int(where[0]))
        vector = np.zeros(len(slots.keys), dtype=np.int64)
        for b in batches:
            np.add.at(vector, slots.of(b["key"].to_numpy()), b["n"].to_numpy())
        yield pd.DataFrame({"shard": [where[0]], "node": [where[1]], "counts": [vector.tobytes()]})

    def add(where: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = sum(np.frombuffer(v, dtype=np.int64) for b in batches for v in b["counts"])
        yield pd.DataFrame({"shard": [where[0]], "node": [where[1]], "counts": [vector.tobytes()]})

    vector = "shard int, node int, counts binary"
    nodes = max(1, -(-parts.count() // (shards * LEAF)))
    vectors = (parts.withColumns({"shard": shard("key"), "node": F.pmod(F.monotonically_increasing_id(), F.lit(nodes)).cast("int")})
               .groupBy("shard", "node").applyInPandas(count, vector))
    while nodes > 1:
        nodes = -(-nodes // FAN)
        vectors = vectors.withColumn("node", F.pmod("node", F.lit(nodes))).groupBy("shard", "node").applyInPandas(add, vector)
    vectors.select("shard", "counts").write.partitionBy("shard").parquet(f"{folder}/counts")
    return KeyCounts(folder, shards)
