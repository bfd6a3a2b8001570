"""Mixing sources to target weights.

The words of each source, laid end to end, are packed into blocks of fixed
length.  Every output shard draws how many of its slots each source fills; a
source's slots run through pseudorandom permutations of its block numbers, one
permutation per pass over the source, and slots meet their text by joining on
the block number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from .arrays import mix

WORD = r"[^\x20\x09-\x0D]+"
#: Words of one source are added up within so many buckets before the buckets' offsets are added.
BUCKETS = 4096


def share_out(sizes: list[int], weights: list[float], max_passes: float = 3) -> list[float]:
    """Split the sum of sizes by weight; a share above max_passes times its size is cut to that and the
    excess shared by weight among the others, until none is above."""
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    target, free = np.zeros(len(size)), np.ones(len(size), dtype=bool)
    while free.any():
        left = size.sum() - target[~free].sum()
        target[free] = left * weight[free] / weight[free].sum()
        over = free & (target > max_passes * size)
        if not over.any():
            break
        target[over] = max_passes * size[over]
        free &= ~over
    return target.tolist()


def draw_shards(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """[shard, source] numbers of slots: multinomial draws over the slots left, clipped to them, so that
    every source gets exactly its slots in the end."""
    rng, left, out = np.random.default_rng(seed), slots.astype(np.int64), []
    for k in range(shards):
        room = int(left.sum()) // (shards - k)
        got = np.zeros_like(left)
        while (lack := room - int(got.sum())) > 0:
            rest = left - got
            got += np.minimum(rng.multinomial(lack, rest / rest.sum()), rest)
        out.append(got)
        left = left - got
    return np.array(out).reshape(shards, len(slots))


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index in the pseudorandom permutation of range(n) that key names.

    A four-round Feistel network permutes the next even power of two; values beyond n go through it again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        v, h, m, k = out[todo], half[todo], low[todo], key.astype(np.uint64)[todo]
        a, b = v >> h, v & m
        for r in range(4):
            a, b = b, a ^ (mix(b + k + np.uint64(r)) & m)
        out[todo] = (a << h) | b
        todo = out >= n.astype(np.uint64)
    return out.astype(np.int64)


def _blocks_of_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        i, n = b["slot"].to_numpy(), b["n_blocks"].to_numpy()
        turn = i // n
        key = mix((b["source_no"].to_numpy() * 1_000_003 + turn).astype(np.uint64) + b["seed"].to_numpy().astype(np.uint64))
        yield pd.DataFrame({"shard": b["shard"], "source_no": b["source_no"], "slot": i, "block": permuted(i % n, n, key)})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3, block_words: int = 128,
                shards: int = 256, seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, text, source) so that sources fill shares of the total number of words.

    Sources in code-point order, null last, take the weights in turn.  Returns
    three tables: the documents (doc_id, source, size, source_size, target,
    source_no, start), the pieces that make up each block (source_no, block,
    doc_id, row, from_word, n_words), and the mix (shard, source_no, slot,
    block).  Equal inputs and parameters give equal mixes.  A null text has no
    words and is never taken; repeated rows are documents of their own.  The
    driver holds one row per source and shard, never one per document.
    """
    spark = docs.sparkSession
    sized = store(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                              F.xxhash64("doc_id", "text").alias("mark")), "sized")
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_passes)
    n_blocks = np.array([-(-s // block_words) for s in sizes], dtype=np.int64)
    whole = np.array([int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)], dtype=np.int64)
    part = np.array([round((t - w * s) / block_words) for t, w, s in zip(targets, whole, sizes, strict=True)], dtype=np.int64)
    slots = np.minimum(whole * n_blocks + np.minimum(part, n_blocks), max_passes * n_blocks)

    sources = spark.createDataFrame([(r[0], i, r[1], t) for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
                                    "name string, source_no int, source_size bigint, target double")
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["name"])).drop("name").withColumn(
        "bucket", F.pmod("mark", F.lit(BUCKETS)))
    before = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", (F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")).alias("offset")))
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    documents = (placed.withColumn("upto", F.sum("size").over(in_bucket)).withColumn("row", F.row_number().over(in_bucket))
                 .join(before, ["source_no", "bucket"]).withColumn("start", F.col("offset") + F.col("upto") - F.col("size")))
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    pieces = documents.where("size > 0").withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_no", "block", "doc_id", "bucket", "row", (begin - F.col("start")).alias("from_word"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - begin).alias("n_words"))

    counts = draw_shards(slots, shards, seed)
    firsts = np.cumsum(counts, axis=0) - counts
    drawn = [(k, s, int(firsts[k, s]), int(firsts[k, s] + counts[k, s]), int(n_blocks[s]), seed)
             for k, s in zip(*map(np.ndarray.tolist, np.nonzero(counts)), strict=True)]
    step = 1 << 16  # a draw is listed in stretches, so no row holds a long list
    mixed = (spark.createDataFrame(drawn, "shard int, source_no int, first bigint, last bigint, n_blocks bigint, seed bigint")
             .withColumn("first", F.explode(F.sequence("first", F.col("last") - 1, F.lit(step))))
             .repartition("shard", "first")
             .withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + step, "last") - 1)))
             .select("shard", "source_no", "slot", "n_blocks", "seed")
             .mapInPandas(_blocks_of_slots, "shard int, source_no int, slot bigint, block bigint"))
    return documents, pieces, mixed


def words_taken(documents: DataFrame, pieces: DataFrame, mixed: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes from it, repeats counted: doc_id, size, source_size, target, taken."""
    uses = mixed.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    key = ["source_no", "bucket", "row"]
    taken = pieces.join(uses, ["source_no", "block"]).groupBy(*key).agg(F.sum(F.col("uses") * F.col("n_words")).alias("taken"))
    return documents.join(taken, key, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
