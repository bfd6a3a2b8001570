"""Near duplicates: an exact join of word-shingle sets on their Jaccard similarity.

Each shingle is XORed into one word of a sketch.  A shingle that only one of
two documents has changes one word at most, so the number of differing words
is a lower bound of the symmetric difference of the sets.  Where d differences
are allowed, two sketches of d + 1 + s words agree in s + 1 words at least
(pigeonhole), and so in one of the d + 1 words that come first in any common
order.  Documents are joined on these words within bands of similar size.  A
finer sketch of single bits, with the same lower bound, rules out most of those
that meet but differ too much; the rest is verified on the texts.  No link is
missed, and none is guessed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import store
from .arrays import mix, shingles

#: Sets that a task remembers to sketch a much-copied text only once.
REMEMBERED = 100_000
#: Large groups are compared in blocks of this many documents.
BLOCK = 512


def sketch_words(found: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set of shingle hashes: the sketch words that documents as similar as percent share.

    Sizes fall into bands whose bounds grow by the largest ratio that allows a
    link, so partners are in the same or in neighbouring bands.  A document
    gives words for its own band and, as the larger partner, for the one below.
    Words that gather many shingles come first: empty and nearly empty ones,
    which unrelated documents share, are left out as far as the spare words go.
    """
    ratio = math.log(100 / percent) + 1e-9
    own = int(math.log(len(found)) / ratio)
    keys = []
    for band in range(max(0, own - 1), own + 1):
        allowed = int((100 - percent) / percent * math.exp((band + 1) * ratio) + 1e-6)
        width = allowed + 1 + (allowed + 1) // 4
        salted = mix(found + np.uint64(band))
        place = (salted % np.uint64(width)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        filled, first, held = np.unique(place[order], return_index=True, return_counts=True)
        word, count = np.zeros(width, dtype=np.uint64), np.zeros(width, dtype=np.int64)
        word[filled], count[filled] = np.bitwise_xor.reduceat(salted[order], first), held
        word = mix(word + mix(np.arange(width, dtype=np.uint64) + np.uint64(band << 32)))
        keys.append(word[np.lexsort((word, -count))[: allowed + 1]])
    return np.concatenate(keys)


def bit_sketch(found: np.ndarray) -> bytes:
    """Parity bits of the set: each shingle flips one of eight bits or more per shingle, 8192 at most."""
    bits = 1 << min(13, max(6, (8 * len(found) - 1).bit_length()))
    flips = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def differing_bits(one: list[bytes]) -> np.ndarray:
    """[i, j]: in how many bits the sketches of i and j differ; their sets differ in as many shingles at least."""
    width = min(map(len, one))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint64).reshape(-1, width // 8)) for x in one])
    out = np.empty((len(one), len(one)), dtype=np.int64)
    for i, row in enumerate(folded):  # a wide sketch folds into a narrow one: bits that meet are XORed
        out[i] = np.bitwise_count(folded ^ row).sum(axis=1)
    return out


def _possible(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the fine sketches don't rule out, so that few texts are moved for nothing."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            differ = np.array([differing_bits([x, y])[0, 1] for x, y in zip(p["bits_a"], p["bits_b"], strict=True)], dtype=np.int64)
            yield p.loc[differ * (100 + percent) <= (100 - percent) * (p["size_a"] + p["size_b"]), ["a", "b"]]

    side = lambda c: bits.select(F.col("a").alias(c), F.col("size").alias(f"size_{c}"), F.col("bits").alias(f"bits_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a bigint, b bigint")


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are as similar as percent.  Only the texts in question are moved."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            keep = []
            for one, other in zip(p["text_a"], p["text_b"], strict=True):
                x, y = shingles(one, words), shingles(other, words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield p.loc[keep, ["a", "b"]]

    asked = store(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "asked")
    texts = store(docs.join(asked, "doc_id").dropDuplicates(["doc_id"]), "texts")
    text = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return store(pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
                 .mapInPandas(verify, "a bigint, b bigint"), "links")


def _still_apart(groups: DataFrame, bits: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (c, a, b) of different components c within a group of rows (key, a, c) that may be linked.

    With closest, each component gives one pair: that of the foreign document
    which differs least from one of its own.  Groups are cut in blocks, and each
    pair of blocks is compared by itself, so a task holds two blocks at most.
    Blocks of a group's largest component meet those of the others only, so a
    family that is joined already costs no more than its size.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [np.empty((0, 4), dtype=np.int64)]
            for rows in b["rows"]:
                a, c, size = (np.array([r[k] for r in rows], dtype=np.int64) for k in ("a", "c", "size"))
                bits = differing_bits([r["bits"] for r in rows])
                maybe = bits * (100 + percent) <= (100 - percent) * (size[:, None] + size)
                i, j = np.nonzero(maybe & (c[:, None] != c) & (closest | (a[:, None] > a)))
                if closest:
                    order = np.lexsort((np.minimum(a[i], a[j]), np.maximum(a[i], a[j]), bits[i, j], c[i]))
                    first = order[np.append(True, np.diff(c[i][order]) != 0)[: len(order)]]
                    i, j = i[first], j[first]
                found.append(np.column_stack([c[i] if closest else np.zeros_like(i), bits[i, j], np.maximum(a[i], a[j]), np.minimum(a[i], a[j])]))
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["c", "differ", "a", "b"])

    blocks = (groups.groupBy("key", "c").agg(F.count("*").alias("n")).groupBy("key")
              .agg(F.max(F.struct("n", "c")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
              .select("key", F.col("main.c").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("inner"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("outer")))
    joined, place = F.col("c") == F.col("main"), F.xxhash64("a")
    pairs = (groups.join(blocks, "key").join(bits, "a")
             .withColumn("mine", F.when(joined, F.pmod(place, "inner")).otherwise(F.col("inner") + F.pmod(place, "outer")))
             .withColumn("other", F.explode(F.sequence(F.when(joined, F.col("inner")).otherwise(F.lit(0).cast("bigint")), F.col("inner") + F.col("outer") - 1)))
             .groupBy("key", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"))
             .agg(F.collect_list(F.struct("a", "c", "size", "bits")).alias("rows"))
             .select("rows").mapInPandas(compare, "c bigint, differ bigint, a bigint, b bigint"))
    if closest:
        pairs = pairs.groupBy("c").agg(F.min(F.struct("differ", "a", "b")).alias("pair")).select("c", "pair.*")
    return pairs.select("c", "a", "b").distinct()


def _in_largest_group(groups: DataFrame) -> DataFrame:
    """The rows (key, a, c) of each document's largest group."""
    sizes = groups.groupBy("key").agg(F.count("*").alias("n"))
    return groups.join(sizes, "key").groupBy("a", "c").agg(F.max(F.struct("n", "key")).alias("group")).select("group.key", "a", "c")


def _sketched(known: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sets (doc_id, n_shingles, same), join keys (key, a) and fine sketches (a, size, bits); same and a are the least doc_id with an equal set."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for b in batches:
            key, doc, size, bits = [], [], [], []
            for doc_id, text in zip(b["doc_id"].tolist(), b["text"], strict=True):
                found = shingles(text, words)
                whole = mix(np.array([found.sum(dtype=np.uint64) + np.uint64(len(found))]))  # stands for the whole set
                rest = found[:0]
                if len(found) and whole[0] not in seen:
                    rest = sketch_words(found, percent)
                    if len(seen) < REMEMBERED:
                        seen.add(whole[0])
                key += [whole, rest]
                doc.append(np.full(len(rest) + 1, doc_id, dtype=np.int64))
                size.append(np.append(len(found), np.full(len(rest), -1)))
                bits += [bit_sketch(found) if len(rest) else None] + [None] * len(rest)
            yield pd.DataFrame({"key": np.concatenate(key).view(np.int64), "doc_id": np.concatenate(doc), "size": np.concatenate(size), "bits": bits})

    group = Window.partitionBy("key", F.col("size") >= 0)
    met = store(known.mapInPandas(sketch, "key bigint, doc_id bigint, size bigint, bits binary")
                .withColumns({"least": F.min("doc_id").over(group), "n": F.count("*").over(group)})
                .where("size >= 0 OR n > 1").drop("n"), "sketches")
    sets = met.where("size >= 0").select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("same"))
    member = store(met.where("size < 0").select("key", "doc_id").join(sets.select("doc_id", "same").distinct(), "doc_id")
                   .select("key", F.col("same").alias("a")).distinct(), "members")
    bits = met.where("bits IS NOT NULL").groupBy(F.col("least").alias("a")).agg(F.first("size").alias("size"), F.first("bits").alias("bits"))
    return sets, member, bits


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id bigint, text): doc_id, n_shingles, component_id.

    Two documents are linked when their sets of runs of ``words`` words share
    percent of their union or more; a text with fewer words is one run.
    component_id is the least doc_id that links lead to.  A null or blank text
    has no runs and no links.  Repeated rows share a component, and rows
    without doc_id get none.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sets, member, bits = _sketched(known, words, percent)
    # First each document is compared with the one that leads most of its groups; this joins most copies.
    leads = member.join(member.groupBy("key").agg(F.min("a").alias("b")), "key").where("a != b")
    first = leads.groupBy("a", "b").agg(F.count("*").alias("n")).groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    links = _verified(known, store(_possible(first, bits, percent), "pairs"), words, percent)
    # Then only documents that share a word and are still apart: each component is joined with the closest other one for
    # as long as that links most, which gathers a family however large it is, and then every pair that is left is compared.
    # Near copies share most of their groups, so at first each document is compared in its largest group only.  After that,
    # a component without a pair that may be linked has none later either, and is done with.
    largest, closest, apart = True, True, member
    while True:
        found = connected_components(links).withColumnRenamed("node", "a")
        apart = apart.join(found, "a", "left").select("key", "a", F.coalesce("component", "a").alias("c"))
        mixed = apart.groupBy("key").agg(F.min("c").alias("x"), F.max("c").alias("y")).where("x != y").select("key")
        apart = store(apart.join(mixed, "key"), "apart")
        pairs = store(_still_apart(_in_largest_group(apart) if largest else apart, bits, percent, closest), "pairs")
        new = _verified(known, pairs.select("a", "b").distinct(), words, percent)
        links = links.union(new)
        if not closest:
            break
        if largest:
            largest, apart = False, apart.select("key", "a")
        else:
            closest, apart = 2 * new.count() > pairs.count(), apart.join(pairs.select("c").distinct(), "c", "left_semi").select("key", "a")
    component = connected_components(links).withColumnRenamed("node", "same")
    return (docs.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("bigint").alias("n_shingles"), F.lit(None).cast("bigint").alias("component_id"))
            .union(sets.join(component, "same", "left").select("doc_id", "n_shingles", F.coalesce("component", "same"))))


def similar_pairs(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every link between different sets of runs of ``words`` words: a, b, with a > b.

    Documents with equal sets are represented by the one with the least doc_id.
    Unlike near_duplicates, which stops at what connects the components, this
    verifies all pairs that may be linked, whose number can grow with the square
    of a family of near copies.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    _, member, bits = _sketched(known, words, percent)
    pairs = store(_still_apart(member.withColumn("c", F.col("a")), bits, percent, closest=False), "pairs")
    return _verified(known, pairs.select("a", "b"), words, percent)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the least doc_id; rows without doc_id stay."""
    found = near_duplicates(docs, words, percent)
    return docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
