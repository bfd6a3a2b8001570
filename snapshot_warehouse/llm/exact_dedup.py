"""Exact deduplication by skew-safe combining, in DataFrame operations only.

Equal texts are merged in three steps: Spark's map-side aggregate merges the
copies each task holds, digest groups are then merged per salt, and the salt
winners are merged globally.  The whole text is part of the grouping key in
every step, so a digest alone never decides.  However many copies a text has,
no task receives more of them than one row per task and salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rows(docs: DataFrame, digest: Callable[[Column], Column], salts: int | None, *carried: Column | str) -> DataFrame:
    salts = salts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("_salt"), digest(text).alias("_digest"), text.alias("_text"), *carried)


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Rows with identical texts form a group; a null text counts as empty.  The
    largest doc_id of a group is its keep_id.  If that document itself is
    repeated, one of its rows is kept.  A null doc_id is smaller than any other.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = _rows(docs, digest, salts, "doc_id")
    salted = rows.groupBy("_digest", "_salt", "_text").agg(F.max("doc_id").alias("id"), F.count("*").alias("n"))
    merged = salted.groupBy("_digest", "_text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    # One narrow row per digest: where it has a single text, the digest stands for the whole text from here on.
    groups = store(merged.groupBy("_digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
                                                 F.sum("group_size").alias("group_size")), "copy-groups")
    members = rows.groupBy("doc_id", "_digest").agg(F.count("*").alias("rows"), F.first(F.lit(None).cast("string")).alias("sha"))
    found = members.join(groups.where("texts = 1"), "_digest")
    shared = groups.where("texts > 1").select("_digest")
    if not shared.isEmpty():  # different texts with one digest: their rows are told apart by text
        apart = rows.join(shared, "_digest", "left_semi")
        winners = apart.groupBy("_digest", "_text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        split = (apart.groupBy("doc_id", "_digest", "_text").agg(F.count("*").alias("rows"))
                 .join(winners, ["_digest", "_text"]).withColumn("sha", F.sha2("_text", 256)))
        found = found.select(*(cols := ["doc_id", "_digest", "rows", "sha", "keep_id", "group_size"])).union(split.select(*cols))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.coalesce("sha", F.lower(F.hex("_digest"))).alias("text_sha256")))


def drop_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each text, the row with the largest doc_id.

    The kept row's other columns travel with the merge, so nothing is joined back.
    """
    rest = [c for c in docs.columns if c != "text"]
    comparable = [F.col(f"`{c}`") for c in rest if "map<" not in dict(docs.dtypes)[c] and dict(docs.dtypes)[c] != "variant"]
    order = F.struct("doc_id", F.col("text").isNotNull(), *comparable)
    rows = _rows(
        docs, digest, salts, order.alias("_order"),
        F.struct(F.col("text").isNull().alias("_null"), *(F.col(f"`{c}`") for c in rest)).alias("_row"))
    best = lambda: (F.max_by("_row", "_order").alias("_row"), F.max("_order").alias("_order"))
    kept = rows.groupBy("_digest", "_salt", "_text").agg(*best()).groupBy("_digest", "_text").agg(*best())
    return kept.select(*(F.when(~F.col("_row._null"), F.col("_text")).alias("text") if c == "text"
                         else F.col(f"_row.`{c}`").alias(c) for c in docs.columns))
