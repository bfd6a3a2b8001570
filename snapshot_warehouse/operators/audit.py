"""Business-key audit across each feed's consecutive snapshots.

For every feed, CSV snapshots are ordered by file name; each snapshot is
compared with the one before it, code by code.  Codes kept with a new name or
parent are renames; codes that left and entered with the same identity are
recodes (ambiguous when several share it); the rest are removals and
additions; removed codes that come back later are reappearances, flagged as
possible code reuse when their identity differs.

Plan shape: all pairs of all feeds are computed at once.  One window per feed
and code, in snapshot order, shows each row the code's row before and after it;
this gives the pairs and the returns in one shuffle, without a join between
snapshots.  Only entered and left codes (a small share) are shuffled by
identity for recode matching.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import spec
from ..functions.headers import role_position
from ..functions.text import identity_key
from ..session import send_if_short, store
from ..sources.files import csv_files


def resolve_headers(feed_files: DataFrame) -> DataFrame:
    """Per CSV file, the 1-based header positions of the code, name and parent columns.

    Pass one matches the stripped, lower-cased cell against the aliases; pass
    two compares with everything outside a-z and 0-9 removed.  The leftmost
    matching cell wins in each pass.  A file without a code column is skipped.
    """
    h = F.col("header")
    return (csv_files(feed_files)
            .select("file_id", "feed", "file_name",
                    role_position(h, "code").alias("code_pos"),
                    role_position(h, "name").alias("name_pos"),
                    role_position(h, "parent").alias("parent_pos"))
            .withColumn("skipped", F.col("code_pos").isNull()))


def audit_snapshots(feed_files: DataFrame) -> DataFrame:
    """Audited snapshots per feed: CSV files not skipped, numbered in name order.

    A skipped file leaves the sequence, so its neighbours become adjacent.
    The per-feed window is bounded by the feed's delivery calendar.
    """
    w = Window.partitionBy("feed").orderBy(F.col("file_name").cast("binary"), "file_id")
    return (resolve_headers(feed_files).filter(~F.col("skipped"))
            .select("feed", "file_id", "file_name",
                    F.col("name_pos").isNotNull().alias("has_name"),
                    F.col("parent_pos").isNotNull().alias("has_parent"),
                    (F.row_number().over(w) - 1).cast("int").alias("snap_idx"),
                    F.lag("file_name").over(w).alias("prev_file"),
                    F.lead("file_name").over(w).alias("next_file")))


def first_row_per_code(snapshots: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Per snapshot and exact code, the first line in file order with its resolved name and parent.

    ``min(struct(line_no, ...))`` picks the first line; the map-side partial
    aggregate collapses copies and repeated codes before the shuffle.
    """
    firsts = (return_rows.filter(F.col("org_code").isNotNull())
              .select("file_id", "org_code", "line_no", "org_name", "parent_org")
              .groupBy("file_id", "org_code")
              .agg(F.min(F.struct("line_no", "org_name", "parent_org")).alias("r")))
    s = store(snapshots.select("file_id", "feed", "file_name", "snap_idx", "prev_file", "next_file",
                               "has_name", "has_parent"), "snapshots")
    return (firsts.join(send_if_short(s), "file_id", "inner")
            .select("file_id", "feed", "file_name", "snap_idx", "prev_file", "next_file", "org_code",
                    F.col("r.line_no").alias("line_no"),
                    F.when(F.col("has_name"), F.col("r.org_name")).otherwise(F.lit("")).alias("org_name"),
                    F.when(F.col("has_parent"), F.col("r.parent_org")).otherwise(F.lit("")).alias("parent_org")))


def null_code_lines(snapshots: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Number of distinct lines with a null code in audited snapshots (they are left out)."""
    return (return_rows.filter(F.col("org_code").isNull()).select("file_id", "line_no")
            .join(snapshots.select("file_id"), "file_id", "left_semi")
            .agg(F.count_distinct("file_id", "line_no").alias("null_code_lines")))


def snapshot_pairs(presence: DataFrame) -> DataFrame:
    """Every adjacent snapshot pair and code present in either, with both sides' rows.

    Input is ``first_row_per_code``.  Output columns: feed, pair_idx,
    previous_month, current_month, org_code, prev and curr (struct of snap_idx,
    file_name, line_no, org_name, parent_org, name_key, parent_key; null when
    absent), and for a code that left, back: its row where it next returns.
    """
    row = F.struct("snap_idx", "file_name", "line_no", "org_name", "parent_org",
                   identity_key("org_name").alias("name_key"),
                   identity_key("parent_org").alias("parent_key"))
    w = Window.partitionBy("feed", "org_code").orderBy("snap_idx")
    rows = (presence.select("feed", "org_code", "snap_idx", "prev_file", "next_file", row.alias("row"))
            .withColumns({"before": F.lag("row").over(w), "after": F.lead("row").over(w)}))
    none = F.lit(None).cast(rows.schema["row"].dataType)
    idx = F.col("snap_idx")
    ends = F.struct(idx.alias("pair_idx"), F.col("prev_file").alias("previous_month"), F.col("row.file_name").alias("current_month"),
                    F.when(F.col("before.snap_idx") == idx - 1, F.col("before")).alias("prev"), F.col("row").alias("curr"), none.alias("back"))
    leaves = F.struct((idx + 1).alias("pair_idx"), F.col("row.file_name").alias("previous_month"), F.col("next_file").alias("current_month"),
                      F.col("row").alias("prev"), none.alias("curr"), F.col("after").alias("back"))
    stays = F.coalesce(F.col("after.snap_idx") == idx + 1, F.lit(False))
    pairs = F.array_compact(F.array(F.when(idx > 0, ends), F.when(F.col("next_file").isNotNull() & ~stays, leaves)))
    return rows.select("feed", "org_code", F.explode(pairs).alias("pair")).select("feed", "org_code", "pair.*")


def pair_flags(pairs: DataFrame) -> DataFrame:
    """The public form of ``snapshot_pairs``: presence flags per pair and code."""
    return pairs.select("feed", "previous_month", "current_month", "org_code",
                        F.col("prev").isNotNull().alias("in_prev"), F.col("curr").isNotNull().alias("in_curr"))


def pair_calendar(snapshots: DataFrame) -> DataFrame:
    """Every adjacent pair of audited snapshots, one row per pair."""
    return (snapshots.filter(F.col("snap_idx") > 0)
            .select("feed", F.col("snap_idx").alias("pair_idx"),
                    F.col("prev_file").alias("previous_month"), F.col("file_name").alias("current_month")))


def key_diff(pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per pair, the number of codes kept, entered and left; pairs without codes give zeros."""
    counts = pairs.groupBy("feed", "pair_idx").agg(
        F.count_if(F.col("prev").isNotNull() & F.col("curr").isNotNull()).alias("common"),
        F.count_if(F.col("prev").isNull()).alias("entered"),
        F.count_if(F.col("curr").isNull()).alias("left_codes"))
    return (calendar.join(counts, ["feed", "pair_idx"], "left")
            .select("feed", "previous_month", "current_month",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("common", "entered", "left_codes")]))


def renamed_or_reparented(pairs: DataFrame) -> DataFrame:
    """Codes kept across a pair whose identity changed: name, parent or both."""
    name_changed = F.col("prev.name_key") != F.col("curr.name_key")
    parent_changed = F.col("prev.parent_key") != F.col("curr.parent_key")
    status = (F.when(name_changed & parent_changed, F.lit(spec.STATUS_BOTH))
              .when(name_changed, F.lit(spec.STATUS_NAME))
              .otherwise(F.lit(spec.STATUS_PARENT)))
    return (pairs.filter(F.col("prev").isNotNull() & F.col("curr").isNotNull() & (name_changed | parent_changed))
            .select(status.alias("status"), "feed", "previous_month", "current_month", "org_code",
                    F.col("prev.org_name").alias("previous_org_name"),
                    F.col("curr.org_name").alias("current_org_name"),
                    F.col("prev.parent_org").alias("previous_parent_name"),
                    F.col("curr.parent_org").alias("current_parent_name")))


#: What the codes of one identity group share.
GROUP = ["feed", "pair_idx", "name_key", "parent_key", "alone"]


def identity_groups(pairs: DataFrame) -> DataFrame:
    """Entered and left codes with their identity group's side counts and file-order rank.

    The window is per (pair, identity): only codes that changed in one pair
    and share a name and parent meet there.  The all-blank identity never
    matches and can hold every code of a file without name and parent columns,
    so there each code is a group of its own.
    """
    left = F.col("curr").isNull()
    r = F.when(left, F.col("prev")).otherwise(F.col("curr"))
    blank = (F.col("name_key") == "") & (F.col("parent_key") == "")
    changes = (pairs.filter(F.col("prev").isNull() | F.col("curr").isNull())
               .select("feed", "pair_idx", "previous_month", "current_month", "org_code",
                       left.alias("is_left"), r.line_no.alias("line_no"), r.org_name.alias("org_name"),
                       r.parent_org.alias("parent_org"), r.name_key.alias("name_key"),
                       r.parent_key.alias("parent_key"), "back")
               .withColumn("alone", F.when(blank, F.col("org_code"))))
    g = Window.partitionBy(*GROUP)
    side = Window.partitionBy(*GROUP, "is_left").orderBy("line_no")
    return (changes.withColumns({"n_left": F.count_if("is_left").over(g), "n_entered": F.count_if(~F.col("is_left")).over(g),
                                 "rn": F.row_number().over(side)})
            .withColumn("matched", (F.col("n_left") > 0) & (F.col("n_entered") > 0)))


def recodes(groups: DataFrame) -> DataFrame:
    """Recoded identity groups paired by file position; both plain and ambiguous rows.

    The codes of one rank on either side make one row, so a large group gives
    as many rows as its larger side has codes.
    """
    code = F.struct("org_code", "org_name", "parent_org")
    j = (groups.filter("matched").groupBy(*GROUP, "rn", "previous_month", "current_month", "n_left", "n_entered")
         .agg(F.max(F.when(F.col("is_left"), code)).alias("l"), F.max(F.when(~F.col("is_left"), code)).alias("e")))
    shown = F.coalesce("l", "e")
    return j.select(
        F.when((F.col("n_left") == 1) & (F.col("n_entered") == 1), F.lit(spec.STATUS_RECODED))
        .otherwise(F.lit(spec.STATUS_AMBIGUOUS)).alias("status"),
        "feed", "previous_month", "current_month", shown["org_name"].alias("org_name"), shown["parent_org"].alias("parent_name"),
        F.coalesce("l.org_code", F.lit("")).alias("previous_org_code"),
        F.coalesce("e.org_code", F.lit("")).alias("current_org_code"))


def recoded(all_recodes: DataFrame) -> DataFrame:
    """One-to-one recodes."""
    return all_recodes.filter(F.col("status") == spec.STATUS_RECODED)


def ambiguous_recodes(all_recodes: DataFrame) -> DataFrame:
    """Every row of an identity group where several codes left or entered together."""
    return all_recodes.filter(F.col("status") == spec.STATUS_AMBIGUOUS)


def removed_codes(groups: DataFrame) -> DataFrame:
    """Left codes not explained by a recode, with their earlier row's values."""
    return (groups.filter(F.col("is_left") & ~F.col("matched"))
            .select(F.lit(spec.STATUS_REMOVED).alias("status"), "feed", "previous_month", "current_month",
                    "org_code", "org_name", F.col("parent_org").alias("parent_name")))


def added_codes(groups: DataFrame) -> DataFrame:
    """Entered codes not explained by a recode, with their later row's values."""
    return (groups.filter(~F.col("is_left") & ~F.col("matched"))
            .select(F.lit(spec.STATUS_ADDED).alias("status"), "feed", "previous_month", "current_month",
                    "org_code", "org_name", F.col("parent_org").alias("parent_name")))


def reappeared_codes(groups: DataFrame) -> DataFrame:
    """Where each removed code came back, and whether its identity changed."""
    same = (F.col("name_key") == F.col("back.name_key")) & (F.col("parent_key") == F.col("back.parent_key"))
    return groups.filter(F.col("is_left") & ~F.col("matched") & F.col("back").isNotNull()).select(
        F.when(same, F.lit(spec.STATUS_RETURNED)).otherwise(F.lit(spec.STATUS_REUSED)).alias("status"),
        "feed", "org_code", F.col("org_name").alias("removed_org_name"), F.col("parent_org").alias("removed_parent_name"),
        F.col("back.org_name").alias("reappeared_org_name"),
        F.col("back.parent_org").alias("reappeared_parent_name"),
        F.col("previous_month").alias("last_seen_month"),
        F.col("current_month").alias("went_missing_month"),
        F.col("back.file_name").alias("reappeared_in_month"),
        (F.col("back.snap_idx") - F.col("pair_idx")).cast("int").alias("months_missing"))


def change_summary(spark, counts: dict[str, int] | None = None, reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """Five fixed categories with the number of report rows in each, zeros included."""
    if counts is None:
        counts = {}
        pieces = [reports["recoded"].select(F.lit("Recoded").alias("category")),
                  reports["renamed_or_reparented"].select(F.lit("Renamed or reparented").alias("category")),
                  reports["added_codes"].select(F.lit("Added").alias("category")),
                  reports["removed_codes"].select(F.lit("Removed").alias("category")),
                  reports["reappeared_codes"].select(F.lit("Removed then reappeared").alias("category"))]
        u = pieces[0]
        for p in pieces[1:]:
            u = u.unionByName(p)
        cats = spark.createDataFrame([(c, i) for i, c in enumerate(spec.SUMMARY_CATEGORIES)],
                                     "category string, ord int")
        agg = u.groupBy("category").agg(F.count("*").alias("n"))
        return (cats.join(agg, "category", "left")
                .select("category", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")))
    return spark.createDataFrame([(c, int(counts.get(c, 0))) for c in spec.SUMMARY_CATEGORIES],
                                 "category string, count bigint")


#: Columns that the rows of all reports share.
REPORT_ROW = ["previous_month", "current_month", "previous_org_code", "current_org_code", "previous_org_name", "current_org_name",
              "previous_parent_name", "current_parent_name", "went_missing_month", "months_missing"]


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of all five reports in one table, each under its summary category.

    What a code was before stands in the previous_ columns, what it became in the
    current_ ones; columns that a category does not fill are null.
    """
    months = {"previous_month": "previous_month", "current_month": "current_month"}
    side = lambda s: {f"{s}_org_code": "org_code", f"{s}_org_name": "org_name", f"{s}_parent_name": "parent_name"}
    names = [f"{s}_{c}" for s in ("previous", "current") for c in ("org_name", "parent_name")]
    both_codes = {"previous_org_code": "org_code", "current_org_code": "org_code"}
    filled = {
        "recoded": months | side("previous") | {c: c for c in ("previous_org_code", "current_org_code")},
        "renamed_or_reparented": months | both_codes | {c: c for c in names},
        "added_codes": months | side("current"),
        "removed_codes": months | side("previous"),
        "reappeared_codes": both_codes | {
            "previous_org_name": "removed_org_name", "previous_parent_name": "removed_parent_name",
            "current_org_name": "reappeared_org_name", "current_parent_name": "reappeared_parent_name",
            "previous_month": "last_seen_month", "current_month": "reappeared_in_month",
            "went_missing_month": "went_missing_month", "months_missing": "months_missing"}}
    value = lambda source, c: (F.col(source[c]) if c in source else F.lit(None)).cast("int" if c == "months_missing" else "string").alias(c)
    return reduce(DataFrame.unionByName, [
        reports[name].select(F.lit(category).alias("category"), "status", "feed", *[value(source, c) for c in REPORT_ROW])
        for (name, source), category in zip(filled.items(), spec.SUMMARY_CATEGORIES)])


def feed_summary(feed_files: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """``change_summary`` for each feed with at least one CSV file, zeros included."""
    label = dict(zip(("recoded", "renamed_or_reparented", "added_codes", "removed_codes", "reappeared_codes"), spec.SUMMARY_CATEGORIES))
    found = reduce(DataFrame.unionByName, [df.groupBy("feed").agg(F.count("*").alias("n")).withColumn("category", F.lit(label[k]))
                                           for k, df in reports.items()])
    every = csv_files(feed_files).select("feed").distinct().select("feed", F.explode(F.lit(spec.SUMMARY_CATEGORIES)).alias("category"))
    return every.join(found, ["feed", "category"], "left").select("feed", "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))


class AuditReports:
    """All audit outputs of a delivery log and its lines, sharing one pair table."""

    def __init__(self, feed_files: DataFrame, return_rows: DataFrame):
        self.snapshots = audit_snapshots(feed_files)
        self.presence = first_row_per_code(self.snapshots, return_rows)
        self.pairs = snapshot_pairs(self.presence)
        self.calendar = pair_calendar(self.snapshots)
        self.groups = identity_groups(self.pairs)
        self.all_recodes = recodes(self.groups)
        self._return_rows = return_rows

    def materialise(self) -> "AuditReports":
        """Compute the pair and identity-group tables once each and keep them as
        checkpoints; every report reads them instead of recomputing its own,
        differently pruned copy."""
        from ..session import materialise

        self.pairs = materialise(self.pairs)
        self.groups = materialise(identity_groups(self.pairs))
        self.all_recodes = recodes(self.groups)
        return self

    def reports(self) -> dict[str, DataFrame]:
        return {
            "recoded": self.all_recodes,
            "renamed_or_reparented": renamed_or_reparented(self.pairs),
            "added_codes": added_codes(self.groups),
            "removed_codes": removed_codes(self.groups),
            "reappeared_codes": reappeared_codes(self.groups),
        }

    def null_code_lines(self) -> DataFrame:
        return null_code_lines(self.snapshots, self._return_rows)
