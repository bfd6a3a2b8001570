"""Delivery-log operators: which files are snapshots, what they claim, and
how complete and timely each feed's deliveries are.

All of these read only ``feed_files`` (one small row per delivered file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.months import is_year_month, strip_csv_suffix
from ..spec import CSV_SUFFIX


def csv_files(feed_files: DataFrame) -> DataFrame:
    """Delivered files whose name ends in '.csv' exactly (case matters)."""
    return feed_files.filter(F.col("file_name").endswith(CSV_SUFFIX))


def list_snapshots(feed_files: DataFrame) -> DataFrame:
    """Each feed's CSV files in code-point name order, numbered from 0.

    The window is per feed; a feed delivers one snapshot per period, so its
    partition is bounded by the length of the delivery calendar.
    """
    w = Window.partitionBy("feed").orderBy(F.col("file_name").cast("binary"), "file_id")
    return (csv_files(feed_files)
            .select("feed", "file_id", "file_name",
                    (F.row_number().over(w) - 1).cast("int").alias("snap_idx")))


def claimed_months(feed_files: DataFrame) -> DataFrame:
    """The month a CSV file claims by its name, and whether it is a proper year-month."""
    cm = strip_csv_suffix("file_name")
    return (csv_files(feed_files)
            .select("file_id", "feed", "file_name", cm.alias("claimed_month"),
                    is_year_month(cm).alias("well_formed")))


def file_inventory(feed_files: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Per feed folder: files by kind, empty files, line count, first and last snapshot.

    Lines are counted per file with a partial aggregate, so a file's copies
    and lines never gather in one task, then joined to the file list by key.
    """
    per_file_lines = (return_rows.select("file_id", "line_no")
                      .groupBy("file_id").agg(F.count_distinct("line_no").alias("n_lines")))
    is_csv = F.col("file_name").endswith(CSV_SUFFIX)
    files = feed_files.select("feed", "file_id", "file_name", "byte_size").join(
        per_file_lines, "file_id", "left")
    bin_name = F.col("file_name").cast("binary")
    return (files.groupBy("feed").agg(
        F.count("*").alias("files"),
        F.count_if(is_csv).alias("csv_files"),
        F.count_if(is_csv & (F.col("byte_size") == 0)).alias("zero_byte_files"),
        F.count_if(is_csv & (F.col("byte_size") > 0) & F.col("n_lines").isNull()).alias("header_only_files"),
        F.coalesce(F.sum(F.when(is_csv, F.col("n_lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.min(F.when(is_csv, bin_name)).alias("_first"),
        F.max(F.when(is_csv, bin_name)).alias("_last"),
    ).select("feed", "files", "csv_files", "zero_byte_files", "header_only_files", "lines",
             F.col("_first").cast("string").alias("first_file"),
             F.col("_last").cast("string").alias("last_file")))


def covered_months(feed_files: DataFrame) -> DataFrame:
    """(feed, month) for every file named exactly 'YYYY-MM.csv' with a valid month."""
    cm = strip_csv_suffix("file_name")
    return (csv_files(feed_files).filter(is_year_month(cm))
            .select("feed", cm.alias("month")).distinct())


def feed_completeness(feed_files: DataFrame) -> DataFrame:
    """Months of the overall span for which a feed delivered no properly named file.

    The span (two scalars) is read first; every feed row then expands to the
    span's months, which the calendar bounds, and an anti join removes what was
    delivered.
    """
    covered = covered_months(feed_files)
    lo, hi = covered.agg(F.min("month"), F.max("month")).first()
    feeds = feed_files.select("feed").distinct()
    if lo is None:
        return feeds.select("feed", F.lit(None).cast("string").alias("missing_month")).limit(0)
    span = F.sequence(F.to_date(F.lit(lo + "-01")), F.to_date(F.lit(hi + "-01")), F.expr("interval 1 month"))
    grid = feeds.select("feed", F.explode(F.transform(span, lambda d: F.date_format(d, "yyyy-MM")))
                        .alias("missing_month"))
    return (grid.join(covered.withColumnRenamed("month", "missing_month"),
                      ["feed", "missing_month"], "left_anti")
            .select("feed", "missing_month"))


def late_deliveries(feed_files: DataFrame) -> DataFrame:
    """CSV files delivered after a later-named snapshot of the same feed had arrived.

    ``overtaking_files`` counts files of the same feed with a greater name and
    a strictly earlier delivery.  This is an inversion count, computed without
    pairing files: rank names within the feed; a greater-named file first
    differs from this one at some bit of the rank where it has a 1 and this
    one a 0, with equal higher bits.  Per bit level and rank prefix, a running
    count in delivery order of the 1-bit files delivered strictly earlier
    gives each 0-bit file its share; the shares add up over the levels.
    """
    f = csv_files(feed_files).select(
        "feed", "file_id", "file_name", "delivered_at",
        F.dense_rank().over(Window.partitionBy("feed").orderBy(F.col("file_name").cast("binary")))
        .alias("name_rank"),
        F.unix_micros(F.col("delivered_at").cast("timestamp")).alias("at_us"))
    top = f.agg(F.max("name_rank")).first()[0]
    if top is None:
        return f.select("feed", "file_id", "file_name", "delivered_at",
                        F.lit(0).cast("bigint").alias("overtaking_files")).limit(0)
    levels = max(int(top).bit_length(), 1)
    lv = f.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("lvl"))
    lv = lv.select("*", F.expr("name_rank >> (lvl + 1)").alias("prefix"),
                   F.expr("(name_rank >> lvl) & 1").alias("bit"))
    w = (Window.partitionBy("feed", "lvl", "prefix").orderBy("at_us")
         .rangeBetween(Window.unboundedPreceding, -1))
    earlier_ones = F.coalesce(F.sum("bit").over(w), F.lit(0))
    shares = lv.select("feed", "file_id", "file_name", "delivered_at",
                       F.when(F.col("bit") == 0, earlier_ones).otherwise(0).alias("share"))
    return (shares.groupBy("feed", "file_id", "file_name", "delivered_at")
            .agg(F.sum("share").cast("bigint").alias("overtaking_files"))
            .filter(F.col("overtaking_files") > 0)
            .select("feed", "file_id", "file_name", "delivered_at", "overtaking_files"))
