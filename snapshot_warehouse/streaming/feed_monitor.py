"""Delivery monitor: files, lines, empty and late files per feed and delivery day.

The arrival stream carries delivery-log rows in delivery order.  Lateness
needs each feed's greatest file name delivered so far, kept in Spark's state
store by ``applyInPandasWithState`` (one small state per feed).  Each file's
line count comes from a stream-static join with the landed lines, and each
micro-batch's partial counts are written under its batch id, so a replayed
batch overwrites itself and the result is the sum over batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import scratch_path, ship_package

FLAG_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("late", T.BooleanType()),
])
STATE_SCHEMA = T.StructType([T.StructField("max_name", T.StringType())])


def arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Delivery-log rows as a stream, oldest arrival files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False).parquet(folder))


def _code_points(name: str) -> bytes:
    return name.encode("utf-8")


def _late_flags(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Flag CSV files of one feed delivered after a greater-named CSV file of it.

    Files sharing a delivery time do not make each other late, so the running
    greatest name advances one delivery time at a time.
    """
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("delivered_at", kind="stable")
    pdf = pdf.reset_index(drop=True)
    best = state.get[0] if state.exists else None
    names, times = pdf["file_name"].tolist(), pdf["delivered_at"].tolist()
    late = [False] * len(names)
    i = 0
    while i < len(names):
        j = i
        while j < len(names) and times[j] == times[i]:
            j += 1
        for k in range(i, j):
            late[k] = best is not None and _code_points(best) > _code_points(names[k])
        top = max(names[i:j], key=_code_points)
        if best is None or _code_points(top) > _code_points(best):
            best = top
        i = j
    state.update((best,))
    pdf["late"] = late
    yield pdf[["feed", "file_id", "file_name", "delivered_at", "late"]]


def flag_late(arrivals_stream: DataFrame) -> DataFrame:
    """Per arriving CSV file, whether a greater-named file of its feed arrived strictly earlier."""
    csv = arrivals_stream.filter(F.col("file_name").endswith(".csv")).select(
        "feed", "file_id", "file_name", "delivered_at")
    return csv.groupBy("feed").applyInPandasWithState(
        _late_flags, FLAG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def line_counts(return_rows: DataFrame) -> DataFrame:
    """Distinct landed lines per file."""
    return return_rows.groupBy("file_id").agg(F.count_distinct("line_no").alias("lines"))


def run(arrivals_stream: DataFrame, return_rows: DataFrame, out_dir: str, checkpoint: str | None = None,
        available_now: bool = True):
    """Start the monitor; partial counts land under ``out_dir/batch_id=N``."""
    spark = arrivals_stream.sparkSession
    ship_package(spark)
    checkpoint = checkpoint or scratch_path(spark, "monitor-checkpoint")
    counts = line_counts(return_rows)
    all_files = arrivals_stream.select(
        "feed", F.to_date("delivered_at").alias("delivery_day"),
        F.col("file_name").endswith(".csv").alias("is_csv"))
    per_day_all = all_files.withColumn("late", F.lit(None).cast("boolean")).withColumn(
        "lines", F.lit(None).cast("bigint")).withColumn("kind", F.lit("any"))
    flagged = (flag_late(arrivals_stream).join(counts, "file_id", "left")
               .select("feed", F.to_date("delivered_at").alias("delivery_day"), F.lit(True).alias("is_csv"),
                       "late", "lines", F.lit("csv").alias("kind")))
    events = per_day_all.unionByName(flagged)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("feed", "delivery_day").agg(
            F.count_if(F.col("kind") == "any").alias("files"),
            F.count_if((F.col("kind") == "any") & F.col("is_csv")).alias("csv_files"),
            F.coalesce(F.sum(F.when(F.col("kind") == "csv", F.col("lines"))), F.lit(0)).alias("lines"),
            F.count_if((F.col("kind") == "csv") & F.col("lines").isNull()).alias("empty_files"),
            F.count_if((F.col("kind") == "csv") & F.col("late")).alias("late_files"))
        partial.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per feed and delivery day over every processed batch."""
    parts = spark.read.parquet(out_dir)
    return (parts.groupBy("feed", "delivery_day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("files", "csv_files", "lines", "empty_files",
                                                                "late_files")]))
