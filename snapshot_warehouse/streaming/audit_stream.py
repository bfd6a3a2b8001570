"""The business-key audit kept current as files arrive.

Each micro-batch appends its delivery-log rows to a seen-files log, then
re-audits only the feeds it touched, over every file seen so far for them,
so a late file that slots between two earlier snapshots replaces their pair
with two.  Per-feed report rows and category counts are written under the
batch id; the current state is, per feed, the output of its latest batch.
Replaying a batch after a restart overwrites the same batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import audit
from ..session import scratch_path

CATEGORY_OF = {"recoded": "Recoded", "renamed_or_reparented": "Renamed or reparented",
               "added_codes": "Added", "removed_codes": "Removed", "reappeared_codes": "Removed then reappeared"}


class AuditStream:
    def __init__(self, spark: SparkSession, return_rows: DataFrame, out_dir: str):
        self.spark = spark
        self.return_rows = return_rows
        self.out = out_dir

    def _batch(self, files: DataFrame, batch_id: int) -> None:
        files.write.mode("overwrite").parquet(f"{self.out}/seen/batch_id={batch_id}")
        touched = files.select("feed").distinct()
        seen = (self.spark.read.parquet(f"{self.out}/seen").filter(F.col("batch_id") <= batch_id)
                .drop("batch_id").join(touched, "feed", "left_semi"))
        lines = self.return_rows.join(seen.select("file_id"), "file_id", "left_semi")  # before any aggregate of lines
        a = audit.AuditReports(seen, lines).materialise()
        reports = a.reports()
        counted = None
        for name, df in reports.items():
            df.write.mode("overwrite").parquet(f"{self.out}/reports/{name}/batch_id={batch_id}")
            c = df.groupBy("feed").agg(F.count("*").alias("count")).withColumn("category", F.lit(CATEGORY_OF[name]))
            counted = c if counted is None else counted.unionByName(c)
        zeros = touched.select("feed", F.explode(F.array(*[F.lit(c) for c in spec.SUMMARY_CATEGORIES]))
                               .alias("category"), F.lit(0).cast("bigint").alias("count"))
        per_feed = (zeros.unionByName(counted.select("feed", "category", "count"))
                    .groupBy("feed", "category").agg(F.sum("count").cast("bigint").alias("count")))
        per_feed.write.mode("overwrite").parquet(f"{self.out}/counts/batch_id={batch_id}")

    def run(self, arrivals_stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        checkpoint = checkpoint or scratch_path(self.spark, "audit-stream-checkpoint")
        writer = arrivals_stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def _latest(self, table: str) -> DataFrame:
        """The rows that each feed's latest audit wrote to a table; an audit counts once its counts are written."""
        latest = self.spark.read.parquet(f"{self.out}/counts").groupBy("feed").agg(F.max("batch_id").alias("batch_id"))
        rows = self.spark.read.parquet(f"{self.out}/{table}")
        return rows.join(latest, ["feed", "batch_id"]).select([c for c in rows.columns if c != "batch_id"])

    def current_counts(self) -> DataFrame:
        """Per feed and category, the counts of the feed's latest audit."""
        return self._latest("counts")

    def current_report(self, name: str) -> DataFrame:
        """One of the five reports as it stands now, such as ``removed_codes``."""
        return self._latest(f"reports/{name}")

    def report_rows(self) -> DataFrame:
        """The rows of all five reports as they stand now, in one table; readable after each micro-batch."""
        return audit.report_rows({name: self.current_report(name) for name in CATEGORY_OF})

    def summary(self) -> DataFrame:
        """The five audit categories with their current totals over all feeds."""
        totals = self.current_counts().groupBy("category").agg(F.sum("count").cast("bigint").alias("count"))
        cats = self.spark.createDataFrame([(c,) for c in spec.SUMMARY_CATEGORIES], "category string")
        return cats.join(totals, "category", "left").select(
            "category", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
