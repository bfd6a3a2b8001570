"""Monthly dimension loads driven by arriving files.

Arriving delivery-log rows are validated as staging validates them.  An
accepted file is late when an accepted file of a later report month was
delivered strictly before it: late files are reported and never applied.
Accepted, timely lines wait in a pending area; a month is complete once an
accepted file of a later month arrives, and complete months are applied in
order with the monthly load in one pass, and the dimensions are published
as they stood after each month.
``finish`` applies what is left at the end of input.

Every write of a micro-batch goes under its batch id and the loads skip
months already in the published month dimension, so a restart from the
stream checkpoint replays a batch without applying any month twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import staging
from ..plans import pipelines
from ..session import materialise, scratch_path, store
from ..sinks import exists, read_current


class MonthLoadStream:
    def __init__(self, spark: SparkSession, return_rows: DataFrame, provider_dim: DataFrame,
                 month_dim: DataFrame, warehouse_dir: str, exact: bool = False):
        self.spark = spark
        self.return_rows = return_rows
        self.provider_dim = provider_dim
        self.month_dim = month_dim
        self.wh = warehouse_dir
        self.exact = exact

    # ---------------------------------------------------------------- paths
    def _log(self, name: str) -> str:
        return f"{self.wh}/stream/{name}"

    def _read_log(self, name: str, before: int | None = None) -> DataFrame | None:
        if not exists(self.spark, self._log(name)):
            return None
        df = self.spark.read.parquet(self._log(name))
        return df if before is None else df.filter(F.col("batch_id") < before)

    # ----------------------------------------------------------- per batch
    def _batch(self, files: DataFrame, batch_id: int) -> None:
        # Stored, so that each batch goes through the whole line table once.
        rows = store(self.return_rows.join(files.select("file_id"), "file_id", "left_semi"), "arrived-lines")
        checks = materialise(staging.file_checks(files, rows))
        accepted = (checks.filter("accepted").select("file_id", "report_month")
                    .join(files.select("file_id", "delivered_at"), "file_id"))
        earlier = self._read_log("accepted", before=batch_id)
        prev_max = earlier.agg(F.max("report_month")).first()[0] if earlier is not None else None
        # When a file of a later month first arrived: one row per report month, however many files a batch has.
        later = Window.orderBy(F.desc("report_month")).rowsBetween(Window.unboundedPreceding, -1)
        overtaken = (accepted.groupBy("report_month").agg(F.min("delivered_at").alias("first"))
                     .select("report_month", F.min("first").over(later).alias("overtaken_at")))
        late = (F.col("delivered_at") > F.col("overtaken_at")) | (F.lit(prev_max) > F.col("report_month"))
        flagged = materialise(accepted.join(overtaken, "report_month").select(
            *accepted.columns, F.coalesce(late, F.col("delivered_at") > F.col("overtaken_at"), F.lit(False)).alias("late")))
        flagged.write.mode("overwrite").parquet(f"{self._log('accepted')}/batch_id={batch_id}")
        staging.rejected_files(checks).write.mode("overwrite").parquet(
            f"{self._log('quarantine')}/batch_id={batch_id}")
        timely = flagged.filter(~F.col("late")).select("file_id")
        lines = staging.stage_lines(checks.join(timely, "file_id", "left_semi"), rows)
        lines.write.mode("overwrite").parquet(f"{self._log('pending')}/batch_id={batch_id}")
        newest = self._read_log("accepted").agg(F.max("report_month")).first()[0]
        if newest is not None:
            self._apply_before(newest)

    def _apply_before(self, newest: str | None) -> None:
        pending = self._read_log("pending")
        if pending is None:
            return
        pending = pending.drop("batch_id")
        loaded = read_current(self.spark, f"{self.wh}/dims", "month_dim")
        latest = (loaded if loaded is not None else self.month_dim).agg(F.max("month_start")).first()[0]
        if latest is not None:
            pending = pending.filter(F.col("report_month") > latest.strftime("%Y-%m"))
        complete = pending if newest is None else pending.filter(F.col("report_month") < newest)
        pipelines.catch_up_loads(self.spark, complete, self.provider_dim, self.month_dim, self.wh, self.exact,
                                 publish_each_month=True)

    # -------------------------------------------------------------- public
    def run(self, arrivals_stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        """Start the stream; ``checkpoint`` defaults to a folder under the session's checkpoint folder."""
        checkpoint = checkpoint or scratch_path(self.spark, "month-loads-checkpoint")
        writer = (arrivals_stream.writeStream.foreachBatch(self._batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def finish(self) -> None:
        """End of input: the last pending month is complete too."""
        self._apply_before(None)

    def dimension(self) -> DataFrame:
        """The published provider dimension (the input one if nothing was applied)."""
        d = read_current(self.spark, f"{self.wh}/dims", "provider_dim")
        return d if d is not None else self.provider_dim

    def late_files(self) -> DataFrame | None:
        log = self._read_log("accepted")
        return None if log is None else log.filter("late").drop("batch_id")
