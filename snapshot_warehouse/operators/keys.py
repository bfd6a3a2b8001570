"""Dense surrogate keys without a single-partition window.

Rows are spread over buckets by a hash of their tie-break column within each
ordering group.  The per-bucket counts (groups x buckets rows, a bound that
does not grow with the data) are cumulated in order to give each bucket an
offset; a ``row_number`` within each bucket adds the rest.  Keys are dense,
distinct, start right after ``base`` and increase with the ordering columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_dense_keys(df: DataFrame, order_cols: list[str], tie_col: str, base: int,
                      key_col: str = "provider_key", buckets: int | None = None) -> DataFrame:
    """Add ``key_col`` = base + 1, base + 2, ... ordered by ``order_cols``.

    Within one combination of ``order_cols`` the order follows hash buckets,
    then ``tie_col``; callers that need a fully defined order must make
    ``tie_col`` unique within the combination.
    """
    if buckets is None:
        buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(tie_col)), F.lit(buckets)))
    groups = order_cols + ["_bucket"]
    counts = b.groupBy(*groups).agg(F.count("*").alias("_n"))
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rn = F.row_number().over(Window.partitionBy(*groups).orderBy(tie_col))
    # offsets has at most (distinct order_cols combinations x buckets) rows.
    return (b.join(F.broadcast(offsets), groups, "inner")
            .withColumn(key_col, (F.lit(base) + F.col("_offset") + rn).cast("bigint"))
            .drop("_bucket", "_offset"))
