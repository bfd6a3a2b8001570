"""Session settings and the shared scratch location.

Jobs cut lineage and stage intermediate tables under the folder the cluster
names in ``spark.checkpoint.dir``; a session on one machine without one (a
laptop or a test) gets a fresh local folder, and a cluster session without one
is refused, because executors could not share a local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "snapshot-warehouse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only when none is configured
    and the session runs on one machine."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="snapwh-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would),
    once per application, for jobs that run Python inside tasks."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="snapwh-pkg-")
    archive = shutil.make_archive(os.path.join(out, "snapshot_warehouse"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialise(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder; later actions read the stored result."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows of a stored list that are sent to every task; 1,000,000 take about 100 MB there.
MOST_SENT = 1_000_000


def send_if_short(stored: DataFrame) -> DataFrame:
    """A stored list of narrow rows, to be joined to a much longer table.

    While it is short it is sent to every task, so that the long table is not
    shuffled for the join; Spark's own limit is reached by far shorter lists.
    """
    return F.broadcast(stored) if stored.count() <= MOST_SENT else stored


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the shared checkpoint folder and read it back.

    Unlike a checkpoint, later plans see the stored size and read only the
    columns they use, so iterative jobs keep small plans and honest estimates.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
