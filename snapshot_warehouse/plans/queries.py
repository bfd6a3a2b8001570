"""Named queries over a folder of warehouse tables.

Each function takes a session and the folder holding ``feed_files``,
``return_rows``, ``provider_dim`` and ``month_dim`` as Parquet, and returns a
DataFrame.  Jobs that load or publish run their pipeline (``plans.pipelines``)
into a new warehouse folder and return the table it published.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators import audit, graph, scd2, staging
from ..sources import files
from ..session import scratch_path, store
from ..sinks import read_current
from ..sources.tables import Warehouse, read_table
from . import pipelines

DEFAULT_MONTH = "2023-01"
# One fixed load time per process keeps repeated builds identical.
LOAD_TIME = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.load(spark, tables_dir)


def _staged(w: Warehouse) -> DataFrame:
    return staging.stage_feed_files(w.feed_files, w.return_rows)


_STAGING_TABLES: dict[tuple[str, str], DataFrame] = {}


def _staged_once(w: Warehouse) -> DataFrame:
    """The staging table downstream jobs read: computed once per session and
    tables folder, and written to the shared checkpoint folder, so that each
    job reads only the columns it uses."""
    spark = w.feed_files.sparkSession
    key = (spark.sparkContext.applicationId, w.source)
    if key not in _STAGING_TABLES or w.source is None:
        _STAGING_TABLES[key] = store(_staged(w), "staged")
    return _STAGING_TABLES[key]


def _checks(w: Warehouse) -> DataFrame:
    return staging.file_checks(w.feed_files, w.return_rows)


# ------------------------------------------------------------ delivery log

def list_snapshots(spark, tables_dir):
    return files.list_snapshots(_wh(spark, tables_dir).feed_files)


def claimed_months(spark, tables_dir):
    return files.claimed_months(_wh(spark, tables_dir).feed_files)


def resolve_headers(spark, tables_dir):
    return audit.resolve_headers(_wh(spark, tables_dir).feed_files).select(
        "file_id", "code_pos", "name_pos", "parent_pos", "skipped")


def file_inventory(spark, tables_dir):
    w = _wh(spark, tables_dir)
    return files.file_inventory(w.feed_files, w.return_rows)


def feed_completeness(spark, tables_dir):
    return files.feed_completeness(_wh(spark, tables_dir).feed_files)


def late_deliveries(spark, tables_dir):
    return files.late_deliveries(_wh(spark, tables_dir).feed_files)


def landing_duplicates(spark, tables_dir):
    return staging.landing_duplicates(_wh(spark, tables_dir).return_rows)


def drop_total_rows(spark, tables_dir):
    w = _wh(spark, tables_dir)
    return staging.drop_total_rows(staging.csv_lines(w.feed_files, w.return_rows.select("file_id", "line_no", "period", "org_code")))


# ------------------------------------------------------------------ staging

def check_total_row(spark, tables_dir):
    return staging.check_total_row(_checks(_wh(spark, tables_dir)))


def check_single_period(spark, tables_dir):
    return staging.check_single_period(_checks(_wh(spark, tables_dir)))


def derive_report_month(spark, tables_dir):
    return staging.derive_report_month(_checks(_wh(spark, tables_dir)))


def check_claimed_month(spark, tables_dir):
    return staging.check_claimed_month(_checks(_wh(spark, tables_dir)))


def check_staging_fit(spark, tables_dir):
    return staging.check_staging_fit(_checks(_wh(spark, tables_dir)))


def rejected_files(spark, tables_dir):
    return staging.rejected_files(_checks(_wh(spark, tables_dir)))


def totals_mismatches(spark, tables_dir):
    """Measures whose totals line disagrees with the sum of the file's provider lines."""
    w = _wh(spark, tables_dir)
    return staging.totals_mismatches(_checks(w), w.return_rows)


def stage_feed_files(spark, tables_dir):
    """Validate every file, quarantine the rejected ones, publish staging and return its lines."""
    w, target = _wh(spark, tables_dir), scratch_path(spark, "warehouse")
    pipelines.stage_files(spark, w.feed_files, w.return_rows, target)
    return read_current(spark, f"{target}/staging", "staged")


def stage_one_file(spark, tables_dir, feed: str | None = None, file_name: str | None = None,
                   warehouse_dir: str | None = None):
    """Stage one file (by default the least feed's second CSV file) into
    ``warehouse_dir`` (a fresh folder under the checkpoint folder if not given)."""
    w = _wh(spark, tables_dir)
    target = warehouse_dir or scratch_path(spark, "warehouse")
    return pipelines.stage_one_file(spark, w.feed_files, w.return_rows, target, feed, file_name)


def staged_batch_months(spark, tables_dir):
    w = _wh(spark, tables_dir)
    return staging.staged_batch_months(_staged_once(w), w.month_dim)


def duplicate_codes(spark, tables_dir):
    return staging.duplicate_codes(_staged_once(_wh(spark, tables_dir)))


def unparseable_measures(spark, tables_dir):
    return staging.unparseable_measures(_staged_once(_wh(spark, tables_dir)))


def month_rows(spark, tables_dir):
    return staging.month_rows(_staged_once(_wh(spark, tables_dir)))


def extend_month_dim(spark, tables_dir):
    """Publish the month dimension with the staged months it lacks, and return it."""
    w = _wh(spark, tables_dir)
    return pipelines.extend_month_dim(spark, _staged_once(w), w.month_dim, scratch_path(spark, "months"))


# ---------------------------------------------------------------- one month

def month_lines(files_of_month: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Landed lines of one month's files, of which each feed has one.

    Their numbers are part of the plan, so the scan skips the parts of the line
    table whose statistics rule them out.
    """
    return return_rows.filter(F.col("file_id").isin([r[0] for r in files_of_month.select("file_id").collect()]))


def _staged_month(w: Warehouse, month: str) -> DataFrame:
    """Staged lines of one month: an accepted file is named after its month, so no other file is read into the checks."""
    files_of_month = w.feed_files.filter(F.col("file_name") == month + spec.CSV_SUFFIX)
    return store(staging.stage_feed_files(files_of_month, month_lines(files_of_month, w.return_rows)), "staged-month")


def month_load(w: Warehouse, month: str = DEFAULT_MONTH, exact: bool = False) -> scd2.MonthLoad:
    """The labelled join of month ``month`` ('YYYY-MM') against the stored dimension."""
    staged = _staged_month(w, month)
    return scd2.label_month(w.provider_dim, scd2.batch_lines(staged, exact), scd2.batch_month(staged), exact)


def changed_providers(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).changed_providers()


def scd2_close_changed(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).close_changed()


def scd2_open_changed(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).open_changed()


def scd2_new(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).new()


def scd2_reappeared(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).reappeared()


def scd2_close_absent(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).close_absent()


def scd2_touch(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).touch()


def assign_surrogate_keys(spark, tables_dir, month: str = DEFAULT_MONTH):
    return month_load(_wh(spark, tables_dir), month).assign_keys().select("org_code", "reason_status", "provider_key")


def transform_month(spark, tables_dir, month: str = DEFAULT_MONTH):
    """Apply ``month``, publish both dimensions and return the provider dimension; unchanged when the month is refused."""
    w, target = _wh(spark, tables_dir), scratch_path(spark, "warehouse")
    try:
        pipelines.transform_month(spark, _staged_month(w, month), w.provider_dim, w.month_dim, target, month)
    except pipelines.MonthRefused:
        return w.provider_dim.select(*spec.DIM_COLUMNS)
    return read_current(spark, f"{target}/dims", "provider_dim")


# ------------------------------------------------------------ many months

def scd2_history(spark, tables_dir):
    return scd2.history(_staged_once(_wh(spark, tables_dir)), exact=False)


def scd2_history_exact(spark, tables_dir):
    return scd2.history(_staged_once(_wh(spark, tables_dir)), exact=True)


def _catch_up(w: Warehouse, staged: DataFrame | None = None):
    staged = _staged_once(w) if staged is None else staged
    return scd2.catch_up(w.provider_dim, w.month_dim, staged, LOAD_TIME)


def catch_up_loads(spark, tables_dir):
    """Load every pending month, publish the dimensions and return the provider dimension."""
    w, target = _wh(spark, tables_dir), scratch_path(spark, "warehouse")
    pipelines.catch_up_loads(spark, _staged_once(w), w.provider_dim, w.month_dim, target)
    published = read_current(spark, f"{target}/dims", "provider_dim")
    return w.provider_dim.select(*spec.DIM_COLUMNS) if published is None else published


def load_counts(spark, tables_dir):
    w = _wh(spark, tables_dir)
    dim, months, batch, fold = _catch_up(w)
    if not months:
        return spark.createDataFrame([], "month_start date, staged bigint, changed bigint, new bigint, "
                                         "reappeared bigint, closed_absent bigint, touched bigint")
    return scd2.fold_counts(fold, batch, months)


def load_fact_monthly(spark, tables_dir):
    """Load every pending month, then its facts, and return the fact table."""
    return _loaded_warehouse(_wh(spark, tables_dir), scratch_path(spark, "warehouse"))


# -------------------------------------------------------------- corrections


def _loaded_warehouse(w: Warehouse, target: str) -> DataFrame:
    """Load all pending months and their facts into ``target``, and return the fact table."""
    spark, staged = w.feed_files.sparkSession, _staged_once(w)
    counts = pipelines.catch_up_loads(spark, staged, w.provider_dim, w.month_dim, target)
    months = [f"{r['month_start']:%Y-%m}" for r in counts.select("month_start").collect()]
    rejections = read_current(spark, f"{target}/dims", "quarantine") if months else None
    return pipelines.load_fact_monthly(spark, staged, target, months, dim=w.provider_dim, rejections=rejections)


# -------------------------------------------------------------------- audit

def _audit(spark, tables_dir) -> audit.AuditReports:
    w = _wh(spark, tables_dir)
    return audit.AuditReports(w.feed_files, w.return_rows)


def first_row_per_code(spark, tables_dir):
    return _audit(spark, tables_dir).presence.select("file_id", "org_code", "line_no", "org_name", "parent_org")


def snapshot_pairs(spark, tables_dir):
    return audit.pair_flags(_audit(spark, tables_dir).pairs)


def key_diff(spark, tables_dir):
    a = _audit(spark, tables_dir)
    return audit.key_diff(a.pairs, a.calendar)


def renamed_or_reparented(spark, tables_dir):
    return audit.renamed_or_reparented(_audit(spark, tables_dir).pairs)


def recoded(spark, tables_dir):
    return audit.recoded(_audit(spark, tables_dir).all_recodes)


def ambiguous_recodes(spark, tables_dir):
    return audit.ambiguous_recodes(_audit(spark, tables_dir).all_recodes)


def removed_codes(spark, tables_dir):
    return audit.removed_codes(_audit(spark, tables_dir).groups)


def added_codes(spark, tables_dir):
    return audit.added_codes(_audit(spark, tables_dir).groups)


def reappeared_codes(spark, tables_dir):
    return audit.reappeared_codes(_audit(spark, tables_dir).groups)


def audit_keys(spark, tables_dir):
    """Write the change reports and their summary, and return the summary."""
    w = _wh(spark, tables_dir)
    return pipelines.audit_keys(spark, w.feed_files, w.return_rows, scratch_path(spark, "audit"))


def recode_lineage(spark, tables_dir):
    return graph.recode_lineage(audit.recoded(_audit(spark, tables_dir).all_recodes))


def identity_clusters(spark, tables_dir):
    return graph.identity_clusters(_audit(spark, tables_dir).all_recodes)


# ---------------------------------------------------------------- reports
