"""Pipelines that write: staging, monthly and catch-up dimension loads, the
fact table and the audit reports.

Every pipeline runs all of its checks before its first write, writes its
tables into a new version folder and publishes them in one step
(``snapshot_warehouse.sinks``), so a failure leaves the previous state.

Warehouse layout under ``warehouse_dir``::

    landed/v=N/files
    staging/v=N/{staged, quarantine, file_counts}
    dims/v=N/{provider_dim, month_dim, load_counts, quarantine}
    fact_monthly/v=N/{facts/month_start=YYYY-MM-DD, months}

A restatement after corrections publishes its facts beside the dimensions they
point to: dims/v=N/{provider_dim, month_dim, facts, months, version_changes, ...}.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.months import is_year_month, month_attributes, month_start, strip_csv_suffix
from ..operators import audit, scd2, staging
from ..operators.deliveries import lines_in_force
from ..operators.facts import fact_rows
from ..operators.keys import assign_dense_keys
from ..session import materialise, store
from ..sinks import current_version, exists, published_versions, read_current, write_tables
from ..sources.csv_folder import land_feed_folder
from ..sources.files import csv_files
from ..sources.tables import Warehouse, read_table, table_path


DIM_SCHEMA = ("provider_key bigint, org_code string, parent_org string, org_name string, valid_from date, "
              "valid_to date, is_current boolean, reason_status string, load_timestamp timestamp, "
              "last_seen_month date")
MONTH_DIM_SCHEMA = "month_start date, month_sequence int, calendar_year int, month_number int, month_name string"
STAGED_SCHEMA = ", ".join(["file_id bigint", "line_no int", "feed string"] + [f"{c} string" for c in spec.COLUMNS]
                          + ["report_month string"])
FACT_SCHEMA = ", ".join(["provider_key bigint", "org_code string", "month_start date"] + [f"{m} bigint" for m in spec.MEASURES])


class StagingRejected(ValueError):
    """A file failed a staging check; the message names the first failed check."""


class MonthRefused(ValueError):
    """A month precedes the latest loaded month and cannot be applied."""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ------------------------------------------------------------------ landing

def land_files(spark: SparkSession, folder: str, tables_dir: str, null_tokens: Sequence[str] = spec.NULL_TOKENS) -> DataFrame:
    """Turn a folder of delivered files, ``<folder>/<feed>/<file>``, into the tables that every job reads.

    Writes feed_files and return_rows under ``tables_dir``, which must not hold
    them yet.  Lines are ordered by file, so that a job on some files skips the
    rest of the table.  Returns the delivery log.
    """
    log, lines = land_feed_folder(spark, folder, null_tokens)
    lines.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no").write.parquet(table_path(tables_dir, "return_rows"))
    log.write.parquet(table_path(tables_dir, "feed_files"))
    return read_table(spark, tables_dir, "feed_files")


# ------------------------------------------------------------------ staging

def stage_files(spark: SparkSession, feed_files: DataFrame, return_rows: DataFrame, warehouse_dir: str) -> DataFrame:
    """Validate every CSV file, quarantine rejected ones with every failed check,
    and replace staging with the accepted lines.  Returns staged lines per file."""
    again = staging.landed_again(return_rows)
    checks = materialise(staging.file_checks(feed_files, return_rows, again))
    staged = staging.stage_lines(checks, return_rows, again)
    file_counts = staged.groupBy("file_id", "feed", "report_month").agg(F.count("*").alias("staged_lines"))
    v = write_tables(spark, f"{warehouse_dir}/staging", {
        "staged": staged, "quarantine": staging.rejected_files(checks), "file_counts": file_counts})
    return spark.read.parquet(f"{v}/file_counts")


def default_file(feed_files: DataFrame) -> tuple[str, str]:
    """The least feed name and the second CSV file of that feed in name order."""
    feed = feed_files.agg(F.min("feed")).first()[0]
    names = sorted((r[0] for r in csv_files(feed_files.filter(F.col("feed") == feed))
                    .select("file_name").collect()), key=lambda s: s.encode("utf-8"))
    if len(names) < 2:
        raise ValueError(f"feed {feed!r} has fewer than two CSV files")
    return feed, names[1]


def stage_one_file(spark: SparkSession, feed_files: DataFrame, return_rows: DataFrame, warehouse_dir: str,
                   feed: str | None = None, file_name: str | None = None) -> DataFrame:
    """Stage one named monthly file, or refuse it without touching staging.

    Raises ``StagingRejected`` naming the first failed check, or ``ValueError``
    for an unknown feed or file.  On success staging holds exactly this file's
    non-totals lines, which are returned.
    """
    if feed is None or file_name is None:
        feed, file_name = default_file(feed_files)
    one = feed_files.filter((F.col("feed") == feed) & (F.col("file_name") == file_name))
    ids = [r[0] for r in one.select("file_id").collect()]
    if len(ids) != 1 or not file_name.endswith(spec.CSV_SUFFIX):
        raise ValueError(f"unknown CSV file {feed!r}/{file_name!r}")
    rows = return_rows.filter(F.col("file_id") == ids[0])
    checks = materialise(staging.file_checks(one, rows))
    failed = checks.first()["failed"]
    if failed:
        raise StagingRejected(f"{feed}/{file_name} fails check '{failed[0]}'")
    staged = staging.stage_lines(checks, rows)
    counts = staged.groupBy("file_id", "feed", "report_month").agg(F.count("*").alias("staged_lines"))
    v = write_tables(spark, f"{warehouse_dir}/staging", {"staged": staged, "file_counts": counts})
    return spark.read.parquet(f"{v}/staged").select(*spec.STAGED_COLUMNS)


# ----------------------------------------------------------------- dimensions

def create_tables(spark: SparkSession, warehouse_dir: str) -> None:
    """Publish empty provider and month dimensions when none exist yet; an
    existing warehouse is left as it is."""
    if read_current(spark, f"{warehouse_dir}/dims", "provider_dim") is not None:
        return
    write_tables(spark, f"{warehouse_dir}/dims", {
        "provider_dim": spark.createDataFrame([], DIM_SCHEMA),
        "month_dim": spark.createDataFrame([], MONTH_DIM_SCHEMA),
    })


def _current_dims(spark, warehouse_dir, provider_dim, month_dim):
    pd_ = read_current(spark, f"{warehouse_dir}/dims", "provider_dim")
    md_ = read_current(spark, f"{warehouse_dir}/dims", "month_dim")
    return (pd_ if pd_ is not None else provider_dim), (md_ if md_ is not None else month_dim)


def _add_months(month_dim: DataFrame, months: list[_dt.date]) -> DataFrame:
    spark = month_dim.sparkSession
    new = spark.createDataFrame([(m,) for m in months], "month_start date").select(
        *month_attributes(F.col("month_start")))
    new = new.join(month_dim.select("month_start"), "month_start", "left_anti")
    return month_dim.select(*spec.MONTH_DIM_COLUMNS).unionByName(new.select(*spec.MONTH_DIM_COLUMNS))


def extend_month_dim(spark: SparkSession, staged: DataFrame, month_dim: DataFrame, target_root: str) -> DataFrame:
    """Add staged months the month dimension lacks, write it to a new version
    under ``target_root`` and publish it.  The latest published version there
    is the starting point when one exists, so a rerun adds and publishes nothing."""
    current = read_current(spark, target_root, "month_dim")
    mdim = current if current is not None else month_dim
    extended = materialise(staging.extend_month_dim(mdim, staged))
    if current is not None and extended.count() == mdim.count():
        return mdim
    v = write_tables(spark, target_root, {"month_dim": extended})
    return spark.read.parquet(f"{v}/month_dim")


def transform_month(spark: SparkSession, staged: DataFrame, provider_dim: DataFrame, month_dim: DataFrame,
                    warehouse_dir: str, month: str, exact: bool = False) -> DataFrame:
    """Apply staged month ``month`` ('YYYY-MM') to the published dimensions.

    Refuses a month before the latest loaded one, and one without staged lines,
    in which every provider would look absent.  Quarantines rejected batch
    files, then writes the new provider and month dimensions and the move
    counts as one published version.  Returns the move counts.
    """
    dim, mdim = _current_dims(spark, warehouse_dir, provider_dim, month_dim)
    m = _month(month)
    latest = mdim.agg(F.max("month_start")).first()[0]
    if latest is not None and m < latest:
        raise MonthRefused(f"{month} precedes the latest loaded month {latest:%Y-%m}")
    batch_staged = materialise(staged.filter(F.col("report_month") == month))
    scd2.batch_month(batch_staged)
    rejected = scd2.batch_rejections(batch_staged, exact)
    load = scd2.label_month(dim, scd2.batch_lines(batch_staged, exact), m, exact)
    load.labelled = materialise(load.labelled)
    v = write_tables(spark, f"{warehouse_dir}/dims", {
        "provider_dim": load.new_dimension(dim, _now()),
        "month_dim": _add_months(mdim, [m]),
        "load_counts": load.counts(),
        "quarantine": rejected,
    })
    return spark.read.parquet(f"{v}/load_counts")


def catch_up_loads(spark: SparkSession, staged: DataFrame, provider_dim: DataFrame, month_dim: DataFrame,
                   warehouse_dir: str, exact: bool = False, publish_each_month: bool = False) -> DataFrame:
    """Load every staged month after the latest loaded one, oldest first.

    Loaded months are read from the published month dimension, so a rerun
    resumes after the last published load and a run after completion adds
    nothing.  All months are applied in one pass; ``publish_each_month``
    publishes the dimensions as they stood after each month, oldest first,
    instead of once at the end.  Returns the per-month counts (empty when
    nothing was due).
    """
    dim, mdim = _current_dims(spark, warehouse_dir, provider_dim, month_dim)
    c = scd2.catch_up_load(dim, mdim, staged, _now(), exact)
    if not c.months:
        return spark.createDataFrame([], "month_start date, staged bigint, changed bigint, new bigint, "
                                         "reappeared bigint, closed_absent bigint, touched bigint")
    counts, rejected = materialise(scd2.fold_counts(c.fold, c.batch, c.months)), c.rejections
    if not publish_each_month:
        v = write_tables(spark, f"{warehouse_dir}/dims", {
            "provider_dim": c.dimension, "month_dim": _add_months(mdim, c.months),
            "load_counts": counts, "quarantine": rejected})
        return spark.read.parquet(f"{v}/load_counts")
    for i, m in enumerate(c.months):
        write_tables(spark, f"{warehouse_dir}/dims", {
            "provider_dim": c.dimension_after(m),
            "month_dim": _add_months(mdim, c.months[:i + 1]),
            "load_counts": counts.filter(F.col("month_start") == F.lit(m)),
            "quarantine": rejected.filter(month_start(F.col("report_month")) == F.lit(m))})
    return counts


def load_fact_monthly(spark: SparkSession, staged: DataFrame, warehouse_dir: str, months: list[str] | None = None,
                      exact: bool = False, dim: DataFrame | None = None, keep_unmatched: bool = False,
                      rejections: DataFrame | None = None) -> DataFrame:
    """Write typed measures of accepted batch lines, keyed by the published dimension (or ``dim`` where
    none is published), partitioned by month.

    A load holds the facts of the months it covers, all staged ones by default,
    and replaces what earlier loads held of them, even if a month now has no
    accepted line.  Other months' files are not touched.  ``rejections`` are the
    ``batch_rejections`` of these months, where a caller has them stored.  Returns
    the fact table.
    """
    published = read_current(spark, f"{warehouse_dir}/dims", "provider_dim")
    dim = dim if published is None else published
    if dim is None:
        raise ValueError("no published provider dimension")
    if months is None:
        months = [r[0] for r in staged.select("report_month").distinct().collect()]
    s = staged.filter(F.col("report_month").isin(months))
    write_tables(spark, f"{warehouse_dir}/fact_monthly", _facts_of(s, dim, months, exact, keep_unmatched, rejections), {"facts": ["month_start"]})
    return read_facts(spark, warehouse_dir)


def _month(text: str) -> _dt.date:
    return _dt.date(int(text[:4]), int(text[5:7]), 1)


def _facts_of(staged: DataFrame, dim: DataFrame, months: list[str], exact: bool, keep_unmatched: bool,
              rejections: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables of a fact load: facts of the accepted lines, and the months it covers."""
    rejections = store(scd2.batch_rejections(staged, exact), "rejections") if rejections is None else rejections
    lines = scd2.accepted_lines(staged, rejections).withColumn("month_start", month_start(F.col("report_month")))
    covered = staged.sparkSession.createDataFrame([(_month(m),) for m in months], "month_start date")
    return {"facts": fact_rows(lines, dim, exact, keep_unmatched), "months": covered.coalesce(1)}


def fact_loads(spark: SparkSession, warehouse_dir: str) -> dict[_dt.date, str]:
    """The load that holds each month's facts: the latest that covers it, be it a fact load or a restatement."""
    number = lambda v: int(v.rpartition("=")[2])
    restated = [v for v in published_versions(spark, f"{warehouse_dir}/dims") if exists(spark, f"{v}/facts")]
    found: dict[_dt.date, str] = {}
    for v in sorted([*published_versions(spark, f"{warehouse_dir}/fact_monthly"), *restated], key=number):
        found |= {r[0]: v for r in spark.read.parquet(f"{v}/months").collect()}
    return found


def read_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The fact table: each month from the load that holds it.  Other loads' files of the month are pruned."""
    held = fact_loads(spark, warehouse_dir)
    parts = [spark.read.schema(FACT_SCHEMA).parquet(f"{v}/facts").filter(F.col("month_start").isin([m for m, w in held.items() if w == v]))
             for v in sorted(set(held.values()))]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], FACT_SCHEMA)).select("provider_key", "org_code", "month_start", *spec.MEASURES)


# -------------------------------------------------------------- corrections

def reload_fact_month(spark: SparkSession, files: DataFrame, lines: DataFrame, warehouse_dir: str, month: str,
                      exact: bool = False, dim: DataFrame | None = None) -> DataFrame:
    """Replace one month's facts by those of ``files``, the deliveries now in force, and report what changed.

    The month may be an old one, and may end up without facts.  The dimension
    stays as it is; a line whose code has no version then is kept without a key.
    Files that fail a check are quarantined under ``corrections``.  Other
    months' files are not touched, which the report takes from the list of loads:
    only months whose load changed are compared.  Columns: month_start,
    rows_before, rows_after, rows_removed, rows_added, unmatched.
    """
    # An accepted file is named after its month, so no other file can hold any of its lines.
    of_month = csv_files(files).filter(F.col("file_name") == month + spec.CSV_SUFFIX)
    rows = store(lines_in_force(of_month, lines), "month-lines")
    checks = store(staging.file_checks(of_month, rows), "month-checks")
    staged = store(staging.stage_lines(checks, rows), "month-staged")
    rejections = store(scd2.batch_rejections(staged, exact), "rejections")
    before, loads = read_facts(spark, warehouse_dir), fact_loads(spark, warehouse_dir)
    write_tables(spark, f"{warehouse_dir}/corrections", {
        "quarantine": staging.rejected_files(checks), "batch_quarantine": rejections})
    after = load_fact_monthly(spark, staged, warehouse_dir, [month], exact, dim, keep_unmatched=True, rejections=rejections)
    now = fact_loads(spark, warehouse_dir)
    changed = [m for m in now if now[m] != loads.get(m)]
    side = lambda df, n: df.select("*", F.lit(n).alias("side"))
    both = side(before, 0).unionByName(side(after, 1))
    old, new = F.count_if(F.col("side") == 0), F.count_if(F.col("side") == 1)
    totals = both.groupBy("month_start").agg(old.alias("rows_before"), new.alias("rows_after"),
                                             F.count_if((F.col("side") == 1) & F.col("provider_key").isNull()).alias("unmatched"))
    moved = (both.filter(F.col("month_start").isin(changed)).groupBy("provider_key", "org_code", "month_start", *spec.MEASURES)
             .agg((new - old).alias("more")).groupBy(F.col("month_start").alias("_month"))
             .agg(F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed"), F.sum(F.greatest("more", F.lit(0))).alias("added")))
    return (totals.join(moved, F.col("month_start") == F.col("_month"), "left")
            .select("month_start", "rows_before", "rows_after", F.coalesce("removed", F.lit(0)).alias("rows_removed"),
                    F.coalesce("added", F.lit(0)).alias("rows_added"), "unmatched"))


def restate(spark: SparkSession, files: DataFrame, loaded_files: DataFrame, lines: DataFrame, provider_dim: DataFrame,
            month_dim: DataFrame, warehouse_dir: str, exact: bool = False) -> DataFrame:
    """Make dimensions and facts read as if ``files``, the deliveries now in force, had been the only ones.

    ``provider_dim`` and ``month_dim`` are the dimensions from before the first
    month that deliveries can change, ``loaded_files`` the deliveries that the
    published warehouse was first built from.  All later months are replayed, so
    they are judged against corrected earlier ones.  A version that stood before
    keeps its key and load time; a withdrawn key is never given out again.  The
    new dimensions, the facts of the months that may differ, the versions that
    were added, changed or withdrawn, and the rejected files are published in one
    step, and nothing is when nothing changed.  Returns the provider dimension.
    """
    root = f"{warehouse_dir}/dims"
    current = read_current(spark, root, "provider_dim")
    if current is None:
        raise ValueError("no published provider dimension to restate")
    last, names = current_version(spark, root), ["file_id", "file_name"]
    known = spark.read.parquet(f"{last}/files") if exists(spark, f"{last}/files") else loaded_files.select(names)
    now = csv_files(files).select(names)
    swapped = now.exceptAll(csv_files(known)).union(csv_files(known).exceptAll(now)).select(strip_csv_suffix("file_name").alias("month")).distinct()
    months = {_month(r[0]) for r in swapped.filter(is_year_month(F.col("month"))).collect()}
    if not months:
        return current
    rows = lines_in_force(files, lines)
    again = staging.landed_again(rows)
    checks = store(staging.file_checks(files, rows, again), "restated-checks")
    staged = store(staging.stage_lines(checks, rows, again), "restated-lines")
    c = scd2.catch_up_load(provider_dim, month_dim, staged, _now(), exact)

    top = provider_dim.agg(F.max("provider_key")).first()[0] or 0
    highest = spark.read.schema(DIM_SCHEMA).parquet(*(f"{v}/provider_dim" for v in published_versions(spark, root))).agg(F.max("provider_key")).first()[0] or 0
    stood = current.filter(F.col("provider_key") > top).select("org_code", "valid_from", F.col("provider_key").alias("old_key"), F.col("load_timestamp").alias("old_time"))
    opened = store(c.dimension.filter(F.col("provider_key") > top).join(stood, ["org_code", "valid_from"], "left"), "restated-versions")
    again = opened.filter("old_key IS NOT NULL").withColumns({"provider_key": F.col("old_key"), "load_timestamp": F.col("old_time")})
    added = assign_dense_keys(opened.filter("old_key IS NULL").drop("provider_key"), ["valid_from"], "org_code", int(highest))
    dimension = store(reduce(DataFrame.unionByName, [df.select(*spec.DIM_COLUMNS) for df in (
        c.dimension.filter(F.col("provider_key") <= top), again, added)]), "restated-dimension")

    report = store(version_changes(current, dimension), "version-changes")
    loaded = _add_months(month_dim, c.months)
    spans = report.select(F.explode("months_from_to").alias("s")).select("s.*").distinct()
    every = loaded.select("month_start").union(spark.createDataFrame([(m,) for m in fact_loads(spark, warehouse_dir)], "month_start date")).distinct()
    months |= {r[0] for r in every.join(spans, (F.col("month_start") >= F.col("from")) & (F.col("month_start") < F.col("to"))).select("month_start").distinct().collect()}
    first = month_dim.agg(F.max("month_start")).first()[0]
    due = [f"{m:%Y-%m}" for m in sorted(months) if first is None or m > first]
    s = staged.filter(F.col("report_month").isin(due))
    # A month's rejections depend on its own lines only, and the replay has judged every month due.
    rejections = store(scd2.batch_rejections(s, exact) if c.rejections is None else c.rejections.filter(F.col("report_month").isin(due)), "rejections")
    write_tables(spark, root, {
        "provider_dim": dimension, "month_dim": loaded, "files": now, "version_changes": report.drop("months_from_to"),
        "quarantine": staging.rejected_files(checks), "batch_quarantine": rejections,
        **_facts_of(s, dimension, due, exact, keep_unmatched=False, rejections=rejections)}, {"facts": ["month_start"]})
    return read_current(spark, root, "provider_dim")


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions added, changed and withdrawn between two states of a dimension, matched by key.

    months_from_to holds the spans of months in which another version than before is valid.
    """
    columns = [c for c in spec.DIM_COLUMNS if c not in ("provider_key", "load_timestamp")]
    side = lambda df, name: df.select("provider_key", F.struct(*columns).alias(name))
    both = side(before, "old").join(side(after, "new"), "provider_key", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").when(F.col("old") != F.col("new"), "changed")
    span = lambda a, b: F.array(F.struct(a.alias("from"), b.alias("to")))
    ends = [f("old.valid_to", "new.valid_to") for f in (F.least, F.greatest)]
    version = F.coalesce("new", "old")
    return (both.withColumn("change", change).filter("change IS NOT NULL")
            .select("change", "provider_key", *[version[c].alias(c) for c in columns],
                    F.when(F.col("change") == "changed", span(*ends)).otherwise(span(version["valid_from"], version["valid_to"])).alias("months_from_to")))


def load_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """Stage every file of ``tables_dir``, load the months that are due and the facts of all staged months.

    Starts from the dimensions published in ``warehouse_dir``, else from those
    in ``tables_dir``, else from empty ones.  Returns the counts of the loaded months.
    """
    w = Warehouse.load(spark, tables_dir)
    stage_files(spark, w.feed_files, w.return_rows, warehouse_dir)
    staged = read_current(spark, f"{warehouse_dir}/staging", "staged")
    if w.provider_dim is None or w.month_dim is None:
        create_tables(spark, warehouse_dir)
    counts = catch_up_loads(spark, staged, w.provider_dim, w.month_dim, warehouse_dir)
    load_fact_monthly(spark, staged, warehouse_dir, dim=w.provider_dim)
    return counts


def load_feed_folder(spark: SparkSession, folder: str, warehouse_dir: str, null_tokens: Sequence[str] = spec.NULL_TOKENS) -> DataFrame:
    """From a folder of delivered files, ``<folder>/<feed>/<file>``, to published dimensions and facts.

    Lists every file with its size and header under ``landed``, stages the CSV
    files that pass all checks, quarantines the others with each failed check, and
    loads the months that are due; a new warehouse starts from empty dimensions.
    Returns the staged lines per file.
    """
    log, lines = land_feed_folder(spark, folder, null_tokens)
    write_tables(spark, f"{warehouse_dir}/landed", {"files": log})
    counts = stage_files(spark, read_current(spark, f"{warehouse_dir}/landed", "files"), lines, warehouse_dir)
    create_tables(spark, warehouse_dir)
    staged = read_current(spark, f"{warehouse_dir}/staging", "staged")
    catch_up_loads(spark, staged, None, None, warehouse_dir)
    load_fact_monthly(spark, staged, warehouse_dir)
    return counts


# -------------------------------------------------------------------- audit

def audit_keys(spark: SparkSession, feed_files: DataFrame, return_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write each non-empty audit report and the summary; nothing when no change.

    Lines with a null code are left out of the audit and their number is
    written with the summary.  Returns the summary.
    """
    a = audit.AuditReports(feed_files, return_rows).materialise()
    reports = {k: materialise(v) for k, v in a.reports().items()}
    counts = {k: v.count() for k, v in reports.items()}
    by_category = {"Recoded": counts["recoded"], "Renamed or reparented": counts["renamed_or_reparented"],
                   "Added": counts["added_codes"], "Removed": counts["removed_codes"],
                   "Removed then reappeared": counts["reappeared_codes"]}
    summary = audit.change_summary(spark, counts=by_category)
    if sum(by_category.values()) == 0:
        return summary
    tables = {k: v for k, v in reports.items() if counts[k] > 0}
    tables["summary"] = summary
    tables["null_code_lines"] = a.null_code_lines()
    v = write_tables(spark, out_dir, tables)
    return spark.read.parquet(f"{v}/summary")


def audit_feed_folder(spark: SparkSession, folder: str, out_dir: str, null_tokens: Sequence[str] = spec.NULL_TOKENS) -> DataFrame:
    """Audit the business keys of each feed of a folder of delivered files, and summarise the changes per feed.

    Nothing is staged, so files that staging rejects are audited too.  A CSV file
    without a code column, or without bytes, is skipped with a warning that names
    it.  Writes each non-empty report and the summary; nothing when no feed has
    changes.  Returns the summary: feed, category and count, zeros included.
    """
    log, lines = land_feed_folder(spark, folder, null_tokens)
    log = store(log, "landed-files")
    for f in audit.resolve_headers(log).filter("skipped").orderBy("feed", "file_name").collect():
        warnings.warn(f"{f['feed']}/{f['file_name']} is not audited: it has no organisation code column")
    reports = {k: store(v, k) for k, v in audit.AuditReports(log, lines).materialise().reports().items()}
    summary = store(audit.feed_summary(log, reports), "feed-summary")
    found = {k: df for k, df in reports.items() if not df.isEmpty()}
    if found:
        write_tables(spark, out_dir, {**found, "summary": summary})
    return summary
