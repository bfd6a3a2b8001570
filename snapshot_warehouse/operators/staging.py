"""Validating and staging delivered monthly CSV files.

A file is accepted when its header fits the fixed staging layout, it holds
exactly one totals line, its other lines share one period, that period names
a month, the month equals the one the file name claims, and no value is
longer than its column allows.  Accepted files' non-totals lines are staged
with their feed and report month.

Plan shape: lines that landed more than once are found by file and line number
and merged, the only ones to be shuffled whole; one aggregate per file (partial,
so a huge file never gathers in one task) yields every check; the per-file
verdicts are then joined to the lines.  Header checks are array
expressions on the delivery log and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions.months import month_attributes, month_start, period_report_month, strip_csv_suffix
from ..functions.measures import is_readable, whole_number
from ..functions.text import code_key, is_total
from ..session import MOST_SENT, send_if_short, store
from ..sources.files import csv_files

def landed_again(return_rows: DataFrame) -> DataFrame:
    """The file and line numbers (_file, _line) that landed more than once, stored."""
    return store(return_rows.groupBy("file_id", "line_no").agg(F.count("*").alias("n")).filter("n > 1")
                 .select(F.col("file_id").alias("_file"), F.col("line_no").alias("_line")), "landed-again")


def distinct_lines(return_rows: DataFrame, again: DataFrame | None = None) -> DataFrame:
    """Landed lines with exact copies merged, as ``distinct`` does.

    Copies share file_id and line_no, so these two columns tell which lines
    landed more than once, and only those are shuffled whole.  Where that list is
    too long to send to every task, all lines are.  ``again`` is the list
    (``landed_again``) of these or more lines, where a caller has it.
    """
    again = landed_again(return_rows) if again is None else again
    if again.count() > MOST_SENT:
        return return_rows.distinct()
    same = F.col("file_id").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
    once = return_rows.join(F.broadcast(again), same, "left_anti")
    return once.unionByName(return_rows.join(F.broadcast(again), same, "left_semi").distinct())


def landing_duplicates(return_rows: DataFrame) -> DataFrame:
    """(file_id, line_no) pairs that landed on more than one row, with their copy count."""
    return (return_rows.select("file_id", "line_no").groupBy("file_id", "line_no").agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


def drop_total_rows(lines: DataFrame) -> DataFrame:
    """Remove totals lines wherever they sit; lines with a null period stay."""
    return lines.filter(~is_total("period"))


def csv_lines(feed_files: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Lines of CSV files, exact copies once."""
    ids = csv_files(feed_files).select("file_id")
    return distinct_lines(return_rows.join(ids, "file_id", "left_semi"))


def _unknown_header_cells(header: F.Column) -> F.Column:
    known = F.array(*[F.lit(h.lower()) for h in spec.SOURCE_HEADERS])
    return F.array_distinct(F.filter(header, lambda h: ~F.array_contains(known, F.lower(h))))


def file_checks(feed_files: DataFrame, return_rows: DataFrame, again: DataFrame | None = None) -> DataFrame:
    """One row per CSV file with the outcome of every staging check.

    Columns: file_id, feed, file_name, claimed_month, unknown_columns
    (array<string>), too_long (array<struct<col, lines>>), totals_lines,
    periods, period, report_month, failed (array<string> of check names in
    check order) and accepted.

    Each line is reduced to (file_id, line_no, period, totals flag, one bit per
    over-long column) and copies are merged; then one hash aggregate per (file, totals
    flag, period) and a last one per file, both combined map-side.
    """
    tot = is_total("period")
    mask = None
    for i, c in enumerate(spec.COLUMNS):
        bit = F.when(F.length(c) > F.lit(spec.LENGTH_LIMITS[c]), F.lit(1 << i)).otherwise(F.lit(0))
        mask = bit if mask is None else mask.bitwiseOR(bit)
    narrow = distinct_lines(return_rows.select("file_id", "line_no", "period", tot.alias("_tot"), mask.cast("bigint").alias("_mask")), again)
    long_cols = [f"_long_{c}" for c in spec.COLUMNS]
    bits = [F.shiftright(F.col("_mask"), i).bitwiseAND(F.lit(1)).alias(f"_long_{c}") for i, c in enumerate(spec.COLUMNS)]
    per_period = narrow.select("file_id", "_tot", "period", *bits).groupBy("file_id", "_tot", "period").agg(
        F.count("*").alias("_n"), *[F.sum(c).alias(c) for c in long_cols])
    per_file = per_period.groupBy("file_id").agg(
        F.coalesce(F.sum(F.when(F.col("_tot"), F.col("_n"))), F.lit(0)).alias("totals_lines"),
        F.count_if(~F.col("_tot")).alias("periods"),
        F.max(F.when(~F.col("_tot"), F.col("period"))).alias("_period"),
        *[F.sum(c).alias(c) for c in long_cols])
    files = csv_files(feed_files).select("file_id", "feed", "file_name", "header")
    j = files.join(per_file, "file_id", "left")
    too_long = F.filter(
        F.array(*[F.struct(F.lit(c).alias("col"), F.coalesce(F.col(f"_long_{c}"), F.lit(0)).cast("bigint")
                           .alias("lines")) for c in spec.COLUMNS]),
        lambda s: s["lines"] > 0)
    totals = F.coalesce(F.col("totals_lines"), F.lit(0)).cast("bigint")
    periods = F.coalesce(F.col("periods"), F.lit(0)).cast("bigint")
    period = F.when(periods == 1, F.col("_period"))
    report_month = period_report_month(period)
    claimed = strip_csv_suffix("file_name")
    checked = j.select(
        "file_id", "feed", "file_name", claimed.alias("claimed_month"),
        _unknown_header_cells(F.col("header")).alias("unknown_columns"),
        too_long.alias("too_long"), totals.alias("totals_lines"), periods.alias("periods"),
        period.alias("period"), report_month.alias("report_month"))
    failed = F.filter(F.array(
        F.when(F.size("unknown_columns") > 0, F.lit(spec.CHECK_UNKNOWN_COLUMN)),
        F.when(F.size("too_long") > 0, F.lit(spec.CHECK_TOO_LONG)),
        F.when(F.col("totals_lines") != 1, F.lit(spec.CHECK_TOTALS)),
        F.when(F.col("periods") != 1, F.lit(spec.CHECK_PERIODS)),
        F.when((F.col("periods") == 1) & F.col("report_month").isNull(), F.lit(spec.CHECK_REPORT_MONTH)),
        F.when(F.col("report_month").isNotNull() & (F.col("report_month") != F.col("claimed_month")),
               F.lit(spec.CHECK_CLAIMED_MONTH)),
    ), lambda x: x.isNotNull())
    return checked.select("*", failed.alias("failed"), (F.size(failed) == 0).alias("accepted"))


def check_total_row(checks: DataFrame) -> DataFrame:
    """CSV files whose number of totals lines is not exactly one."""
    return checks.filter(F.col("totals_lines") != 1).select("file_id", "totals_lines")


def check_single_period(checks: DataFrame) -> DataFrame:
    """CSV files whose non-totals lines do not share exactly one period value."""
    return checks.filter(F.col("periods") != 1).select("file_id", "periods")


def derive_report_month(checks: DataFrame) -> DataFrame:
    """Files with one non-null period: that period and the year-month it reports (or null)."""
    return (checks.filter((F.col("periods") == 1) & F.col("period").isNotNull())
            .select("file_id", "period", "report_month"))


def check_claimed_month(checks: DataFrame) -> DataFrame:
    """Files whose readable period month differs, as text, from the month their name claims."""
    return (checks.filter(F.col("report_month").isNotNull()
                          & (F.col("report_month") != F.col("claimed_month")))
            .select("file_id", "report_month", "claimed_month"))


def check_staging_fit(checks: DataFrame) -> DataFrame:
    """Unknown header cells and over-long values, one row per file and column."""
    unknown = checks.select("file_id", F.lit(spec.CHECK_UNKNOWN_COLUMN).alias("problem"),
                            F.explode("unknown_columns").alias("col"),
                            F.lit(None).cast("bigint").alias("lines"))
    long = (checks.select("file_id", F.explode("too_long").alias("t"))
            .select("file_id", F.lit(spec.CHECK_TOO_LONG).alias("problem"),
                    F.col("t.col").alias("col"), F.col("t.lines").cast("bigint").alias("lines")))
    return unknown.unionByName(long)


def rejected_files(checks: DataFrame) -> DataFrame:
    """Every rejected CSV file once per failed check."""
    return checks.select("file_id", "feed", "file_name", F.explode("failed").alias("check_name"))


def stage_lines(checks: DataFrame, return_rows: DataFrame, again: DataFrame | None = None) -> DataFrame:
    """Non-totals lines of accepted files, raw text, with feed and report month."""
    accepted = store(checks.filter("accepted").select("file_id", "feed", "report_month"), "accepted-files")
    lines = distinct_lines(drop_total_rows(return_rows.select("file_id", "line_no", *spec.COLUMNS)), again)
    return lines.join(send_if_short(accepted), "file_id", "inner").select(*spec.STAGED_COLUMNS)


def stage_feed_files(feed_files: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Validate every delivered CSV file and stage the lines of the accepted ones."""
    again = landed_again(return_rows)
    return stage_lines(file_checks(feed_files, return_rows, again), return_rows, again)


def totals_mismatches(checks: DataFrame, return_rows: DataFrame) -> DataFrame:
    """Measures whose totals line disagrees with the sum of the file's other lines.

    For CSV files with exactly one totals line: one row per measure whose
    totals value is a readable whole number different from the sum of the
    other lines (unreadable or missing cells count as 0).  Columns: file_id,
    measure, totals_value, lines_sum.  Both sides are partial aggregates per
    file, so a large file never gathers in one task.
    """
    one_total = checks.filter(F.col("totals_lines") == 1).select("file_id")
    lines = distinct_lines(return_rows.select("file_id", "line_no", *spec.COLUMNS))
    tot = is_total("period")
    sums = lines.groupBy("file_id").agg(*[
        F.sum(F.when(~tot, F.coalesce(whole_number(m), F.lit(0)))).alias(f"s_{m}") for m in spec.MEASURES] + [
        F.max(F.when(tot, whole_number(m))).alias(f"t_{m}") for m in spec.MEASURES])
    per_measure = sums.join(one_total, "file_id", "left_semi").select("file_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"t_{m}").alias("totals_value"),
                 F.coalesce(F.col(f"s_{m}"), F.lit(0)).cast("bigint").alias("lines_sum"))
        for m in spec.MEASURES])).alias("x"))
    return (per_measure.select("file_id", "x.measure", "x.totals_value", "x.lines_sum")
            .filter(F.col("totals_value").isNotNull() & (F.col("totals_value") != F.col("lines_sum"))))


def provider_view(staged: DataFrame) -> DataFrame:
    """The three provider columns of staging the dimension load reads."""
    return staged.select("org_code", "parent_org", "org_name")


def staged_batch_months(staged: DataFrame, month_dim: DataFrame) -> DataFrame:
    """Months in staging, their size, whether loaded, and whether too old to load."""
    latest = month_dim.agg(F.max("month_start")).first()[0]
    loaded = month_dim.select(F.col("month_start").alias("_ms"), F.lit(True).alias("_loaded"))
    per_month = (staged.groupBy("report_month")
                 .agg(F.count_distinct("file_id").alias("files"), F.count("*").alias("lines"))
                 .withColumn("month_start", month_start(F.col("report_month"))))
    # month_dim holds one row per calendar month, so both sides it feeds are bounded.
    return (per_month.join(F.broadcast(loaded), F.col("month_start") == F.col("_ms"), "left")
            .select("report_month", "month_start", "files", "lines",
                    F.coalesce("_loaded", F.lit(False)).alias("loaded"),
                    F.coalesce(F.col("month_start") < F.lit(latest), F.lit(False)).alias("too_old")))


def duplicate_codes(staged: DataFrame) -> DataFrame:
    """Business keys on more than one staged line of a month."""
    return (staged.select("report_month", code_key("org_code").alias("code_key"))
            .filter(F.col("code_key").isNotNull())
            .groupBy("report_month", "code_key").agg(F.count("*").alias("n"))
            .filter(F.col("n") > 1))


def unparseable_measures(staged: DataFrame) -> DataFrame:
    """Staged measure cells holding text that is not a whole number."""
    cells = staged.select("file_id", "line_no", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in spec.MEASURES])).alias("c"))
    return (cells.select("file_id", "line_no", "c.measure", "c.value")
            .filter(F.col("value").isNotNull() & ~is_readable(F.col("value"))))


def month_rows(staged: DataFrame) -> DataFrame:
    """Calendar attributes of every month present in staging."""
    months = staged.select("report_month").distinct()
    return months.select(*month_attributes(month_start(F.col("report_month"))))


def extend_month_dim(month_dim: DataFrame, staged: DataFrame) -> DataFrame:
    """The month dimension plus staged months it lacks; existing rows untouched."""
    new = month_rows(staged).join(month_dim.select("month_start"), "month_start", "left_anti")
    return month_dim.select(*spec.MONTH_DIM_COLUMNS).unionByName(new.select(*spec.MONTH_DIM_COLUMNS))


__all__ = [
    "landed_again", "distinct_lines", "landing_duplicates", "drop_total_rows", "file_checks", "check_total_row",
    "check_single_period", "derive_report_month", "check_claimed_month", "check_staging_fit",
    "rejected_files", "stage_lines", "stage_feed_files", "staged_batch_months", "duplicate_codes",
    "unparseable_measures", "month_rows", "extend_month_dim", "provider_view", "totals_mismatches",
]
