"""Staging checks on hand-built files and against the plain model on the shared tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from conftest import Feed, collect_sorted, data_dir, line, model_sorted, month_file
from pyspark.sql import functions as F

import model
from snapshot_warehouse import spec
from snapshot_warehouse.operators import scd2, staging
from snapshot_warehouse.session import store

PROVIDERS = [("A1", "Alpha", "North"), ("B2", "Beta", "North")]


def _checks(spark, feed):
    ff, rr = feed.frames(spark)
    return staging.file_checks(ff, rr), rr


def _failed(spark, feed):
    chk, _ = _checks(spark, feed)
    return {r["file_name"]: sorted(r["failed"]) for r in chk.collect()}


def test_base_file_is_staged(spark):
    f = Feed()
    month_file(f, "f1", "2025-05", PROVIDERS)
    chk, rr = _checks(spark, f)
    staged = staging.stage_lines(chk, rr).collect()
    assert len(staged) == 2
    assert {r["report_month"] for r in staged} == {"2025-05"}
    assert {r["org_code"] for r in staged} == {"A1", "B2"}


def test_total_first_and_padded_and_other_prefix(spark):
    f = Feed()
    f.add("f1", "2025-05.csv", [line(" Total ", None, "Total"), line("anything-may-2025", "A1", "Alpha", "N"),
                                line("anything-may-2025", "B2", "Beta", "N")])
    assert _failed(spark, f) == {"2025-05.csv": []}


@pytest.mark.parametrize("totals, expected", [(0, ["totals lines"]), (2, ["totals lines"])])
def test_totals_count(spark, totals, expected):
    f = Feed()
    lines = [line("MSitAE-MAY-2025", c, n, p) for c, n, p in PROVIDERS]
    lines += [line("TOTAL", None, "Total")] * totals
    f.add("f1", "2025-05.csv", lines)
    assert _failed(spark, f)["2025-05.csv"] == expected


def test_only_totals_line_has_no_period(spark):
    f = Feed()
    f.add("f1", "2025-05.csv", [line("TOTAL", None, "Total")])
    chk, _ = _checks(spark, f)
    r = chk.collect()[0]
    assert r["periods"] == 0 and r["failed"] == ["periods"]


@pytest.mark.parametrize("other", ["MSitAE-JUNE-2025", None])
def test_second_period_fails(spark, other):
    f = Feed()
    f.add("f1", "2025-05.csv", [line("MSitAE-MAY-2025", "A1", "Alpha", "N"), line(other, "B2", "Beta", "N"),
                                line("TOTAL", None, "Total")])
    chk, _ = _checks(spark, f)
    r = chk.collect()[0]
    assert r["periods"] == 2 and r["failed"] == ["periods"]


@pytest.mark.parametrize("period", ["MSitAE-SEP-2025", "MSitAE-MAY-25", "MAY2025", "MSitAE-MAY-2025 "])
def test_unreadable_period(spark, period):
    f = Feed()
    month_file(f, "f1", "2025-05", PROVIDERS, period=period)
    assert _failed(spark, f)["2025-05.csv"] == ["report month"]


def test_null_single_period_fails_report_month(spark):
    f = Feed()
    f.add("f1", "2025-05.csv", [line(None, "A1", "Alpha", "N"), line("TOTAL", None, "Total")])
    assert _failed(spark, f)["2025-05.csv"] == ["report month"]


@pytest.mark.parametrize("name", ["2025-06.csv", "2025-5.csv"])
def test_claimed_month_mismatch(spark, name):
    f = Feed()
    f.add("f1", name, [line("MSitAE-MAY-2025", "A1", "Alpha", "N"), line("TOTAL", None, "Total")])
    assert _failed(spark, f)[name] == ["claimed month"]


def test_missing_measure_column_loads(spark):
    f = Feed()
    header = [h for h in spec.SOURCE_HEADERS if h != "Other emergency admissions"]
    month_file(f, "f1", "2025-05", PROVIDERS, header=header)
    assert _failed(spark, f)["2025-05.csv"] == []


def test_unknown_column_and_long_code(spark):
    f = Feed()
    month_file(f, "f1", "2025-05", PROVIDERS, header=list(spec.SOURCE_HEADERS) + ["Comments"])
    month_file(f, "f2", "2025-05", [("X" * 51, "Alpha", "N")])
    chk, _ = _checks(spark, f)
    fit = collect_sorted(staging.check_staging_fit(chk), ["file_id", "problem", "col", "lines"])
    assert fit == [(1, "unknown column", "Comments", None), (2, "too long", "org_code", 1)]


def test_header_case_is_ignored_but_not_padding(spark):
    f = Feed()
    month_file(f, "f1", "2025-05", PROVIDERS, header=[h.upper() for h in spec.SOURCE_HEADERS])
    month_file(f, "f2", "2025-05", PROVIDERS, header=[" Org Code "] + spec.SOURCE_HEADERS[2:] + ["Period"])
    got = _failed(spark, f)
    assert got["2025-05.csv"] in ([], ["unknown column"])
    chk, _ = _checks(spark, f)
    by_id = {r["file_id"]: r["failed"] for r in chk.collect()}
    assert by_id == {1: [], 2: ["unknown column"]}


def test_landing_copies_count_once(spark):
    f = Feed()
    f.add("f1", "2025-05.csv", [line("MSitAE-MAY-2025", "A1", "Alpha", "N"), line("TOTAL", None, "Total")],
          copies=(1, 2))
    chk, rr = _checks(spark, f)
    assert chk.collect()[0]["failed"] == []
    assert staging.stage_lines(chk, rr).count() == 1
    dups = collect_sorted(staging.landing_duplicates(rr), ["file_id", "line_no", "copies"])
    assert dups == [(1, 1, 2), (1, 2, 2)]


def test_empty_and_header_only_files_fail(spark):
    f = Feed()
    f.add("f1", "2025-05.csv", [], header=[])
    f.add("f1", "2025-06.csv", [])
    got = _failed(spark, f)
    assert got == {"2025-05.csv": ["periods", "totals lines"], "2025-06.csv": ["periods", "totals lines"]}


def test_non_csv_files_are_ignored(spark):
    f = Feed()
    f.add("f1", "notes.CSV", [], header=[])
    f.add("f1", "2025-05.csv.bak", [], header=[])
    chk, _ = _checks(spark, f)
    assert chk.count() == 0


def test_measures_and_duplicates(spark):
    f = Feed()
    lines = [line("MSitAE-MAY-2025", "A1", "Alpha", "N", att_type1=v) for v in
             ["12", "1,234", "12.0", " 12 ", "", " ", "-", "NA", "*", "n/a", None, "1,23"]]
    lines[1]["org_code"] = "a1 "
    f.add("f1", "2025-05.csv", lines + [line("TOTAL", None, "Total")])
    chk, rr = _checks(spark, f)
    st = staging.stage_lines(chk, rr)
    bad = sorted(tuple(r) for r in staging.unparseable_measures(st).filter("measure = 'att_type1'")
                 .select("line_no", "value").collect())
    assert bad == [(5, ""), (6, " "), (7, "-"), (8, "NA"), (9, "*"), (10, "n/a"), (12, "1,23")]
    dup = collect_sorted(staging.duplicate_codes(st), ["report_month", "code_key", "n"])
    assert dup == [("2025-05", "a1", 12)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_model_on_shared_tables(spark, name):
    d = data_dir(name)
    files = pq.read_table(f"{d}/feed_files.parquet").to_pylist()
    rows = pq.read_table(f"{d}/return_rows.parquet").to_pylist()
    ff, rr = spark.read.parquet(f"{d}/feed_files.parquet"), spark.read.parquet(f"{d}/return_rows.parquet")
    chk = staging.file_checks(ff, rr)
    expect = model.file_checks(files, rows)
    got = collect_sorted(staging.rejected_files(chk), ["file_id", "check_name"])
    assert got == sorted(((k, c) for k, v in expect.items() for c in v["failed"]), key=lambda t: (t[0], t[1]))
    cols = ["file_id", "line_no", "feed", "report_month"] + spec.COLUMNS
    assert collect_sorted(staging.stage_lines(chk, rr), cols) == model_sorted(model.staged(files, rows), cols)
    fit = collect_sorted(staging.check_staging_fit(chk).filter("problem = 'too long'"), ["file_id", "col", "lines"])
    assert fit == sorted((k, c, n) for k, v in expect.items() for c, n in v["too_long"].items())


def test_staged_batch_months(spark):
    from conftest import MONTH_DIM_SCHEMA
    import datetime as dt

    f = Feed()
    month_file(f, "f1", "2022-11", PROVIDERS)
    month_file(f, "f1", "2022-12", PROVIDERS)
    month_file(f, "f2", "2022-12", [("C3", "Gamma", "S")])
    month_file(f, "f1", "2023-01", PROVIDERS)
    ff, rr = f.frames(spark)
    md = spark.createDataFrame([(dt.date(2022, 12, 1), 24276, 2022, 12, "December"),
                                (dt.date(2022, 10, 1), 24274, 2022, 10, "October")], MONTH_DIM_SCHEMA)
    got = {r["report_month"]: (r["files"], r["lines"], r["loaded"], r["too_old"])
           for r in staging.staged_batch_months(staging.stage_feed_files(ff, rr), md).collect()}
    assert got == {"2022-11": (1, 2, False, True), "2022-12": (2, 3, True, False), "2023-01": (1, 2, False, False)}


def test_totals_mismatches_match_brute_force(spark):
    import re

    d = data_dir("odd")
    files = pq.read_table(f"{d}/feed_files.parquet").to_pylist()
    rows = pq.read_table(f"{d}/return_rows.parquet").to_pylist()

    def number(v):
        if v is None:
            return None
        m = re.fullmatch(r"([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.0)?", model.ustrip(v))
        return int(m.group(1).replace(",", "")) if m else None

    expect = set()
    for fid, c in model.file_checks(files, rows).items():
        if c["totals"] != 1:
            continue
        total = [r for r in c["lines"] if model.is_total(r["period"])][0]
        for m in spec.MEASURES:
            t = number(total[m])
            s = sum(number(r[m]) or 0 for r in c["lines"] if not model.is_total(r["period"]))
            if t is not None and t != s:
                expect.add((fid, m, t, s))
    ff, rr = spark.read.parquet(f"{d}/feed_files.parquet"), spark.read.parquet(f"{d}/return_rows.parquet")
    got = {tuple(r) for r in staging.totals_mismatches(staging.file_checks(ff, rr), rr).collect()}
    assert got == expect and expect


def test_only_lines_that_landed_again_are_shuffled_whole(spark):
    f = Feed()
    f.add("f1", "2025-05.csv", [line("MSitAE-MAY-2025", c, n, p) for c, n, p in PROVIDERS] + [line("TOTAL", None, "Total")], copies=(2,))
    _, rr = f.frames(spark)
    rr = rr.unionByName(rr.filter("line_no = 1").withColumns({"line_no": F.lit(None).cast("int"), "org_name": F.lit("Unnumbered")}))
    merged = staging.distinct_lines(rr.unionByName(rr.filter("line_no IS NULL")))
    assert sorted(map(str, merged.collect())) == sorted(map(str, rr.distinct().collect()))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan


def test_long_lists_of_files_do_not_move_the_lines(spark):
    """Where Spark's own limit for sending a list is passed, whole lines must still not be shuffled for a join."""
    f = Feed()
    for month in ("2025-05", "2025-06"):
        month_file(f, "f1", month, PROVIDERS, copies=(1,))
    ff, rr = f.frames(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        staged = staging.stage_feed_files(ff, rr)
        batch = scd2.batch_lines(store(staged, "staged"))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (staged, batch)]
        assert (staged.count(), batch.count()) == (4, 4)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any("SortMergeJoin" in p or "ShuffledHashJoin" in p for p in plans)
