"""Pipelines: checks before writes, all-or-nothing publishing, resuming and reloading."""

from __future__ import annotations

import os

import pytest
from conftest import DIM_SCHEMA, MONTH_DIM_SCHEMA, Feed, month_file

from snapshot_warehouse.plans import pipelines
from snapshot_warehouse.operators import staging
from snapshot_warehouse.sinks import current_version, read_current

VERSION_COLS = ["org_code", "parent_org", "org_name", "valid_from", "valid_to", "is_current",
                "reason_status", "last_seen_month"]


def _feed():
    f = Feed()
    month_file(f, "f1", "2025-01", [("A1", "Alpha", "North"), ("B2", "Beta", "North")])
    month_file(f, "f1", "2025-02", [("A1", "Alpha", "North"), ("B2", "Beta Two", "North"), ("C3", "Gamma", "S")])
    month_file(f, "f1", "2025-03", [("A1", "Alpha", "North"), ("C3", "Gamma", "S")])
    month_file(f, "f1", "2025-04", [("A1", "Alpha", "North"), ("C3", "Gamma", "S"), ("C3", "Dup", "S")])
    f.add("f1", "2025-05.csv", [])
    month_file(f, "f2", "2025-05", [("Z9", "Zulu", "East")], period="MSitAE-MAY-25")
    return f


def _empty_dims(spark):
    return spark.createDataFrame([], DIM_SCHEMA), spark.createDataFrame([], MONTH_DIM_SCHEMA)


def _rows(df):
    return sorted(tuple(r[c] for c in VERSION_COLS) for r in df.collect())


def test_stage_files_quarantines_and_counts(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    counts = pipelines.stage_files(spark, ff, rr, str(tmp_path))
    assert {(r["report_month"], r["staged_lines"]) for r in counts.collect()} == {
        ("2025-01", 2), ("2025-02", 3), ("2025-03", 2), ("2025-04", 3)}
    q = read_current(spark, f"{tmp_path}/staging", "quarantine")
    assert {(r["file_name"], r["check_name"]) for r in q.collect()} == {
        ("2025-05.csv", "totals lines"), ("2025-05.csv", "periods"), ("2025-05.csv", "report month")}


def test_stage_one_file_refuses_without_touching_staging(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    ok = pipelines.stage_one_file(spark, ff, rr, str(tmp_path))
    assert {r["report_month"] for r in ok.collect()} == {"2025-02"}
    before = current_version(spark, f"{tmp_path}/staging")
    with pytest.raises(pipelines.StagingRejected, match="report month"):
        pipelines.stage_one_file(spark, ff, rr, str(tmp_path), "f2", "2025-05.csv")
    with pytest.raises(ValueError):
        pipelines.stage_one_file(spark, ff, rr, str(tmp_path), "f9", "2025-05.csv")
    assert current_version(spark, f"{tmp_path}/staging") == before
    assert read_current(spark, f"{tmp_path}/staging", "staged").count() == 3


def test_monthly_loads_equal_catch_up_and_resume(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    staged = staging.stage_feed_files(ff, rr)
    dim0, md0 = _empty_dims(spark)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for m in ["2025-01", "2025-02"]:
        pipelines.transform_month(spark, staged, dim0, md0, a, m)
    with pytest.raises(pipelines.MonthRefused):
        pipelines.transform_month(spark, staged, dim0, md0, a, "2025-01")
    pipelines.catch_up_loads(spark, staged, dim0, md0, a)
    full = pipelines.catch_up_loads(spark, staged, dim0, md0, b)
    assert full.count() == 4
    da, db = (read_current(spark, f"{p}/dims", "provider_dim") for p in (a, b))
    assert _rows(da) == _rows(db)
    v = current_version(spark, f"{b}/dims")
    assert pipelines.catch_up_loads(spark, staged, dim0, md0, b).count() == 0
    assert current_version(spark, f"{b}/dims") == v
    months = read_current(spark, f"{b}/dims", "month_dim").collect()
    assert sorted(r["month_start"].month for r in months) == [1, 2, 3, 4]
    q = read_current(spark, f"{b}/dims", "quarantine").collect()
    assert {(r["report_month"], r["reason"]) for r in q} == {("2025-04", "duplicate code")}


def test_fact_load_replaces_reloaded_month(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    staged = staging.stage_feed_files(ff, rr)
    dim0, md0 = _empty_dims(spark)
    pipelines.catch_up_loads(spark, staged, dim0, md0, str(tmp_path))
    facts = pipelines.load_fact_monthly(spark, staged, str(tmp_path))
    keys = {(r["org_code"], r["valid_from"].month): r["provider_key"]
            for r in read_current(spark, f"{tmp_path}/dims", "provider_dim").collect()}
    rows = lambda df: sorted((r["month_start"].month, r["org_code"], r["provider_key"], r["att_type1"], r["att_type2"]) for r in df.collect())
    expect = [(1, "A1", keys["A1", 1], 10, None), (1, "B2", keys["B2", 1], 11, None), (2, "A1", keys["A1", 1], 10, None),
              (2, "B2", keys["B2", 2], 11, None), (2, "C3", keys["C3", 2], 12, None), (3, "A1", keys["A1", 1], 10, None), (3, "C3", keys["C3", 2], 11, None)]
    assert rows(facts) == expect
    assert rows(pipelines.load_fact_monthly(spark, staged, str(tmp_path), months=["2025-02"])) == expect
    # A corrected file that is now rejected takes its month's facts away, and no other's.
    gone = staged.filter("report_month != '2025-02'")
    assert rows(pipelines.load_fact_monthly(spark, gone, str(tmp_path), months=["2025-02"])) == [r for r in expect if r[0] != 2]
    assert rows(pipelines.read_facts(spark, str(tmp_path))) == [r for r in expect if r[0] != 2]
    assert rows(pipelines.load_fact_monthly(spark, staged, str(tmp_path), months=["2025-02"])) == expect


def test_audit_job_writes_reports_or_nothing(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    out = str(tmp_path / "audit")
    summary = {r["category"]: r["count"] for r in pipelines.audit_keys(spark, ff, rr, out).collect()}
    assert summary == {"Recoded": 0, "Renamed or reparented": 1, "Added": 1, "Removed": 3,
                       "Removed then reappeared": 0}
    v = current_version(spark, out)
    assert sorted(n for n in os.listdir(v.replace("file:", "")) if not n.startswith(".")) == sorted(
        ["_PUBLISHED", "summary", "renamed_or_reparented", "added_codes", "removed_codes", "null_code_lines"])
    f = Feed()
    month_file(f, "f1", "2025-01", [("A1", "Alpha", "North")])
    month_file(f, "f1", "2025-02", [("A1", "Alpha", "North")])
    ff, rr = f.frames(spark)
    quiet = str(tmp_path / "quiet")
    assert sum(r["count"] for r in pipelines.audit_keys(spark, ff, rr, quiet).collect()) == 0
    assert not os.path.exists(quiet)


def test_extend_month_dim_publishes_once(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    staged = staging.stage_feed_files(ff, rr)
    _, md0 = _empty_dims(spark)
    root = str(tmp_path / "months")
    first = pipelines.extend_month_dim(spark, staged, md0, root)
    assert sorted(r["month_start"].month for r in first.collect()) == [1, 2, 3, 4]
    v = current_version(spark, root)
    again = pipelines.extend_month_dim(spark, staged, md0, root)
    assert again.count() == 4 and current_version(spark, root) == v


def test_create_tables_and_batch_month(spark, tmp_path):
    from snapshot_warehouse.operators import scd2

    pipelines.create_tables(spark, str(tmp_path))
    v = current_version(spark, f"{tmp_path}/dims")
    pipelines.create_tables(spark, str(tmp_path))
    assert current_version(spark, f"{tmp_path}/dims") == v
    assert read_current(spark, f"{tmp_path}/dims", "provider_dim").count() == 0
    ff, rr = _feed().frames(spark)
    staged = staging.stage_feed_files(ff, rr)
    assert str(scd2.batch_month(staged.filter("report_month = '2025-02'"))) == "2025-02-01"
    with pytest.raises(ValueError):
        scd2.batch_month(staged)
    assert staging.provider_view(staged).columns == ["org_code", "parent_org", "org_name"]


def test_catch_up_publishes_each_month_as_monthly_loads_would(spark, tmp_path):
    import model
    from snapshot_warehouse.sinks import _versions

    f = _feed()
    ff, rr = f.frames(spark)
    staged = staging.stage_feed_files(ff, rr)
    dim0, md0 = _empty_dims(spark)
    root = str(tmp_path)
    counts = pipelines.catch_up_loads(spark, staged, dim0, md0, root, publish_each_month=True)
    assert counts.count() == 4
    versions = _versions(spark, f"{root}/dims")
    assert len(versions) == 4
    st_rows = model.staged(f.files, f.rows)
    for i, v in enumerate(versions):
        expect, _ = model.history(st_rows, months=["2025-01", "2025-02", "2025-03", "2025-04"][:i + 1])
        got = spark.read.parquet(f"{root}/dims/v={v}/provider_dim")
        assert _rows(got) == sorted(tuple(r[c] for c in VERSION_COLS) for r in expect)
        assert spark.read.parquet(f"{root}/dims/v={v}/month_dim").count() == i + 1
