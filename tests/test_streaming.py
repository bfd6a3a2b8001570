"""Streaming jobs over arriving files equal their batch counterparts, also after a restart."""

from __future__ import annotations

import datetime as dt
import os

from conftest import DIM_SCHEMA, MONTH_DIM_SCHEMA, Feed, collect_sorted, month_file

from snapshot_warehouse.operators import audit, scd2, staging
from snapshot_warehouse.sources import files
from snapshot_warehouse.streaming import audit_stream, feed_monitor, month_loads

VERSION_COLS = ["org_code", "parent_org", "org_name", "valid_from", "valid_to", "is_current",
                "reason_status", "last_seen_month"]


def _feed():
    f = Feed()
    t = dt.datetime(2025, 2, 10)
    month_file(f, "f1", "2025-01", [("A1", "Alpha", "N"), ("B2", "Beta", "N")], delivered_at=t)
    month_file(f, "f2", "2025-01", [("Z1", "Zed", "S")], delivered_at=t + dt.timedelta(days=1))
    month_file(f, "f1", "2025-03", [("A1", "Alpha", "N"), ("C3", "Gamma", "N")], delivered_at=t + dt.timedelta(days=50))
    month_file(f, "f1", "2025-02", [("A1", "Alpha", "N"), ("B2", "Beta", "N")], delivered_at=t + dt.timedelta(days=60))
    month_file(f, "f2", "2025-02", [("Z1", "Zed Two", "S")], delivered_at=t + dt.timedelta(days=20))
    month_file(f, "f2", "2025-03", [("Z1", "Zed Two", "S")], delivered_at=t + dt.timedelta(days=51))
    f.add("f2", "notes.txt", [], header=[], delivered_at=t + dt.timedelta(days=52))
    month_file(f, "f1", "2025-04", [("A1", "Alpha", "N")], delivered_at=t + dt.timedelta(days=80))
    return f


def _write_arrivals(spark, ff, folder, upto=None):
    """One Parquet file per delivery month, modification times in delivery order."""
    rows = sorted(ff.collect(), key=lambda r: r["delivered_at"])
    months = sorted({r["delivered_at"].strftime("%Y-%m") for r in rows})[:upto]
    os.makedirs(folder, exist_ok=True)
    for i, m in enumerate(months):
        target = os.path.join(folder, f"{m}.parquet")
        if os.path.exists(target):
            continue
        part = [r for r in rows if r["delivered_at"].strftime("%Y-%m") == m]
        spark.createDataFrame(part, ff.schema).toPandas().to_parquet(target, coerce_timestamps="us")
        os.utime(target, (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))


def test_monitor_equals_batch(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    src = str(tmp_path / "src")
    _write_arrivals(spark, ff, src)
    out = str(tmp_path / "out")
    feed_monitor.run(feed_monitor.arrivals(spark, src, ff.schema), rr, out,
                     checkpoint=str(tmp_path / "ck")).awaitTermination()
    got = {(r["feed"], r["delivery_day"]): tuple(r)[2:] for r in feed_monitor.result(spark, out).collect()}
    late = {r["file_id"] for r in files.late_deliveries(ff).collect()}
    assert sum(v[4] for v in got.values()) == len(late) == 1
    assert sum(v[0] for v in got.values()) == 8 and sum(v[3] for v in got.values()) == 0


def test_month_loads_skip_late_files_and_resume(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    dim0, md0 = spark.createDataFrame([], DIM_SCHEMA), spark.createDataFrame([], MONTH_DIM_SCHEMA)
    src, wh, ck = str(tmp_path / "src"), str(tmp_path / "wh"), str(tmp_path / "ck")
    _write_arrivals(spark, ff, src, upto=2)
    job = month_loads.MonthLoadStream(spark, rr, dim0, md0, wh)
    job.run(feed_monitor.arrivals(spark, src, ff.schema), checkpoint=ck).awaitTermination()
    _write_arrivals(spark, ff, src)
    job = month_loads.MonthLoadStream(spark, rr, dim0, md0, wh)
    job.run(feed_monitor.arrivals(spark, src, ff.schema), checkpoint=ck).awaitTermination()
    job.finish()
    late = {r["file_id"] for r in job.late_files().collect()}
    assert late == {4}
    st = staging.stage_feed_files(ff, rr).filter("file_id != 4")
    expect, *_ = scd2.catch_up(dim0, md0, st, dt.datetime(2026, 1, 1))
    assert _versions(job.dimension()) == _versions(expect)


def _versions(df):
    return sorted(tuple(r[c] for c in VERSION_COLS) for r in df.collect())


def test_audit_stream_equals_batch(spark, tmp_path):
    ff, rr = _feed().frames(spark)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _write_arrivals(spark, ff, src)
    job = audit_stream.AuditStream(spark, rr, out)
    job.run(feed_monitor.arrivals(spark, src, ff.schema), checkpoint=str(tmp_path / "ck")).awaitTermination()
    got = {r["category"]: r["count"] for r in job.summary().collect()}
    expect = {r["category"]: r["count"] for r in
              audit.change_summary(spark, reports=audit.AuditReports(ff, rr).reports()).collect()}
    assert got == expect
    assert got["Renamed or reparented"] == 1
    for name, report in audit.AuditReports(ff, rr).reports().items():
        assert collect_sorted(job.current_report(name), report.columns) == collect_sorted(report, report.columns)


def test_report_rows_follow_a_late_file_and_a_restart(spark, tmp_path):
    """Invented feeds: B2 first looks recoded to C3, until a late file shows that it stayed a month longer; A1 leaves and returns."""
    f, t = Feed(), dt.datetime(2025, 2, 10)
    a1, b2, c3 = ("A1", "Alpha", None), ("B2", "Beta", "N"), ("C3", "Beta ", "n")
    for month, providers, days in (("2025-01", [a1, b2], 0), ("2025-03", [c3], 40), ("2025-02", [b2], 75), ("2025-04", [("A1", "Alpha Two", "S"), c3], 110)):
        month_file(f, "f1", month, providers, delivered_at=t + dt.timedelta(days=days))
    ff, rr = f.frames(spark)
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))

    def rows_after(arrivals):
        _write_arrivals(spark, ff, src, upto=arrivals)
        job = audit_stream.AuditStream(spark, rr, out)
        job.run(feed_monitor.arrivals(spark, src, ff.schema), checkpoint=ck).awaitTermination()
        return sorted((tuple(r) for r in job.report_rows().collect()), key=str)

    one, two, three, four = (f"2025-0{i}.csv" for i in (1, 2, 3, 4))
    gone = lambda before, after: ("Removed", "Removed", "f1", before, after, "A1", None, "Alpha", None, None, None, None, None)
    recode = lambda before, after: ("Recoded", "Recoded", "f1", before, after, "B2", "C3", "Beta", None, "N", None, None, None)
    assert rows_after(2) == [recode(one, three), gone(one, three)]
    assert rows_after(3) == rows_after(3) == [recode(two, three), gone(one, two)]
    assert rows_after(4) == [
        ("Added", "Added", "f1", three, four, None, "A1", None, "Alpha Two", None, "S", None, None), recode(two, three),
        ("Removed then reappeared", "Reappeared with different identity (possible code reuse)", "f1", one, four, "A1", "A1",
         "Alpha", "Alpha Two", None, "S", two, 2), gone(one, two)]
