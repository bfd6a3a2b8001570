"""Delivery-log operators against brute force over the delivery log."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from conftest import Feed, data_dir, line

from snapshot_warehouse.sources import files


def _log(name):
    d = data_dir(name)
    return pq.read_table(f"{d}/feed_files.parquet").to_pylist(), d


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_snapshots_months_and_late_files(spark, name):
    log, d = _log(name)
    ff = spark.read.parquet(f"{d}/feed_files.parquet")
    csv = [f for f in log if f["file_name"].endswith(".csv")]
    expect_idx = {}
    for feed in {f["feed"] for f in csv}:
        names = sorted((f for f in csv if f["feed"] == feed), key=lambda f: f["file_name"].encode())
        for i, f in enumerate(names):
            expect_idx[f["file_id"]] = i
    got = {r["file_id"]: r["snap_idx"] for r in files.list_snapshots(ff).collect()}
    assert got == expect_idx
    claimed = {r["file_id"]: (r["claimed_month"], r["well_formed"]) for r in files.claimed_months(ff).collect()}
    assert claimed == {f["file_id"]: (f["file_name"][:-4], bool(re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])",
                                                                              f["file_name"][:-4])))
                       for f in csv}
    late = {}
    for f in csv:
        n = sum(1 for g in csv if g["feed"] == f["feed"] and g["file_name"].encode() > f["file_name"].encode()
                and g["delivered_at"] < f["delivered_at"])
        if n:
            late[f["file_id"]] = n
    assert {r["file_id"]: r["overtaking_files"] for r in files.late_deliveries(ff).collect()} == late


def test_completeness_and_inventory(spark):
    f = Feed()
    f.add("a", "2025-01.csv", [line("P", "X")])
    f.add("a", "2025-03.csv", [])
    f.add("a", "2025-3.csv", [], header=[], byte_size=0)
    f.add("a", "notes.CSV", [], header=[])
    f.add("b", "readme.txt", [], header=[])
    ff, rr = f.frames(spark)
    missing = sorted((r["feed"], r["missing_month"]) for r in files.feed_completeness(ff).collect())
    assert missing == [("a", "2025-02"), ("b", "2025-01"), ("b", "2025-02"), ("b", "2025-03")]
    inv = {r["feed"]: tuple(r)[1:] for r in files.file_inventory(ff, rr).collect()}
    assert inv == {"a": (4, 3, 1, 1, 1, "2025-01.csv", "2025-3.csv"), "b": (1, 0, 0, 0, 0, None, None)}


def test_equal_delivery_times_do_not_overtake(spark):
    f = Feed()
    t = dt.datetime(2025, 3, 1)
    f.add("a", "2025-02.csv", [], delivered_at=t)
    f.add("a", "2025-03.csv", [], delivered_at=t)
    f.add("a", "2025-01.csv", [], delivered_at=t + dt.timedelta(days=40))
    ff, _ = f.frames(spark)
    assert {r["file_name"]: r["overtaking_files"] for r in files.late_deliveries(ff).collect()} == {"2025-01.csv": 2}
