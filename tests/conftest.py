"""Shared fixtures: one local session and builders for small feed tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from snapshot_warehouse import spec
from snapshot_warehouse.session import build_session

FEED_FILES_SCHEMA = ("file_id bigint, feed string, file_name string, header array<string>, "
                     "delivered_at timestamp_ntz, byte_size bigint")
RETURN_ROWS_SCHEMA = "file_id bigint, line_no int, " + ", ".join(f"{c} string" for c in spec.COLUMNS)
DIM_SCHEMA = ("provider_key bigint, org_code string, parent_org string, org_name string, valid_from date, "
              "valid_to date, is_current boolean, reason_status string, load_timestamp timestamp, "
              "last_seen_month date")
MONTH_DIM_SCHEMA = "month_start date, month_sequence int, calendar_year int, month_number int, month_name string"


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_dir(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


class Feed:
    """Builds feed_files and return_rows from compact descriptions of files."""

    def __init__(self):
        self.files: list[dict] = []
        self.rows: list[dict] = []
        self._next_id = 1

    def add(self, feed: str, file_name: str, lines: list[dict], header: list[str] | None = None,
            delivered_at: dt.datetime | None = None, byte_size: int | None = None,
            copies: tuple[int, ...] = ()) -> int:
        fid = self._next_id
        self._next_id += 1
        header = list(spec.SOURCE_HEADERS) if header is None else header
        self.files.append(dict(file_id=fid, feed=feed, file_name=file_name, header=header,
                               delivered_at=delivered_at or dt.datetime(2025, 1, 1) + dt.timedelta(hours=fid),
                               byte_size=(100 if header else 0) if byte_size is None else byte_size))
        for i, ln in enumerate(lines, start=1):
            row = {c: None for c in spec.COLUMNS}
            row.update(ln)
            row.update(file_id=fid, line_no=i)
            self.rows.append(row)
            if i in copies:
                self.rows.append(dict(row))
        return fid

    def frames(self, spark):
        ff = spark.createDataFrame([tuple(f[c] for c in ("file_id", "feed", "file_name", "header",
                                                           "delivered_at", "byte_size")) for f in self.files],
                                   FEED_FILES_SCHEMA)
        rr = spark.createDataFrame([tuple(r[c] for c in ["file_id", "line_no"] + spec.COLUMNS) for r in self.rows],
                                   RETURN_ROWS_SCHEMA)
        return ff, rr


def line(period=None, code=None, name=None, parent=None, **measures):
    d = dict(period=period, org_code=code, org_name=name, parent_org=parent)
    d.update(measures)
    return d


def month_file(feed: Feed, feed_name: str, month: str, providers: list[tuple], total: bool = True,
               period: str | None = None, **kw) -> int:
    """A well-formed monthly file: one line per (code, name, parent) and a totals line."""
    y, m = int(month[:4]), int(month[5:7])
    p = period or f"MSitAE-{spec.MONTH_NAMES[m - 1].upper()}-{y}"
    lines = [line(p, c, n, par, att_type1=str(10 + i)) for i, (c, n, par) in enumerate(providers)]
    if total:
        lines.append(line("TOTAL", None, "Total", None))
    return feed.add(feed_name, f"{month}.csv", lines, **kw)


def key(t):
    return tuple((x is None, str(x)) for x in t)


def collect_sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=key)


def model_sorted(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=key)
