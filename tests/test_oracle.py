"""Spark queries against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from conftest import data_dir

from snapshot_warehouse.plans import queries as q
from snapshot_warehouse.plans.oracle import oracle_queries

TABLES = ("feed_files", "return_rows", "provider_dim", "month_dim")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(d, t)}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, tables, name):
    d, con = tables
    rel = con.sql(oracle_queries()[name])
    cols = [c for c in rel.columns]
    want = sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=_key)
    df = getattr(q, name)(spark, d)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert got == want
