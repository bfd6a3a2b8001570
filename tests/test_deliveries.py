"""Repeated deliveries: classification, what corrections changed, reloading a month and restating the warehouse."""

from __future__ import annotations

import model
import pytest
from conftest import  data_dir
from snapshot_warehouse.plans import pipelines
from snapshot_warehouse.plans import queries as q
from snapshot_warehouse.sinks import published_versions
from snapshot_warehouse.sources.tables import read_table

VERSION = ["org_code", "parent_org", "org_name", "valid_from", "valid_to", "is_current", "reason_status", "last_seen_month"]


def rows(spark, tables, *names):
    return [r.asDict() for n in names for r in read_table(spark, tables, n).collect()]


def test_a_month_without_staged_lines_is_refused(spark, tmp_path):
    tables, root = data_dir("sf0.001"), str(tmp_path)
    w = q._wh(spark, tables)
    with pytest.raises(ValueError, match="exactly one report month"):
        pipelines.transform_month(spark, q._staged_once(w), w.provider_dim, w.month_dim, root, "2031-01")
    assert published_versions(spark, f"{root}/dims") == []
    for query in (q.transform_month, q.scd2_close_absent):
        with pytest.raises(ValueError, match="exactly one report month"):
            query(spark, tables, "2031-01")
