"""Plan checks: no Python in batch queries, no Cartesian products or nested-loop joins."""

from __future__ import annotations

import pytest
from conftest import data_dir

from snapshot_warehouse.plans import queries as q
from snapshot_warehouse.sources.tables import read_table

BATCH_QUERIES = [
    "list_snapshots", "claimed_months", "resolve_headers", "file_inventory", "feed_completeness",
    "late_deliveries", "landing_duplicates", "drop_total_rows", "check_total_row", "check_single_period",
    "derive_report_month", "check_claimed_month", "check_staging_fit", "rejected_files", "stage_feed_files",
    "staged_batch_months", "duplicate_codes", "unparseable_measures", "month_rows", "extend_month_dim",
    "changed_providers", "scd2_touch", "assign_surrogate_keys", "transform_month", "scd2_history",
    "catch_up_loads", "load_fact_monthly",
    "first_row_per_code", "snapshot_pairs", "key_diff", "renamed_or_reparented", "recoded", "added_codes",
    "removed_codes", "reappeared_codes", "audit_keys",
    
    "totals_mismatches",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_slow_operators(spark, name):
    df = getattr(q, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    bad = [op for op in FORBIDDEN if op in plan]
    assert not bad, bad


@pytest.mark.parametrize("name", ["recoded", "removed_codes", "added_codes", "reappeared_codes"])
def test_audit_reports_read_the_lines_once(spark, name):
    df = getattr(q, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("line_no#") > 0 and sum("Relation" in row and "line_no#" in row for row in plan.splitlines()) == 1


def test_command_line_runs_a_query(spark, capsys, tmp_path):
    from snapshot_warehouse.__main__ import available, main

    assert "audit_keys" in available() and "month_load" not in available()
    main(["list_snapshots", data_dir("sf0.001"), "--show", "3"])
    assert "snap_idx" in capsys.readouterr().out
    out = str(tmp_path / "out")
    main(["claimed_months", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_one_months_lines_are_filtered_in_the_scan(spark):
    files, lines = (read_table(spark, data_dir("sf0.001"), t) for t in ("feed_files", "return_rows"))
    of_month = files.filter("file_name = '2023-01.csv'")
    found = q.month_lines(of_month, lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(file_id" in plan or "PushedFilters: [Or(EqualTo(file_id" in plan or "PushedFilters: [IsNotNull(file_id), EqualTo(file_id" in plan
    assert found.count() == lines.join(of_month, "file_id", "left_semi").count() > 0
