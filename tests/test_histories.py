"""Version trails across recodes and attendances under today's parents, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import model
import pytest
from snapshot_warehouse.operators import graph
from snapshot_warehouse.sources.tables import read_table


def rows(df):
    return [r.asDict() for r in df.collect()]


def trails(links):
    """Each linked code's least reachable code, by merging sets."""
    group = {}
    for pair in links:
        a, b = (model.ckey(c) for c in pair)
        merged = group.get(a, {a}) | group.get(b, {b})
        for c in merged:
            group[c] = merged
    return {c: min(g) for c, g in group.items()}


def histories(versions, months, trail):
    by_code = defaultdict(list)
    for v in versions:
        by_code[model.ckey(v["org_code"])].append(v)
    out = []
    for code, found in by_code.items():
        for i, v in enumerate(sorted(found, key=lambda v: (v["valid_from"], v["provider_key"]))):
            out.append((trail.get(code, code), code, i + 1, v["org_code"], v["org_name"], v["parent_org"], v["valid_from"], v["valid_to"],
                        v["is_current"], v["reason_status"], tuple(m for m in sorted(months) if v["valid_from"] <= m < v["valid_to"])))
    return out


def regrouped(facts, versions):
    """Sums and codes of each month and parent, then and now."""
    by_key, latest = {v["provider_key"]: v for v in versions}, {}
    for v in sorted(versions, key=lambda v: (v["valid_from"], v["provider_key"])):
        latest[model.ckey(v["org_code"])] = v["parent_org"]
    out = defaultdict(lambda: [0, 0, set(), set()])
    for f in facts:
        v = by_key[f["provider_key"]]
        code = model.ckey(v["org_code"])
        for side, parent in enumerate((v["parent_org"], latest[code])):
            cell = out[f["month_start"], parent]
            cell[side] += sum(f[c] or 0 for c in ("att_type1", "att_type2", "att_other"))
            cell[2 + side].add(code)
    return {(*k, a, b, len(c), len(d)) for k, (a, b, c, d) in out.items()}


def version(key, code, parent, start, end="9999-12-31"):
    day = dt.date.fromisoformat
    return (key, code, parent, "Name", day(start), day(end), end.startswith("9999"), "New provider", dt.datetime(2025, 1, 1), day(start))


def test_a_trail_is_walked_in_both_directions(spark):
    links = spark.createDataFrame([("c3", "B2"), ("b2 ", "D4"), ("a1", "d4"), ("x", "y")], "previous_org_code string, current_org_code string")
    walk = lambda code: {tuple(r) for r in graph.recode_trails(links, code).collect()}
    whole = {(c, "a1") for c in ("a1", "b2", "c3", "d4")}
    assert walk("C3 ") == whole and walk("none") == {("none", "none")} and walk(None) == whole | {("x", "x"), ("y", "x")}
