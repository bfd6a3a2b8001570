"""Recode lineage and identity clusters against brute force."""

from __future__ import annotations

import pytest

from snapshot_warehouse.operators import graph

RECODE_SCHEMA = ("status string, feed string, previous_month string, current_month string, org_name string, "
                 "parent_name string, previous_org_code string, current_org_code string")


def _links(spark, rows):
    return spark.createDataFrame([("Recoded", f, "", m, "n", "p", a, b) for f, m, a, b in rows], RECODE_SCHEMA)


def test_lineage_walks_back_to_the_first_code(spark):
    rows = [("f", "02.csv", "A", "B"), ("f", "04.csv", "B", "C"), ("f", "06.csv", "C", "D"),
            ("f", "03.csv", "X", "B"), ("g", "05.csv", "C", "E"), ("f", "07.csv", "Q", "R")]
    got = {(r["feed"], r["current_month"], r["org_code"]): (r["root_code"], r["hops"])
           for r in graph.recode_lineage(_links(spark, rows)).collect()}
    assert got == {("f", "02.csv", "B"): ("A", 1), ("f", "03.csv", "B"): ("X", 1),
                   ("f", "04.csv", "C"): ("X", 2), ("f", "06.csv", "D"): ("X", 3),
                   ("g", "05.csv", "E"): ("C", 1), ("f", "07.csv", "R"): ("Q", 1)}


def test_clusters_match_union_find(spark):
    edges = [("f", "B", "A"), ("f", "C", "B"), ("f", "E", "D"), ("f", "D", ""), ("g", "A", "Z"), ("f", "F", "E"),
             ("f", "K", "J"), ("f", "J", "I"), ("f", "I", "H"), ("f", "H", "G"), ("f", "G", "F")]
    df = spark.createDataFrame([("Recoded", f, "", "m", "n", "p", a, b) for f, a, b in edges], RECODE_SCHEMA)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for f, a, b in edges:
        if a and b:
            ra, rb = find((f, a)), find((f, b))
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expect = {}
    for members in groups.values():
        least = min(members, key=lambda n: n[1].encode())[1]
        for f, c in members:
            expect[(f, c)] = (least, len(members))
    got = {(r["feed"], r["org_code"]): (r["cluster_code"], r["cluster_size"])
           for r in graph.identity_clusters(df).collect()}
    assert got == expect


@pytest.mark.parametrize("length", [22, 80, 500])
def test_a_long_chain_is_one_cluster(spark, length):
    """Codes that fall from one recode to the next are the hardest order for spreading the least code."""
    codes = [f"{length - i:04d}" for i in range(length)]
    df = spark.createDataFrame([("Recoded", "f", "", "m", "n", "p", a, b) for a, b in zip(codes, codes[1:])],
                               RECODE_SCHEMA)
    got = graph.identity_clusters(df).collect()
    assert len(got) == length
    assert {(r["cluster_code"], r["cluster_size"]) for r in got} == {("0001", length)}


def test_components_of_loops_nulls_and_hubs(spark):
    edges = [(5, 5), (7, None), (None, 1)] + [(100 + i, 3) for i in range(50)] + [(120, 90), (90, 91)]
    got = dict(graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {5: 5} | {n: 3 for n in [3, 90, 91, *range(100, 150)]}
