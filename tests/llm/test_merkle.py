"""The manifest and its proofs against trees built level by level in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from snapshot_warehouse.llm import merkle
from snapshot_warehouse.llm.queries import manifest_proofs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over nodes, and for each node what stands left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((nodes[i - 1], "") if i % 2 else ("", nodes[i + 1] if i + 1 < len(nodes) else ""))
        nodes, at = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    record = lambda r, more=0: digest("".join(map(field, (r[0], r[3], r[2], None if r[4] is None else r[4] + more, r[1]))))
    groups = {}
    for r in sorted(rows):
        groups.setdefault((r[2] is not None, (r[2] or "").encode()), []).append(r)
    trees = [(found, *climb([record(r) for r in found])) for _, found in sorted(groups.items())]
    root, above = climb([t[1] for t in trees])
    out = {}
    for (found, subroot, paths), more in zip(trees, above, strict=True):
        for r, path in zip(found, paths, strict=True):
            node = record(r, int(zlib.crc32(str(r[0]).encode()) % 7 == 0))
            for left, right in path + more:
                node = digest(left + node + right)
            out[r[0]] = (record(r), subroot, root, digest("".join(a + b for a, b in path + more)), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 3, 1], [300, 129, 5, 128], [1] * 140])
def test_proofs_equal_a_level_by_level_tree(spark, tmp_path, sizes):
    rows, doc = [], 0
    for k, size in enumerate(sizes):
        for _ in range(size):
            doc += 3
            rows.append((doc, [None, "", "é" * 40, f"text {doc}"][doc % 4], None if k == 1 else f"l{k}é", [None, "s"][doc % 2], [None, 7, 99][doc % 3]))
    spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit(1)).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest_proofs(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected(rows) and len(got) == len(rows)


def test_positions_in_the_log_are_where_builders_write():
    for n in (1, 2, 3, 5, 8, 11, 128):
        height = merkle.tree_height(n)
        nodes = [digest(str(i)) for i in range(n)]
        log = merkle.completion_log(nodes, height)
        for level in range(height + 1):
            assert [log[merkle.log_position(level, merkle.np.int64(i), n)] for i in range(len(nodes))] == nodes
            nodes = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]


def test_repeated_and_empty_input(spark):
    leaves = spark.createDataFrame([(5, None, digest("a"))] * 3 + [(None, "x", digest("b"))], "id int, part string, digest string")
    manifest = merkle.build_manifest(leaves, "part", "id")
    proofs = merkle.inclusion_proofs(manifest)
    assert proofs.count() == 4 and proofs.where(merkle.fold_proof(F.col("digest"), F.col("proof")) == manifest.root()).count() == 4
    nothing = merkle.build_manifest(leaves.limit(0), "part", "id")
    assert nothing.root() is None and merkle.inclusion_proofs(nothing).count() == 0
