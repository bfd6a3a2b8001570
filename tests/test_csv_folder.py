"""The header-binding CSV folder reader on files written by the test."""

from __future__ import annotations

import csv
import os

import pytest

from snapshot_warehouse import spec
from snapshot_warehouse.__main__ import main
from snapshot_warehouse.plans.pipelines import audit_feed_folder
from snapshot_warehouse.sinks import read_current


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(r)


def test_files_on_disk_become_a_published_warehouse(spark, tmp_path):
    """Invented monthly files go through the command line's jobs: land, load and audit."""
    root, tables, warehouse = (str(tmp_path / n) for n in ("feeds", "tables", "warehouse"))
    month = lambda name, rows: [[f"MSitAE-{name}-2025", code, "North", org, str(n), *["0"] * 17] for code, org, n in rows] + [
        ["TOTAL", "", "", "", str(sum(r[2] for r in rows)), *["0"] * 17]]
    _write(f"{root}/feed + one/2025-01.csv", spec.SOURCE_HEADERS, month("JANUARY", [("A1", "Alpha", 5), ("B2", "Beta", 6)]))
    _write(f"{root}/feed + one/2025-02.csv", spec.SOURCE_HEADERS, month("FEBRUARY", [("A1", "Alpha\nand Co", 7), ("C3", "Beta", 8)]))
    _write(f"{root}/feed + one/2025-03.csv", [*spec.SOURCE_HEADERS, "", ""], [])
    for name in ("2025-04.csv", "notes.txt"):
        open(f"{root}/feed + one/{name}", "w").close()
    main(["land", root, tables])
    log = {r.file_name: r for r in spark.read.parquet(f"{tables}/feed_files.parquet").collect()}
    assert {r.feed for r in log.values()} == {"feed + one"} and len({r.file_id for r in log.values()}) == 5
    assert {n: (len(r.header), r.byte_size > 0) for n, r in log.items()} == {
        "2025-01.csv": (22, True), "2025-02.csv": (22, True), "2025-03.csv": (22, True), "2025-04.csv": (0, False), "notes.txt": (0, False)}

    main(["load", tables, warehouse])
    refused = {r.file_name for r in read_current(spark, f"{warehouse}/staging", "quarantine").collect()}
    assert refused == {"2025-03.csv", "2025-04.csv"}
    dim = read_current(spark, f"{warehouse}/dims", "provider_dim").orderBy("org_code", "valid_from")
    assert [(r.org_code, r.org_name, str(r.valid_from)) for r in dim.collect()] == [
        ("A1", "Alpha", "2025-01-01"), ("A1", "Alpha\nand Co", "2025-02-01"), ("B2", "Beta", "2025-01-01"), ("C3", "Beta", "2025-02-01")]
    facts = read_current(spark, f"{warehouse}/fact_monthly", "facts")
    assert sorted((r.org_code, r.att_type1) for r in facts.collect()) == [("A1", 5), ("A1", 7), ("B2", 6), ("C3", 8)]

    main(["audit", tables, str(tmp_path / "audit")])
    found = read_current(spark, str(tmp_path / "audit"), "recoded").collect()
    assert [(r.previous_org_code, r.current_org_code) for r in found] == [("B2", "C3")]


def test_a_folder_becomes_dimensions_and_an_audit_in_one_command_each(spark, tmp_path):
    """Invented feeds: one with a recode, one without changes, and files without codes or bytes."""
    root, warehouse, reports = (str(tmp_path / n) for n in ("feeds", "warehouse", "reports"))
    lines = lambda month, codes: [[f"MSitAE-{month}-2025", c, "NA" if c == "Q9" else "North", "Alpha", "5", *["0"] * 17] for c in codes] + [
        ["TOTAL", "", "", "", "5", *["0"] * 17]]
    _write(f"{root}/f1/2025-01.csv", spec.SOURCE_HEADERS, lines("JANUARY", ["A1", "Q9"]))
    _write(f"{root}/f1/2025-02.csv", spec.SOURCE_HEADERS, lines("FEBRUARY", ["B2", "Q9"]))
    _write(f"{root}/f2/2025-01.csv", ["Comment"], [["no codes"]])
    open(f"{root}/f2/2025-02.csv", "w").close()
    main(["load-folder", root, warehouse])
    dims = lambda w: {(r.org_code, r.parent_org, str(r.valid_from)) for r in read_current(spark, f"{w}/dims", "provider_dim").collect()}
    assert dims(warehouse) == {("A1", "North", "2025-01-01"), ("B2", "North", "2025-02-01"), ("Q9", None, "2025-01-01")}
    assert {(r.feed, r.file_name, r.byte_size > 0) for r in read_current(spark, f"{warehouse}/landed", "files").collect()} == {
        ("f1", "2025-01.csv", True), ("f1", "2025-02.csv", True), ("f2", "2025-01.csv", True), ("f2", "2025-02.csv", False)}
    assert {r.feed for r in read_current(spark, f"{warehouse}/staging", "quarantine").collect()} == {"f2"}
    main(["load-folder", root, warehouse + "-again", "--null-token", "", "--null-token", "none"])
    assert ("Q9", "NA", "2025-01-01") in dims(warehouse + "-again")

    with pytest.warns(UserWarning) as told:
        main(["audit-folder", root, reports])
    assert [str(w.message).split()[0] for w in told if "not audited" in str(w.message)] == ["f2/2025-01.csv", "f2/2025-02.csv"]
    counts = {(r.feed, r.category): r["count"] for r in read_current(spark, reports, "summary").collect()}
    assert counts == {(f, c): int((f, c) == ("f1", "Recoded")) for f in ("f1", "f2") for c in spec.SUMMARY_CATEGORIES}
    quiet = str(tmp_path / "quiet")
    _write(f"{quiet}/f1/2025-01.csv", spec.SOURCE_HEADERS, lines("JANUARY", ["A1"]))
    assert {r["count"] for r in audit_feed_folder(spark, quiet, reports + "-quiet").collect()} == {0}
    assert not os.path.exists(reports + "-quiet")
