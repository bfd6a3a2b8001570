"""Removal of repeated passages against a search that looks at every string."""

from __future__ import annotations

import hashlib
import random

import pytest

from snapshot_warehouse.llm import queries, repeats


def brute_force(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            if s in seen:
                gone[i : i + length] = [True] * length
            seen.add(s)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_rows():
    """Invented words; passages and whole texts are repeated, in part with small changes."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioulnstré") for _ in range(rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 25, 25, 60)]
    rows = []
    for i in range(90):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(3)]
        text = parts[0] + rng.choice(passages)[rng.randint(0, 9) :] + parts[1] + rng.choice(passages) + parts[2]
        rows.append((i * 3 % 101, text))
    rows += [(200, rows[5][1]), (201, rows[5][1]), (-4, rows[7][1][20:]), (202, "ha " * 300), (203, "ha " * 90), (204, None), (205, ""),
             (206, "x" * 99), (207, "x" * 101), (208, "x" * 99), (209, passages[3][:100]), (210, passages[3][1:100]), (211, "\0" * 150)]
    return rows


@pytest.mark.parametrize("group", [2048, 3])
def test_removes_what_starts_earlier(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = made_up_rows()
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5))
    assert sorted(map(tuple, queries.removal_summary(got).collect())) == brute_force(rows, 100)


def test_gives_texts_and_removed_passages(spark):
    passage = "the boats came back with their catch and people waited on the wall for news of the weather, all day long"
    rows = [(1, f"First: {passage}."), (2, f"Ünd {passage}! {passage}?"), (3, "é" + "ab" * 60), (4, "©" + "ab" * 60 + "."), (5, None)]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    n = len(passage)
    assert (got[1].text, got[1].removed) == (rows[0][1], [])
    assert got[2].text == "Ünd!?"  # the space before the passage is repeated too
    assert [tuple(p) for p in got[2].removed] == [(4, 5 + n), (6 + n, 7 + 2 * n)]
    assert (got[4].text, bytes(got[4].kept)) == ("\ufffd.", b"\xc2.")  # both characters end with the same byte
    assert (got[5].text, got[5].removed) == ("", [])
    for doc_id, text in rows:
        data, at, kept = (text or "").encode(), 0, b""
        for start, end in got[doc_id].removed:
            kept, at = kept + data[at:start], end
        assert kept + data[at:] == got[doc_id].kept


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeats.remove_repeats(empty).count() == 0
    text = "one two three four five six seven " * 2 + "and then the text goes on with other words until it is long enough"
    rows = spark.createDataFrame([(None, text, 1), (3, text, 2), (3, text, 2), (4, text, 3)], "doc_id bigint, text string, spans int")
    got = {(r.doc_id, r.n_removed) for r in queries.removal_summary(repeats.remove_repeats(rows)).collect()}
    assert got == {(None, 0), (3, 0), (4, len(text))}


def test_large_groups_take_few_rows(spark):
    """Made-up contexts of one anchor: halving them gives two rows each at most, and keeps every string until it stands alone."""
    rng = random.Random(4)
    side = lambda: "".join(rng.choice("ab ") * 8 for _ in range(8))
    rows = [(7, i, 1000, 64, (side() + "x" * 36 + side()).encode()) for i in range(300)]
    strings = lambda found: {bytes(r.bytes)[i : i + 100] for r in found if r.bytes for i in range(len(r.bytes) - 99)}
    contexts, room = spark.createDataFrame(rows, "key bigint, doc_id bigint, low bigint, lead int, bytes binary"), 64
    whole = strings(contexts.collect())
    while room:
        halved = repeats._halves(contexts, room, 100).collect()
        assert len(halved) <= 2 * contexts.count() and strings(r for r in halved if not r.settled) == whole
        contexts, room = spark.createDataFrame([(r.key, r.doc_id, r.low, r.lead, r.bytes) for r in halved if not r.settled], contexts.schema), room // 2
    assert {len(r.bytes) for r in contexts.collect()} == {100}
