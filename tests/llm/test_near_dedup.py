"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from snapshot_warehouse.llm import near_dedup


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(words, len(found))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()


def made_up_families():
    """Made-up texts in families whose members differ by more and more words, so many are near the limit."""
    rng = random.Random(5)
    rows = []
    for family in range(12):
        base = [str(rng.randrange(300)) for _ in range(rng.choice((3, 5, 20, 60, 150, 400)))]
        for _ in range(20):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                text[rng.randrange(len(text))] = rng.choice(("New", "word", "x", "éé"))
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
    return rows + [(2000, None), (2001, " \t\n"), (2002, "one"), (2003, "ONE"), (2004, "one two"), (2005, "a " * 500), (2006, "a " * 700)]


def components(rows, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows}
    label = {i: i for i in sets}
    find = lambda i: i if label[i] == i else find(label[i])
    for i in sets:
        for j in sets:
            if i < j and (both := len(sets[i] & sets[j])) and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                label[b] = a
    return sorted((i, len(sets[i]), find(i)) for i in sets)


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 512), (5, 80, 7)])
def test_finds_every_link(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = made_up_families()
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words, percent)
    assert sorted(map(tuple, got.collect())) == components(rows, words, percent)


def test_gives_all_links_between_different_texts(spark):
    rows, first = made_up_families(), {}
    for i, text in sorted(rows):
        if found := shingle_set(text, 4):
            first.setdefault(frozenset(found), i)
    links = [(i, j) for a, i in first.items() for b, j in first.items() if i > j and 100 * len(a & b) >= 85 * len(a | b)]
    got = near_dedup.similar_pairs(spark.createDataFrame(rows, "doc_id bigint, text string"), words=4, percent=85)
    assert sorted(map(tuple, got.collect())) == sorted(links)
    ends = {c for i, _, c in components(rows, 4, 85) if i in first.values()}
    assert len(links) > len(first) - len(ends)  # more than connect the components


def test_reads_no_texts_that_sketches_rule_out(spark, monkeypatch):
    """Made-up texts that have half of their words in common share sketch words, but are far from similar."""
    rng, asked, verified = random.Random(2), [], near_dedup._verified
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    common = words(100)
    rows = [(i, " ".join(common + words(100))) for i in range(12)]

    def record(docs, pairs, *how):
        asked.append(pairs.count())
        return verified(docs, pairs, *how)

    monkeypatch.setattr(near_dedup, "_verified", record)
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(i, i) for i in range(12)}
    assert sum(asked) == 0


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, key string, bits int"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a b c", "k", 1), (1, "a b c", "k", 1), (1, "a b c", "k", 1), (2, "a b c", "k", 1)], schema)
    assert sorted(map(str, near_dedup.near_duplicates(rows).collect())) == sorted(map(str, [
        *rows.selectExpr("doc_id", "IF(doc_id IS NULL, null, 1L) AS n_shingles", "IF(doc_id IS NULL, null, 1L) AS component_id").collect()]))
    assert sorted(str(r.doc_id) for r in near_dedup.drop_near_duplicates(rows).collect()) == ["1", "1", "None"]
