"""Exact duplicates, mixing, languages, toxicity, test items, preferences, token files and page text on small made-up rows."""

from __future__ import annotations

import os
import time

import duckdb
import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from snapshot_warehouse.llm import (decontaminate, exact_dedup, html_extract, labelled_pages, language, mixture, preference, queries,
                                    token_files, toxicity)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_equal_documents_match_the_sql(spark):
    tables = data_dir("sf0.001")
    got = sorted(map(tuple, queries.equal_documents(spark, tables).collect()))
    path = os.path.join(os.path.dirname(queries.__file__), "equal_documents.sql")
    with duckdb.connect() as db, open(path) as sql:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
        assert got == sorted(db.execute(sql.read()).fetchall())


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.encode(F.length(text).cast("string"), "UTF-8")])
def test_texts_decide_and_not_digests(spark, digest):
    rows = [(1, "aa", "", "", 1), (2, "bb", "", "", 1), (3, "aa", "", "", 1), (3, "aa", "", "", 1), (4, None, "", "", 1), (5, "", "", "", 1), (None, "cc", "", "", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_dedup.copy_groups(docs, digest, salts=3).collect())
    assert got == [("1", "3", 3, False), ("2", "2", 1, True), ("3", "3", 3, False), ("3", "3", 3, True), ("4", "5", 2, False), ("5", "5", 2, True), ("None", "None", 1, True)]
    names = ["extra", "_digest", "_salt", "_text", "_row", "a.b"]
    kept = exact_dedup.drop_copies(docs.withColumns({n: F.create_map(F.lit("k"), "n_chars") for n in names}), digest)
    assert kept.columns == [*docs.columns, *names]
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("2", "bb"), ("3", "aa"), ("5", ""), ("None", "cc")]
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_shares_are_cut_at_three_passes():
    assert mixture.share_out([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixture.share_out([300, 10, 90], [1, 2, 3]) == pytest.approx([100, 30, 270])
    assert mixture.share_out([0, 0], [1, 2]) == [0, 0]
    index = np.arange(1000)
    for n in (1, 2, 7, 1000):
        assert sorted(mixture.permuted(index[:n], np.full(n, n), np.full(n, 9))) == list(range(n))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 700), "en", (None, "a", "b", "c")[i * i % 4 if i % 9 else 3], 0) for i in range(900)] + [(900, None, "en", "d", 0), (1, "w w", "en", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    tables = mixture.mix_sources(docs, shards=5)
    got = mixture.words_taken(*tables).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    for source in {(r.source_size, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if (r.source_size, r.target) == source) - source[1]) <= 128
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixture.words_taken(*mixture.mix_sources(docs.repartition(7), shards=5)).collect()))
    assert mixture.words_taken(*mixture.mix_sources(docs.limit(0))).count() == 0


def test_languages_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    known = queries.table(spark, tables, "documents").select("doc_id", "lang")
    got = queries.document_languages(spark, tables).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "\u00bd \u00b2 \u2764\ufe0f"), (None, "x"), (None, "x")], "doc_id bigint, text string").withColumn("lang_pred", F.lit(0))
    assert [r.lang_pred for r in language.identify_language(odd, {"en": b"the and", "de": b"der und"}).collect()] == ["und", "und", "und", "en", "en"]
    assert language.letters("\u0939\u093f\u0928\u094d\u0926\u0940 1st").decode() == "\u0939\u093f\u0928\u094d\u0926\u0940 st"  # vowel signs stay in their word
    assert language.fit_dictionaries(spark.createDataFrame([], DOCS)) == {}


def test_training_text_comes_from_everywhere(spark):
    """Made-up texts: many copies of one, texts with a common opening, and one long text in a rare language."""
    opening = "share this opening " * 20
    rows = [("en", "copied " * 500)] * 300 + [("en", opening + f"{chr(97 + i % 26) * 6} " * 300) for i in range(200)]
    rows += [("fr", " ".join("abcdefghij"[i // 100 % 10] + "abcdefghij"[i // 10 % 10] + "abcdefghij"[i % 10] for i in range(1000))), ("de", None), (None, "x"), ("nl", "12")]
    got = language.fit_dictionaries(spark.createDataFrame(rows, "lang string, text string"), dictionary_bytes=20_000)
    assert list(got) == ["en", "fr"]
    assert len(got["en"]) == 20_000 and max(got["en"].count(b"copied"), got["en"].count(b"opening")) < 400
    assert all(chr(97 + i).encode() * 6 in got["en"] for i in range(26))
    assert 3999 <= len(got["fr"]) <= 4100  # all of its text


def test_training_on_a_long_text(spark):
    """A made-up text of five million characters is counted once, not for each place that may be drawn."""
    docs = spark.createDataFrame([("en", 5), ("de", 0)], "lang string, n int").withColumn("text", F.repeat(F.lit("some words "), F.col("n") * 90_000 + 1))
    start = time.monotonic()
    got = language.fit_dictionaries(docs, dictionary_bytes=2000)
    assert (len(got["en"]), got["de"]) == (2000, b"some words") and time.monotonic() - start < 30


def test_letters_of_ascii_and_other_texts():
    for text in ("Don't stop_it, 12 o'clock\x0b\x1cNOW\0!", " A\n\nb ", "", "7"):
        assert language.letters(text) == " ".join(language.WORDS.findall(text.lower())).encode()
    assert language.letters("\u212aelvin \u00c9t\u00e9") == "kelvin \u00e9t\u00e9".encode()


@pytest.mark.parametrize("abuse", [["idiot", "moron", "clown", "scum"], ["zug", "xo"]])
def test_toxicity_on_unseen_documents(spark, abuse):
    """Made-up sentences; some hold a term of abuse, which may be short or of any language."""
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeionrst"), 5)) for _ in range(400)]
    rows = [(i, " ".join([*rng.choice(words, 40), rng.choice(abuse) if i % 4 == 0 else "calm"]), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = docs.where("doc_id < 800").select("doc_id", "toxic")
    chain = queries.toxicity_chain(docs, labels)
    got = toxicity.score_toxicity(docs, chain).where("doc_id >= 800").collect()
    assert sum((r.p_toxic > 0.5) == (r.doc_id % 4 == 0) for r in got) >= 0.98 * len(got)
    assert toxicity.drop_toxic(docs, chain).where("doc_id % 4 = 0").count() <= 6
    # Each kind is a part of the toxic documents, told apart by their words.
    kinds = [{r.doc_id for r in got if r[f"p_kind_{k}"] > 0.5} for k in (1, 2)]
    assert all(len(k) >= 20 for k in kinds) and not kinds[0] & kinds[1]
    nothing = queries.toxicity_chain(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs.limit(3).union(spark.createDataFrame([(None, None, None)], docs.schema)), nothing).count() == 4


def test_finds_test_items(spark):
    rng = np.random.default_rng(2)
    text = lambda n: " ".join("".join(rng.choice(list("aeionrst"), 3)) for _ in range(n))
    items = [(i, text(n) + ". " + text(6) + ".") for i, n in enumerate((6, 20, 50, 300, 25, 9))] + [(9, None), (10, "")]
    docs = [(i, f"{text(200)} {(items[i][1] if i < 6 else '').upper()} {text(i * 40)}") for i in range(8)]
    half = items[2][1].split()[:28]
    docs += [(20, " ".join(half) + " " + text(90)), (21, None), (22, ""), (0, docs[0][1])]
    frame, bench = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    for size in (20_000, 3):
        found = decontaminate.find_leaks(frame, bench, index_items=size)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted([(0, 0), *((i, i) for i in range(6))])
        assert sorted(r.doc_id for r in decontaminate.drop_leaks(frame, bench, index_items=size).collect()) == [6, 7, 20, 21, 22]
    assert decontaminate.find_leaks(frame, bench.limit(0)).count() == 0


def test_questions_without_answers_are_leaks(spark):
    """Made-up items, compared with a search of every item in every document."""
    rng = np.random.default_rng(3)
    text = lambda n: " ".join("".join(rng.choice(list("aeionrst"), 3)) for _ in range(n))
    parts = [(text(q), text(a)) for q, a in ((7, 9), (12, 60), (90, 5), (5, 5), (3, 20), (40, 40))]
    items = [(i, f"{q}? {a}.") for i, (q, a) in enumerate(parts)] + [(6, text(30))]
    docs = [(10 * i + k, f"{text(150)} {held} {text(70)}") for i, (q, a) in enumerate(parts) for k, held in enumerate((q, a, f"{q} {a}", q[: len(q) // 2]))]
    docs.append((60, f"{text(9)} {items[6][1][:60]}"))
    runs = lambda t, n=5: {tuple(w[i : i + n]) for w in [t.replace("?", "").replace(".", "").split()] for i in range(len(w) - n + 1)}
    share = lambda part, doc: len(runs(part) & runs(doc)) / len(runs(part)) if runs(part) else 0
    expected = sorted((d, i) for d, doc in docs for i, item in items
                      if share(item, doc) >= 0.8 or ("?" in item and share(item.split("?")[0], doc) >= 0.8))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS item_id", "2 AS score")
    for threshold in (0.6, 0.2):
        found = decontaminate.find_leaks(frame, spark.createDataFrame(items, "item_id bigint, text string"), threshold).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == expected
    assert {(0, 0), (10, 1), (50, 5)} <= set(expected) and {r.doc_id for r in found if (r.answer_overlap or 0) < 0.8} >= {0, 10, 50}


def test_preferences_share_their_prompt(spark):
    """Invented chat turns."""
    schema = "conv_id bigint, turn bigint, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None)]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "Yes"), (2, 0, "user", "A")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "No"), (1, 4, None, "?"), (3, 0, "user", "B")], schema)
    got = {r.conv_id: r for r in preference.format_preferences(chosen, rejected).collect()}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert [tuple(p) for p in got[1].chosen] == [("<|im_start|>assistant\n", False), ("Yes<|im_end|>\n", True)]
    assert [p.train for p in got[1].rejected] == [False, True, False, False]
    assert (got[2].n_prompt_turns, len(got[2].chosen), got[2].rejected, got[3].chosen) == (0, 2, [], [])


@pytest.mark.parametrize("block", [4, 7, 1 << 22])
def test_token_counts(spark, tmp_path, block):
    files = {"a.bin": [5, 6, 0, 0, 7, 8, 9, 1, 2, 3, 4, 5, 6, 7, 8, 0, 1], "b.bin": [0], "c.bin": [], "d.bin": [1, 2, 3, 4, 5, 6, 7, 8, 9]}
    for name, tokens in files.items():
        np.array(tokens, dtype="uint16").tofile(tmp_path / name)
    got = [(r.path[-5:], r.doc_index, r.first_token, r.n_tokens) for r in token_files.token_counts(spark, str(tmp_path), 0, block_tokens=block).collect()]
    assert sorted(got) == [("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 11), ("a.bin", 3, 16, 1), ("b.bin", 0, 0, 0), ("d.bin", 0, 0, 9)]


def test_article_text():
    model = html_extract.train(labelled_pages.labelled_pages(800))
    right = total = 0
    for page in labelled_pages.labelled_pages(200, seed=77):
        nodes = html_extract.parse(page)
        for n, p in zip(nodes, html_extract.marginals(nodes, model), strict=True):
            if n.text is not None:
                total, right = total + 1, right + (n.label == (p > 0.5))
    assert right >= 0.96 * total
    assert html_extract.main_text("<nav><a href=/>Home</a></nav><article><h1>A &amp;  B</h1><p>One\n two<p>Three<script>x<</script></article><footer>&copy; us</footer>", model) == "A & B\nOne two\nThree"
    assert html_extract.main_text(None, model) == html_extract.main_text("<!-- open", model) == ""


@pytest.mark.parametrize("inner, expected", [
    ("<p>{x}<video src=a><p>{x}</p><audio src=b><object data=c><canvas><p>End", "{x}\n{x}\nEnd"),
    ("<p>{x}<svg width='3' /> goes on</p><p>{x}</p><svg><title/><path/></svg><p>End", "{x} goes on\n{x}\nEnd"),
    ("<p>{x} where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p><xmp><b>A</b> &amp;</xmp>", "{x} where x=2 holds\n<b>A</b> &amp;"),
    ("<p>{x} one <video src=a>Too old a browser</video>two <select><option>A<option>B</select>three</p>", "{x} one two three"),
])
def test_media_and_formulas_leave_the_article_whole(inner, expected):
    model = html_extract.train(labelled_pages.labelled_pages(800))
    text = "The boats came back with their catch and people waited on the wall for news of the weather."
    page = f"<nav><a href=/><svg><path/></svg>Home</a></nav><article>{inner}</article><footer>&copy; us</footer>"
    assert html_extract.main_text(page.replace("{x}", text), model) == expected.replace("{x}", text)


def test_quotes_outside_values_and_broken_pages():
    model = html_extract.train(labelled_pages.labelled_pages(800))
    text = "The boats came back with their catch and people waited on the wall for news of the weather."
    page = f"<nav><a href=/>Home</a></nav><article><p>{text} <a href=/o'neil>It</a></p><p>It's {text}</p><p>{text}</p></article>"
    assert html_extract.main_text(page, model) == f"{text} It\nIt's {text}\n{text}"
    start = time.perf_counter()
    for part, end in (("<div>", "</span></p></nav>"), ("<a ", ""), ("<svg>", "</video>"), ("<![CDATA[", ""), ("<script/>", ""), ("<a b='<i c=\"", "")):
        html_extract.main_text(part * 50_000 + end * 50_000, model)
    assert time.perf_counter() - start < 60  # were time to grow with the square, this would take minutes


def test_marginals_equal_brute_force():
    nodes = html_extract.parse("<div class=a><p>x</p><p>y</p></div><ul><li>z</li></ul>")
    model = html_extract.PageModel([[0.9, 0.1], [0.3, 0.7]], {f: (0.2 + 0.1 * (i % 5), 0.6 - 0.1 * (i % 4)) for i, f in enumerate(sorted({f for n in nodes for f in n.features}))})
    mass = np.zeros((len(nodes), 2))
    for states in np.ndindex(*[2] * len(nodes)):
        p = 1.0
        for i, (n, s) in enumerate(zip(nodes, states, strict=True)):
            p *= (model.step[states[n.parent]][s] if i else 1) * np.prod([model.fit[f][s] for f in n.features])
        for i, s in enumerate(states):
            mass[i, s] += p
    assert html_extract.marginals(nodes, model) == pytest.approx(mass[:, 1] / mass.sum(axis=1))


def test_toxicity_is_fitted_in_a_task(spark, monkeypatch):
    """The labelled texts must not take the driver's memory, where what fits them is missing here."""
    docs = spark.createDataFrame([(i, "plain words" if i % 2 else "made up abuse", 1 - i % 2) for i in range(20)], "doc_id bigint, text string, toxic int")
    monkeypatch.setattr(toxicity, "_telling", None)
    assert toxicity.fit_chain(docs, ["toxic"]).categories == ["toxic"]
    monkeypatch.undo()
    assert toxicity.fit_chain(docs.limit(0), ["toxic"]).categories == ["toxic"]
