"""Benchmark decontamination: find the documents that hold test items.

The test items form a BM25 inverted index.  Every passage of every document is
a query against it.  Items are grouped in blocks, and each term keeps its
largest weight within a block, so that whole blocks are passed over when the
sum of these bounds cannot reach the threshold (block-max WAND); the items of
the remaining blocks are scored in full.  What is retrieved is then verified by
the overlap of word runs with the item's question and answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix, runs, slice_hashes
from .rows import keep_rows


def terms(text: str | None) -> np.ndarray:
    """Hashes of the text's words in order: runs of letters and digits, in lower case."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    return slice_hashes(data, *runs((data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))))


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + len(out)])
    return out


def question_words(text: str) -> int:
    """Number of words before the answer, which is an item's last sentence; a single sentence has none."""
    ends = [m.end() for m in re.finditer(r"[.?!]\s+(?=\S)", text)]
    return len(terms(text[: ends[-1]] if ends else text))


@dataclass
class Item:
    """A test item, its question, or a stretch of a long one: what is looked up, and the whole item's word runs to verify it."""

    item_id: int
    vocabulary: np.ndarray  # distinct terms
    weight: np.ndarray  # of these terms; they add up to 1
    runs: np.ndarray
    run_words: int
    question_runs: int


@dataclass
class Index:
    """Items in blocks, and for each heavy term the blocks it may count for, with its largest weight there."""

    items: list[Item]
    members: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # per block: terms, their weights, their items
    vocabulary: np.ndarray
    offsets: np.ndarray
    blocks: np.ndarray
    bounds: np.ndarray
    light: np.ndarray
    likely: np.ndarray


def _slot(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(44)).astype(np.int64)


def build_index(rows: list[tuple[int, str | None]], threshold: float = 0.6, shingle: int = 5, longest: int = 64, block_items: int = 4,
                k1: float = 1.2, b: float = 0.75) -> Index:
    """Index (item_id, text) in stretches of ``longest`` words at most, for searches with this threshold or a higher one.

    BM25 weights are divided by the score of the stretch itself, so a passage that holds all of it scores 1.
    A question that shares its stretch with the answer is also a stretch of its own, so it is found without the answer.
    Terms of an item that add up to less than half the threshold are only looked up for blocks that others suggest.
    """
    found = []
    for i, text in rows:
        words = terms(text)
        if size := min(shingle, len(words)):
            asked = question_words(text)
            verify = word_runs(words, size), size, max(0, asked - size + 1)
            if shingle <= asked < min(longest, len(words)):
                found.append((asked, i, words[:asked], verify))
            found += [(len(w), i, w, verify) for k in range(0, len(words), longest) if len(w := words[k : k + longest])]
    found.sort(key=lambda x: x[:2])
    df: dict[int, int] = {}
    for _, _, w, _ in found:
        for t in set(w.tolist()):
            df[t] = df.get(t, 0) + 1
    mean, items = np.mean([n for n, *_ in found] or [1]), []
    for n, i, w, verify in found:
        own, tf = np.unique(w, return_counts=True)
        seen = np.array([df[t] for t in own.tolist()])
        weight = np.log(1 + (len(found) - seen + 0.5) / (seen + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * n / mean))
        items.append(Item(i, own, weight / weight.sum(), *verify))
    postings: dict[tuple[int, int], float] = {}
    light = np.zeros(-(-len(items) // block_items))
    for k, item in enumerate(items):
        order = np.argsort(item.weight, kind="stable")
        upto = np.cumsum(item.weight[order])
        light[k // block_items] = max(light[k // block_items], upto[upto < threshold / 2].max(initial=0))
        for t in item.vocabulary[order[upto >= threshold / 2]].tolist():
            postings[t, k // block_items] = 0.0
    for k, item in enumerate(items):  # a heavy term of one item bounds its weight in all items of the block
        for t, w in zip(item.vocabulary.tolist(), item.weight.tolist(), strict=True):
            if (key := (t, k // block_items)) in postings:
                postings[key] = max(postings[key], w)
    keys = sorted(postings)
    vocabulary, first = np.unique(np.array([t for t, _ in keys], dtype=np.uint64), return_index=True)
    likely = np.zeros(1 << 20, dtype=bool)
    likely[_slot(vocabulary)] = True
    members = []
    for k in range(0, len(items), block_items):
        block = items[k : k + block_items]
        members.append((np.concatenate([x.vocabulary for x in block]), np.concatenate([x.weight for x in block]),
                        np.repeat(np.arange(k, k + len(block)), [len(x.vocabulary) for x in block])))
    return Index(items, members, vocabulary, np.append(first, len(keys)), np.array([k for _, k in keys], dtype=np.int64),
                 np.array([postings[k] for k in keys]), light, likely)


def retrieve(index: Index, words: np.ndarray, threshold: float, stride: int) -> dict[int, float]:
    """Items (by place in the index) that score the threshold or more in a passage of 2 * stride words, with their best score."""
    at = np.flatnonzero(index.likely[_slot(words)])
    place = np.searchsorted(index.vocabulary, words[at])
    real = index.vocabulary[np.minimum(place, len(index.vocabulary) - 1)] == words[at] if len(index.vocabulary) else np.zeros(len(at), dtype=bool)
    at, place = at[real], place[real]
    if not len(at):
        return {}
    # A word counts once in each stretch of ``stride`` words, and a passage is two stretches.
    stretch, place = np.divmod(np.unique(at // stride * len(index.vocabulary) + place), len(index.vocabulary))
    n = index.offsets[place + 1] - index.offsets[place]
    post = np.repeat(index.offsets[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
    cell, inverse = np.unique(np.repeat(stretch, n) * len(index.light) + index.blocks[post], return_inverse=True)
    bound = np.bincount(inverse, weights=index.bounds[post])
    after = np.minimum(np.searchsorted(cell, cell + len(index.light)), len(cell) - 1)
    pair = bound + np.where(cell[after] == cell + len(index.light), bound[after], 0)
    best: dict[int, float] = {}
    hopeful = {(int(c // len(index.light)), int(c % len(index.light))) for c in
               cell[pair + index.light[cell % len(index.light)] >= threshold - 1e-9]}
    # A passage may also begin one stretch before the only one with heavy terms.
    hopeful |= {(s - 1, k) for s, k in hopeful if s}
    last, passage = -1, words[:0]
    for s, k in sorted(hopeful):
        if s != last:
            last, passage = s, np.sort(words[s * stride : (s + 2) * stride])
        vocabulary, weight, item = index.members[k]
        held = passage[np.minimum(np.searchsorted(passage, vocabulary), len(passage) - 1)] == vocabulary
        scores = np.bincount(item[held] - item[0], weights=weight[held])
        for i in np.flatnonzero(scores >= threshold - 1e-9).tolist():
            best[item[0] + i] = max(float(scores[i]), best.get(item[0] + i, 0))
    return best


def held_items(index: Index, text: str | None, threshold: float, min_overlap: float, stride: int) -> list[tuple]:
    """Items that the text holds: item_id, score, overlap, question_overlap, answer_overlap."""
    words, best, out = terms(text), {}, []
    for i, score in retrieve(index, words, threshold, stride).items():
        item_id = index.items[i].item_id  # a long item may be found by several of its stretches
        best[item_id] = max((score, i), best.get(item_id, (0, i)))
    for item_id, (score, i) in best.items():
        item = index.items[i]
        held, q = np.isin(item.runs, word_runs(words, item.run_words)), item.question_runs
        question, answer = held[:q].mean() if q else None, held[q:].mean() if q < len(held) else None
        if held.mean() >= min_overlap or (q and question >= min_overlap):
            out.append((item_id, score, held.mean(), question, answer))
    return out


def _indexes(benchmark: DataFrame, threshold: float, shingle: int, stride: int, index_items: int) -> Iterator[Broadcast]:
    """Indexes of index_items items at most, which bounds what is sent to the executors at once."""
    parts = -(-benchmark.count() // index_items) or 1
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([tuple(r) for r in rows], threshold, shingle, stride))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.8, shingle: int = 5,
               stride: int = 64, index_items: int = 20_000) -> DataFrame:
    """Pairs of a document and a test item that it holds: doc_id, item_id, score, overlap, question_overlap, answer_overlap.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  The overlaps
    are the shares of the runs of five words of the item, its question and its
    answer that the document has; shorter items count as one run.  An item is
    held when its question or the whole of it reaches min_overlap, so a question
    without its answer is a leak too, and answer_overlap tells the two apart.
    The answer is the last of several sentences.  Documents are read whole.  Null or blank texts match nothing, repeated rows give repeated pairs.
    A benchmark of more than about index_items items is searched in parts, one
    after the other.
    """
    found = []
    for index in _indexes(benchmark, threshold, shingle, stride, index_items):
        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield pd.DataFrame([(doc_id, *held) for doc_id, text in zip(b["doc_id"], b["text"], strict=True)
                                    for held in held_items(index.value, text, threshold, min_overlap, stride)],
                                   columns=["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"])

        found.append(docs.select("doc_id", "text").mapInPandas(
            search, f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, score double, overlap double, "
                    "question_overlap double, answer_overlap double"))
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, min_overlap: float = 0.8, shingle: int = 5,
               stride: int = 64, index_items: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    for index in _indexes(benchmark, threshold, shingle, stride, index_items):
        docs = keep_rows(docs, lambda texts, index=index: [not held_items(index.value, t, threshold, min_overlap, stride) for t in texts])
    return docs
