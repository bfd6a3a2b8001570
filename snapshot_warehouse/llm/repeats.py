"""Removal of repeated passages: every byte of a string of min_length bytes that also starts earlier goes.

A suffix array of a whole corpus fits no machine, so the corpus is first cut to
the places where a repeat can be.  Every string of min_length bytes holds an
anchor: a short gram whose hash is the least around it, chosen alike wherever
the string stands.  Only anchors with equal hashes are compared, each with the
bytes that such strings can reach around it.  There, starts are put in suffix
order; in a run that shares min_length bytes, a start with a smaller position
beside it has a longest previous factor of that length, and is a later copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from .arrays import mix, runs, slice_hashes

GRAM = 36
#: Contexts of one anchor that are put in suffix order together; beyond it, they are first halved around longer anchors.
GROUP = 2048


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def anchors(data: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are least in some string of min_length bytes."""
    if len(data) < min_length:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    starts = np.arange(len(data) - GRAM + 1)
    hashed, width = slice_hashes(data, starts, starts + GRAM), min_length - GRAM + 1
    least = _slide(hashed, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(hashed == _slide(np.concatenate([edge, least, edge]), width, np.maximum))
    return at, hashed[at]


def later_copies(data: np.ndarray, starts: np.ndarray, order: np.ndarray, min_length: int) -> np.ndarray:
    """Which starts in ``data`` have a longest previous factor of min_length or more.

    order gives each start's rank of position; starts with one rank are one place.
    """
    hashed = slice_hashes(data, starts, starts + min_length)
    _, inverse, count = np.unique(hashed, return_inverse=True, return_counts=True)
    often = np.flatnonzero(count[inverse] > 1)  # a string that stands alone needs no place in the suffix order
    out = np.zeros(len(starts), dtype=bool)
    if len(often):
        often = often[np.argsort(order[often], kind="stable")]
        # No byte of UTF-8 is 255, and numpy's strings must not hold 0.
        suffixes = np.lib.stride_tricks.sliding_window_view(data + np.uint8(1), min_length)[starts[often]].copy().view(f"S{min_length}")[:, 0]
        suffix_order = np.argsort(suffixes, kind="stable")
        ranked, s = often[suffix_order], suffixes[suffix_order]
        first = np.concatenate(([True], s[1:] != s[:-1]))
        smallest = order[ranked[first]][np.cumsum(first) - 1]  # positions rise within a run, so its first is the smallest
        out[ranked] = order[ranked] > smallest
    return out


def _removed(size: int, spans: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes the [from, to) spans cover; they may overlap."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, spans[:, 0], 1)
    np.add.at(steps, spans[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def _pairs(lists, *names: str) -> np.ndarray:
    return np.array([[r[n] for n in names] for r in (lists if lists is not None else ())], dtype=np.int64).reshape(-1, len(names))


def _windows(doc: np.ndarray, low: np.ndarray, parts: list[bytes], min_length: int):
    """All strings of min_length bytes in the contexts: their starts in the joined bytes, documents and positions."""
    size = np.array([len(p) for p in parts])
    n = np.maximum(size - min_length + 1, 0)
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.repeat(np.cumsum(size) - size, n) + inner, np.repeat(doc, n), np.repeat(low, n) + inner


def _ranks(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rank of each place in the order of documents and positions; the same place has one rank."""
    order, new = np.lexsort((at, doc)), np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(doc[order]) != 0) | (np.diff(at[order]) != 0)
    out = np.empty(len(at), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def _spans(doc: np.ndarray, start: np.ndarray, min_length: int) -> pd.DataFrame:
    """Neighbouring starts of one document as one span."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1) if len(doc) else np.empty(0, dtype=int)
    return pd.DataFrame({"doc_id": doc[new], "from": start[new], "to": start[last] + min_length})


def _halves(contexts: DataFrame, room: int, min_length: int) -> DataFrame:
    """Contexts whose strings of min_length bytes have up to ``room`` bytes on a side of the anchor, as two with longer anchors.

    A string that reaches far to the left of the anchor holds the bytes just
    before it too, and any other string those just behind it.  settled marks
    halves that are copies as a whole; others are the first with their bytes.
    """
    left = room // 2
    longer, width = room - left, min_length - left

    def halve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, low, lead, data in b[["doc_id", "low", "lead", "bytes"]].itertuples(index=False):
                for at in (lead - longer, lead):
                    start, end = max(0, at - left), min(len(data), at + width + left)
                    if at >= 0 and at + width <= len(data) and end - start >= min_length:
                        out.append((doc_id, low + start, at - start, data[start:end]))
            if not out:
                continue
            doc, low, lead, parts = zip(*out, strict=True)
            doc, low, lead, size = np.array(doc), np.array(low), np.array(lead), np.array(list(map(len, parts)))
            data, start = np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum(size) - size
            key = slice_hashes(data, start + lead, start + lead + width)
            around = mix(slice_hashes(data, start, start + size) + lead.astype(np.uint64))
            order = np.lexsort((low, doc, around, key))
            alike = np.append(False, (np.diff(key[order]) == 0) & (np.diff(around[order]) == 0))
            moved = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(low[order]) != 0))
            first, later = order[~alike], order[alike & moved]
            yield pd.DataFrame({"key": key[first].view(np.int64), "around": around[first].view(np.int64), "doc_id": doc[first], "low": low[first],
                                "to": low[first] + size[first], "lead": lead[first], "bytes": [parts[i] for i in first]})
            if len(later):
                _, _, doc, at = _windows(doc[later], low[later], [parts[i] for i in later], min_length)
                yield _spans(doc, at, min_length).rename(columns={"from": "low"}).assign(key=None, around=None, lead=None, bytes=None)

    found = contexts.mapInPandas(halve, "key bigint, around bigint, doc_id bigint, low bigint, to bigint, lead int, bytes binary")
    copy, place = F.isnull("bytes"), F.struct("doc_id", "low")
    alike = Window.partitionBy("key", "around", F.when(copy, F.col("doc_id")))
    return found.withColumn("settled", copy | (place > F.min(place).over(alike))).drop("around")


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """One row per row of ``docs`` (doc_id bigint, text): doc_id, text, kept, removed.

    text is what stays of the text, and kept the same as exact UTF-8 bytes: a
    passage may begin or end within a character, whose rest shows as U+FFFD in
    text.  removed has the passages that went, as [from, to) in bytes of the
    given text, in order and apart from each other.

    A null text counts as empty.  Removed are all bytes covered by a string of
    min_length (over 36) bytes that also starts earlier, in a smaller
    doc_id or further up in the same document; strings are judged on the texts
    as given.  Rows that share a doc_id are one document to each other, and rows
    without doc_id are left whole.  An empty table gives an empty result.
    """
    reach = min_length - GRAM

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text in zip(b["doc_id"].tolist(), b["text"], strict=True):
                data = utf8(text)
                at, key = anchors(data, min_length)
                if len(at):
                    low = np.maximum(at - reach, 0)
                    around = mix(slice_hashes(data, low, np.minimum(at + GRAM + reach, len(data))) + (at - low).astype(np.uint64))
                    out.append((key.view(np.int64), around.view(np.int64), np.full(len(at), doc_id), at))
            if out:
                key, around, doc, at = map(np.concatenate, zip(*out, strict=True))
                # Of equal contexts in this batch only the first needs company elsewhere: the others are settled, and
                # neighbours among them travel as one stretch, longer by ``more`` bytes; -1 marks what is still open.
                order = np.lexsort((at, doc, around, key))
                later = np.zeros(len(at), dtype=bool)
                later[order[1:]] = (np.diff(key[order]) == 0) & (np.diff(around[order]) == 0) & ((np.diff(doc[order]) != 0) | (np.diff(at[order]) != 0))
                key[later] = mix(doc[later].astype(np.uint64) * np.uint64(31) + mix(at[later].astype(np.uint64) >> np.uint64(16))).view(np.int64)
                around[later] = 0
                joined = later[1:] & later[:-1] & (np.diff(doc) == 0) & (np.diff(at) >= 0) & (np.diff(at) <= min_length)
                first, last = np.append(True, ~joined), np.append(~joined, True)
                yield pd.DataFrame({"key": key[first], "around": around[first], "doc_id": doc[first], "at": at[first],
                                    "more": np.where(later[first], at[last] - at[first], -1)})

    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    same_key, same_context = Window.partitionBy("key"), Window.partitionBy("key", "around")
    place = F.struct("doc_id", "at")
    met = store(known.mapInPandas(find, "key bigint, around bigint, doc_id bigint, at int, more int")
                .withColumn("mixed", F.min("around").over(same_key) != F.max("around").over(same_key))
                .withColumn("later", (F.col("more") >= 0) | (place > F.min(place).over(same_context)))
                .where("later OR mixed").groupBy("doc_id")
                .agg(F.collect_list(F.when(F.col("later"), F.struct((F.col("at") - reach).alias("from"), (F.col("at") + F.greatest("more", F.lit(0)) + GRAM + reach).alias("to")))).alias("spans"),
                     F.collect_list(F.when(~F.col("later"), F.struct("at", "key"))).alias("open")), "met")

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text, open_ in b[["doc_id", "text", "open"]].itertuples(index=False):
                data = utf8(text)
                out += [(k, doc_id, low := max(0, at - reach), at - low, data[low : at + GRAM + reach].tobytes()) for at, k in _pairs(open_, "at", "key").tolist()]
            yield pd.DataFrame(out, columns=["key", "doc_id", "low", "lead", "bytes"])

    # The first of equal contexts is no copy of them, but may hold strings that stand in other contexts of its anchor.
    contexts = store(known.join(met.where(F.size("open") > 0).select("doc_id", "open"), "doc_id")
                     .mapInPandas(surroundings, "key bigint, doc_id bigint, low bigint, lead int, bytes binary"), "contexts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            waiting, held = [], 0
            for i, rows in enumerate(b["rows"]):
                waiting += [(r["doc_id"], r["low"], r["bytes"]) for r in rows]
                held += len(rows)
                if held > 2 * GROUP or i == len(b) - 1:
                    doc, low, parts = zip(*waiting, strict=True)
                    data, starts, doc, at = _windows(np.array(doc), np.array(low), parts, min_length)
                    copy = later_copies(data, starts, _ranks(doc, at), min_length)
                    yield _spans(doc[copy], at[copy], min_length)
                    waiting, held = [], 0

    found, room = [], reach
    while True:
        large = store(contexts.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP), "large-groups")
        found.append(contexts.join(large, "key", "left_anti").groupBy("key").agg(F.collect_list(F.struct("doc_id", "low", "bytes")).alias("rows"))
                     .where(F.size("rows") > 1).select("rows").mapInPandas(compare, "doc_id bigint, from bigint, to bigint"))
        if not room or large.isEmpty():  # without room a context is one string, and the first of its kind has nothing left to meet
            break
        halves = store(_halves(contexts.join(large, "key", "left_semi"), room, min_length), "halves")
        found.append(halves.where("settled").select("doc_id", F.col("low").alias("from"), "to"))
        contexts, room = halves.where("NOT settled"), room // 2
    more = reduce(DataFrame.union, found).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("more"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text, spans, more in b[["doc_id", "text", "spans", "more"]].itertuples(index=False):
                data = utf8(text)
                found = np.clip(np.concatenate([_pairs(spans, "from", "to"), _pairs(more, "from", "to")]), 0, len(data))
                # A context cut short by the text's ends may hold no whole string.
                gone = _removed(len(data), found[found[:, 1] - found[:, 0] >= min_length])
                out.append((doc_id, data[~gone].tobytes(), [{"from": x, "to": y} for x, y in np.column_stack(runs(gone)).tolist()]))
            yield pd.DataFrame(out, columns=["doc_id", "kept", "removed"])

    return (docs.select("doc_id", "text").join(met.select("doc_id", "spans"), "doc_id", "left").join(more, "doc_id", "left")
            .mapInPandas(finish, "doc_id bigint, kept binary, removed array<struct<from: bigint, to: bigint>>")
            .select("doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"), "kept", "removed"))
