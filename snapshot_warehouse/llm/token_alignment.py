"""How the tokens of two tokenizers correspond, counted over a corpus.

The places where tokens of both tokenizers end cut a text into groups; every
token of one tokenizer is linked with every token of the other in its group.
Texts are encoded once.  One pass over their tokens counts how many documents
hold each linked pair of numbers; a second one aligns them again and looks the
counts up.  Many texts are aligned at a time, laid end to end.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..session import store
from .arrays import slices
from .pair_counts import count_keys

#: How byte-level tokenizers split texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of texts that are aligned at a time, and pairs that a task holds before it merges them.
SLICE, HELD = 1 << 20, 1 << 21
#: Links of a group that are listed one by one; in a group with more, equal ones are counted.
LISTED = 64
#: White space characters in a row that only the slower of two equal encoders takes.
BLANK = 50_000


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves, the rest follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_encoding(content: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a byte-level tokenizers file and the bytes of its tokens.

    Tokens must be numbered in the order of their merges; then the least number
    that two neighbours can form is the merge that comes first.
    """
    model, letters = json.loads(content)["model"], byte_alphabet()
    special = {t["content"] for t in json.loads(content)["added_tokens"]}
    ranks = {bytes(letters[c] for c in entry): i for entry, i in model["vocab"].items() if entry not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokens aren't numbered in the order of their merges")
    spelled = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), spelled


class Side:
    """The tokens of one tokenizer in many texts."""

    def __init__(self, tokens: list[bytes], dtype: np.dtype, sizes: np.ndarray):
        self.ids = np.frombuffer(b"".join(tokens), dtype=dtype).astype(np.int64)
        self.per_text = np.array(list(map(len, tokens)), dtype=np.int64) // dtype.itemsize
        self.ends = np.cumsum(sizes[self.ids])

    def group(self, other: Side) -> None:
        """Number the groups; a token's group is the number of common ends before its own."""
        at = np.minimum(np.searchsorted(other.ends, self.ends), len(other.ends) - 1)
        self.last = other.ends[at] == self.ends if len(self.ends) else np.zeros(0, dtype=bool)
        self.of = np.cumsum(self.last) - self.last
        self.held = np.bincount(self.of)
        self.first = np.cumsum(self.held) - self.held


class Aligner:
    """A byte-level tokenizer (a) and a sentencepiece one (b) that adds a space in front, which a is given too."""

    def __init__(self, a: str, b: bytes):
        self.a, self.spelled_a = byte_level_encoding(a)
        self.patient = Tokenizer.from_str(a)
        self.patient.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b)
        self.spelled_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes = [np.array(list(map(len, s)), dtype=np.int64) for s in (self.spelled_a, self.spelled_b)]
        self.types = [np.min_scalar_type(len(s) - 1) for s in self.sizes]
        self.width = len(self.spelled_b)
        # The text of each number in a list of groups: followed by another of its side, or last of it.
        self.shown = [np.array([f"{i}{mark}" for mark in marks for i in range(len(s))], dtype=object) for marks, s in ((",|", self.spelled_a), (",;", self.spelled_b))]

    @staticmethod
    def _blank(text: str) -> bool:
        """Whether white space goes on for so long that the fast encoder gives up on it."""
        return len(text) > BLANK and re.search(rf"\s{{{BLANK}}}", text) is not None

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """The numbers of each text's tokens by a and b; none where either tokenizer changes the text."""
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True):
            data = " " + (text or "")
            a = [] if not text else self.patient.encode(data, add_special_tokens=False).ids if self._blank(data) else self.a.encode_ordinary(data)
            same = text and b"".join(map(self.spelled_a.__getitem__, a)) == data.encode() == b"".join(map(self.spelled_b.__getitem__, b))
            yield (np.array(a, dtype=self.types[0]).tobytes(), np.array(b, dtype=self.types[1]).tobytes()) if same else (b"", b"")

    def align(self, tokens_a: list[bytes], tokens_b: list[bytes]) -> tuple[Side, Side]:
        one, other = (Side(*side) for side in zip((tokens_a, tokens_b), self.types, self.sizes, strict=True))
        one.group(other)
        other.group(one)
        return one, other

    def links(self, a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs of numbers as a * width + b, the text of each and how often it stands for a link."""
        text = np.repeat(np.arange(len(a.per_text)), a.per_text)
        many = a.held * b.held > LISTED
        token = np.flatnonzero(~many[a.of])
        n = b.held[a.of[token]]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs = [np.repeat(a.ids[token], n) * self.width + b.ids[np.repeat(b.first[a.of[token]], n) + inner]]
        texts, times = [np.repeat(text[token], n)], [np.ones(len(inner), dtype=np.int64)]
        for g in np.flatnonzero(many).tolist():
            (x, n), (y, m) = (np.unique(s.ids[s.first[g] : s.first[g] + s.held[g]], return_counts=True) for s in (a, b))
            pairs.append((x[:, None] * self.width + y).ravel())
            times.append((n[:, None] * m).ravel())
            texts.append(np.full(len(pairs[-1]), text[a.first[g]]))
        return np.concatenate(pairs), np.concatenate(texts), np.concatenate(times)

    def show(self, a: Side, b: Side) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(a.ids) + len(b.ids), dtype=object)
        out[np.arange(len(a.ids)) + b.first[a.of]] = self.shown[0][a.ids + len(self.spelled_a) * a.last]
        out[np.arange(len(b.ids)) + (a.first + a.held)[b.of]] = self.shown[1][b.ids + self.width * b.last]
        ends = np.cumsum(a.per_text + b.per_text).tolist()
        listed = out.tolist()
        return ["".join(listed[x:y])[:-1] for x, y in zip([0, *ends], ends, strict=False)]


@lru_cache(maxsize=1)
def aligner(a: str, b: bytes) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(a, b)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    n = np.zeros(len(keys), dtype=np.int64)
    np.add.at(n, where, np.concatenate([n for _, n in parts]))
    return keys, n


def encode_texts(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """doc_id and the token numbers of each row's text by both tokenizers, as the bytes of the least integers that hold them."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = aligner(a, b)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts, SLICE):
                yield pd.DataFrame(known.encode(texts[part]), columns=["a", "b"]).assign(doc_id=batch["doc_id"].iloc[part].to_numpy())[["doc_id", "a", "b"]]

    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, a binary, b binary")


def linked_pairs(tokens: DataFrame, a: str, b: bytes) -> DataFrame:
    """How many rows of ``tokens`` hold a pair of token numbers linked, counted by task: key, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held = aligner(a, b), [(np.zeros(0, dtype=np.int64),) * 2]
        for batch in batches:
            ids = batch["a"].tolist(), batch["b"].tolist()
            for part in slices(ids[0], SLICE):
                pairs, text, _ = known.links(*known.align(ids[0][part], ids[1][part]))
                order = np.lexsort((text, pairs))
                pairs, text = pairs[order], text[order]
                new = np.append(True, (np.diff(pairs) != 0) | (np.diff(text) != 0))[: len(pairs)]
                held.append(np.unique(pairs[new], return_counts=True))
                if sum(len(k) for k, _ in held) > HELD:
                    held = [_merged(held)]
                    if len(held[0][0]) > HELD // 2:
                        yield pd.DataFrame(dict(zip(("key", "n"), held.pop(), strict=True)))
        if held:
            yield pd.DataFrame(dict(zip(("key", "n"), _merged(held), strict=True)))

    return tokens.select("a", "b").mapInPandas(count, "key bigint, n bigint")


def align_tokens(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, groups, n_a, n_b, n_groups, n_links, n_best, count_sum.

    a is the content of a byte-level tokenizers file, b that of a sentencepiece
    model that adds a space in front; a gets the text with that space.  groups
    lists the groups as ``a1,a2|b1;a3|b2,b3``.  count_sum adds, over all links,
    how many rows hold the link's pair; n_best counts the links whose pair is
    the most frequent one of its token of a, ties included.  A null or empty
    text, and one that either tokenizer changes, has no tokens and no links.
    """
    tokens = store(encode_texts(docs, a, b), "tokens")
    counts, width = count_keys(linked_pairs(tokens, a, b)), aligner(a, b).width
    # One row per entry of the vocabulary at most.
    most = counts.table(docs.sparkSession).groupBy(F.expr(f"key div {width}").alias("a")).agg(F.max("n").alias("n")).collect()
    top = np.zeros(len(aligner(a, b).spelled_a), dtype=np.int64)
    for r in most:
        top[r["a"]] = r["n"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = aligner(a, b)
        for batch in batches:
            ids = batch["a"].tolist(), batch["b"].tolist()
            for part in slices(ids[0], SLICE):
                one, other = known.align(ids[0][part], ids[1][part])
                pairs, text, times = known.links(one, other)
                distinct, where = np.unique(pairs, return_inverse=True)
                n = counts.look_up(distinct)
                best = n == top[distinct // width]
                total = lambda of, values, size=part.stop - part.start: (out := np.zeros(size, dtype=np.int64), np.add.at(out, of, values))[0]
                group_text = np.repeat(np.arange(part.stop - part.start), one.per_text)[one.last]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "groups": known.show(one, other), "n_a": one.per_text, "n_b": other.per_text,
                                    "n_groups": total(group_text, 1), "n_links": total(text, times), "n_best": total(text, times * best[where]),
                                    "count_sum": total(text, times * n[where])})

    return tokens.mapInPandas(align, f"doc_id {dict(docs.dtypes)['doc_id']}, groups string, " + ", ".join(
        f"{c} bigint" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")))
