"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other; each later model also sees the
earlier categories' probabilities.  In training these come from models that
did not see the document (out-of-fold), so that later models learn how far
earlier predictions can be trusted.  Evidence is the presence of certain words,
and of words that begin in certain ways, which also finds inflected forms.
Where labels know only one kind of toxicity, the kinds that come first in the
chain are told apart by the telling words that labelled documents share.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix, runs, shingles, slice_hashes
from .rows import keep_rows

#: Bytes of a word's beginning that count as evidence.
LENGTHS = range(4, 11)


def evidence(text: str | None) -> np.ndarray:
    """Hashes of every word of the text in lower case, and of its first 4 to 10 bytes; words are runs of letters."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    starts, ends = runs((data >= 128) | ((data >= 97) & (data <= 122)))
    long = [starts[ends - starts >= k] for k in LENGTHS]
    found = slice_hashes(data, np.concatenate([starts, *long]), np.concatenate([ends, *(s + k for s, k in zip(long, LENGTHS, strict=True))]))
    found[: len(starts)] = mix(found[: len(starts)] + np.uint64(1))  # a whole word is not the same as a beginning
    return found


@dataclass
class Chain:
    """A fitted chain: hashes of the words and beginnings it looks for, and per category the weights of these, of earlier categories and 1."""

    features: np.ndarray
    categories: list[str]
    weights: list[np.ndarray]

    def presence(self, texts: Sequence[str | None]) -> np.ndarray:
        """[text, feature]: 1 where the text has it."""
        out = np.zeros((len(texts), len(self.features)), dtype=np.float32)
        slot = lambda v: (v >> np.uint64(44)).astype(np.int64)
        likely = np.zeros(1 << 20, dtype=bool)
        likely[slot(self.features)] = True
        for row, text in zip(out, texts, strict=True):
            found = evidence(text)
            found = found[likely[slot(found)]]
            row[np.isin(self.features, found)] = 1
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """[text, category] probabilities."""
        for w in self.weights:
            x = np.column_stack([x, _apply(x, w)])
        return x[:, len(self.features) :]


def _apply(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 400) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient steps."""
    x1 = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1], penalty), 1e-3) / len(x)
    rate = 1 / (0.25 * np.linalg.eigvalsh(x1.T @ x1)[-1] / len(x) + ridge.max())
    x1 = x1.astype(np.float32)  # the steps mostly wait for memory
    w = ahead = np.zeros(x1.shape[1])
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ ahead.astype(np.float32), -30, 30)))
        new = ahead - rate * (x1.T @ (p - y).astype(np.float32) / len(x) + ridge * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def _telling(texts: Sequence[str | None], y: np.ndarray, most: int) -> np.ndarray:
    """The words and beginnings whose presence raises the odds of the label most, of those in several positive texts."""
    found = [np.unique(evidence(t)) for t, label in zip(texts, y, strict=True) if label == 1]
    yes, n1 = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *found]), return_counts=True)
    other = np.zeros(len(yes))
    for text, label in zip(texts, y, strict=True):  # one text at a time, which keeps memory small
        if label != 1 and len(yes):
            seen = np.unique(evidence(text))
            at = np.minimum(np.searchsorted(yes, seen), len(yes) - 1)
            other[at[yes[at] == seen]] += 1
    odds = np.log((n1 + 0.5) / (y.sum() - n1 + 0.5)) - np.log((other + 0.5) / (len(y) - y.sum() - other + 0.5))
    sure = odds / np.sqrt(1 / (n1 + 0.5) + 1 / (other + 0.5))
    good = (n1 >= max(3, 0.002 * y.sum())) & (odds > 2)
    return np.sort(yes[good][np.argsort(-sure[good], kind="stable")[:most]])


def _kinds(held: np.ndarray, kinds: int) -> np.ndarray:
    """[text, kind]: which kinds of telling features each text has, given [text, feature].

    Features that stand in the same texts are of one kind.  The most frequent
    come first; one that shares no text with any kind goes to the rarest.
    """
    out = np.zeros((len(held), kinds), dtype=bool)
    for f in np.argsort(-held.sum(axis=0), kind="stable") if kinds else ():
        has, n = held[:, f] > 0, out.sum(axis=0)
        shared = out[has].sum(axis=0) / np.maximum(1, n)
        out[:, np.lexsort((n, -shared))[0]] |= has
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """About max_rows rows of ``labels`` at most, drawn by a hash of doc_id, with the texts of ``docs``."""
    part = max_rows / max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < part * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # max_rows bounds its size


def fit_chain(sample: DataFrame, categories: list[str], kinds: int = 0, features: int = 400, folds: int = 5) -> Chain:
    """Fit the chain on a bounded sample of (doc_id, text, one 0/1 column per category), categories in chain order.

    With kinds, so many categories kind_1, kind_2 and on are put before these:
    groups of positive texts that have other telling words than the rest.
    The sample is brought to one task, which fits.  Rows with a null category are left
    out, and of near copies one is used, lest a much-copied text's chance words
    look telling.  Without rows, or with one class only, a category gets a
    constant probability.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for b in batches for row in zip(*b.to_pydict().values(), strict=True)]
        yield pa.RecordBatch.from_pydict({"chain": [pickle.dumps(_fit(rows, categories, kinds, features, folds))]})

    rows = sample.dropna(subset=categories).select("doc_id", "text", *categories)
    fitted = rows.repartition(1).mapInArrow(fit, "chain binary").first()
    return pickle.loads(fitted[0]) if fitted else _fit([], categories, kinds, features, folds)


def _fit(rows: list[tuple], categories: list[str], kinds: int, features: int, folds: int) -> Chain:
    """``fit_chain`` on rows of doc_id, text and one label per category."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    least = [shingles(r[1], 3).min(initial=2**64 - 1) for r in rows]  # near copies mostly share it
    rows = [rows[i] for i in np.sort(np.unique(np.array(least, dtype=np.uint64), return_index=True)[1])]
    texts, labels = [r[1] for r in rows], np.array([r[2:] for r in rows], dtype=float).reshape(len(rows), len(categories))
    positive = labels.max(axis=1, initial=0)
    chain = Chain(_telling(texts, positive, features), [*(f"kind_{k + 1}" for k in range(kinds)), *categories], [])
    x, fold = chain.presence(texts), np.arange(len(rows)) % folds
    labels = np.column_stack([_kinds(x * positive[:, None], kinds), labels])
    for y in labels.T:
        constant = lambda w: np.append(np.zeros(x.shape[1]), -20.0 if not len(w) or not w.any() else 20.0)
        fit = lambda keep, y=y: _logistic(x[keep], y[keep]) if 0 < y[keep].sum() < keep.sum() else constant(y[keep])
        chain.weights.append(fit(np.ones(len(rows), dtype=bool)))
        unseen = np.zeros(len(rows))
        for k in range(folds):
            unseen[fold == k] = _apply(x[fold == k], fit(fold != k))
        x = np.column_stack([x, unseen])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, text) with one probability column per category; the whole text is read.

    A null or empty text holds no evidence and gets each model's base rate.
    Other columns are ignored, and repeated rows are scored alike.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            p = chain.predict(chain.presence(b["text"].tolist()))
            yield pd.DataFrame({"doc_id": b["doc_id"]} | {f"p_{c}": p[:, i] for i, c in enumerate(chain.categories)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, " + ", ".join(f"p_{c} double" for c in chain.categories))


def drop_toxic(docs: DataFrame, chain: Chain, category: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose probability of the category is no more than threshold."""
    at = chain.categories.index(category)
    return keep_rows(docs, lambda texts: chain.predict(chain.presence(texts))[:, at] <= threshold)
