"""Aligned tokens against whole texts encoded and aligned one by one, and the hash that counts pairs."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from test_token_records import PARTS
from tokenizers import Tokenizer

from snapshot_warehouse.llm import pair_counts, token_alignment
from snapshot_warehouse.llm.queries import aligned_documents, vocabulary

#: Made up for the test: besides odd words and spaces, characters that one of the tokenizers rewrites.
MORE = [*PARTS, *PARTS, " ", " ", " the", " number", "\r\n", "▁", "<0x41>", "<s>", "ﬁ", "  x", "\u2028", "\xa0", "    ", "=====", "\x00"]


def brute(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode()), SentencePieceProcessor(model_proto=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    letters = token_alignment.byte_alphabet()
    docs, held = [], Counter()
    for text in texts:
        data, groups = (" " + (text or "")).encode(), []
        ids_a, ids_b = a.encode(data.decode(), add_special_tokens=False).ids, b.encode(text or "")
        in_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        in_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text and b"".join(in_a) == data == b"".join(in_b):
            ends = [np.cumsum(list(map(len, x))).tolist() for x in (in_a, in_b)]
            for end in sorted(set(ends[0]) & set(ends[1])):
                low = groups[-1][0] if groups else 0
                groups.append((end, *([i for i, e in zip(ids, es, strict=True) if low < e <= end] for ids, es in zip((ids_a, ids_b), ends, strict=True))))
        links = [(x, y) for _, xs, ys in groups for x in xs for y in ys]
        held.update(set(links))
        docs.append((groups, links))
    top = {}
    for (x, _), n in held.items():
        top[x] = max(top.get(x, 0), n)
    return [(sum(len(g[1]) for g in groups), sum(len(g[2]) for g in groups), len(groups), len(links), sum(held[k] == top[k[0]] for k in links), sum(held[k] for k in links),
             sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for _, x, y in groups).encode()).hexdigest() if groups else "")
            for groups, links in docs]


def test_alignment_equals_brute_force(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    texts = [None, "", " ", "the same words", "the same words", "word " * 5000, "x" + " " * 60_000 + "y", "\U0001f642" * 300, *("".join(rng.choices(MORE, k=rng.randint(1, 30))) for _ in range(1500))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, key string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(token_alignment, "SLICE", 50_000)
    monkeypatch.setattr(pair_counts, "SHARD", 500)
    monkeypatch.setattr(pair_counts, "LEAF", 20)
    got = {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, str(tmp_path)).collect()}
    expected = dict(enumerate(brute(texts)))
    assert [(texts[i], got[i], expected[i]) for i in expected if got[i] != expected[i]] == []
    assert sum(e[0] > 0 for e in expected.values()) > 500


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_documents(spark, str(tmp_path)).count() == 0


def test_hash_is_minimal_and_knows_its_keys():
    for n in (1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
        sizes, taken = pair_counts.perfect_hash(keys)
        slots = pair_counts.Slots(sizes, taken).of(keys)
        assert sorted(slots.tolist()) == list(range(n))
        by_slot = np.empty_like(keys)
        by_slot[slots] = keys
        known = pair_counts.Slots(sizes, taken, by_slot)
        assert (known.of(keys) == slots).all() and (known.of(keys + (1 << 41)) == -1).all()
