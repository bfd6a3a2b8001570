"""Record files: framing, exact round trips in any order, and the same numbers as encoding whole texts."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapshot_warehouse.llm import token_records as records
from snapshot_warehouse.llm.queries import document_token_records, vocabulary

#: Made up for the test: marks, odd spaces, final sigma, special tokens inside words.
PARTS = ["Word", " ", "  ", "\n", "\t ", "e\u0301", " \u0301", "ΟΔΟΣ", "x<|endoftext|>y", "<|startoftext|>", "\x1c", "\x85", "\u3000", "don't", "'s", "12345", "!?", "漢字", "\u200d", "🙂🙂", "İ", "a" * 300]


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)]


def test_checksums_equal_a_bitwise_one():
    assert crc32c(b"123456789") == 0xE3069283
    parts = [np.random.default_rng(n).bytes(n) for n in (4, 8, 511, 512, 513, 1024, 5000)]
    assert records.masked_checksums(parts).tolist() == [masked(p) for p in parts]


def test_words_encode_as_whole_texts(monkeypatch):
    content = vocabulary("word_bpe_49k.json").decode()
    whole = Tokenizer.from_str(content)
    monkeypatch.setattr(records, "PIECE", 50)
    monkeypatch.setattr(records, "REMEMBERED", 100)
    texts = [None, *odd_texts(1500)]
    for text, ids in zip(texts, records.WordEncoder(content).encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_each_word_is_learned_once():
    encoder = records.WordEncoder(vocabulary("word_bpe_49k.json").decode())
    encoder.encode(["Word\nword word, WORD?! word***", "word.\n\nword"])
    assert set(encoder.units) == {"word", "", ",", "?!", "***", "."}


def test_round_trip(spark, tmp_path):
    texts = [*odd_texts(60), None, "", "word " * 30_000, "same", "same"]
    rows = [(1000 - 7 * i if i else None, t, "clash") for i, t in enumerate(texts)] + [(3, "same", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, file string").repartition(5)
    tokenizer = vocabulary("word_bpe_49k.json").decode()
    whole = Tokenizer.from_str(tokenizer)
    ids = lambda text: [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    index = records.write_token_records(docs, str(tmp_path / "r"), tokenizer, end_id=2)
    start = 0
    for got, (doc, text, _) in zip(records.read_records(index, str(tmp_path / "r")).orderBy("start").collect(), sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        assert (got.doc_id, got.start, got.n_tokens) == (doc, start, len(ids(text)))
        assert np.frombuffer(got.data, dtype="<u4").tolist() == ids(text)
        start += got.n_tokens
    shuffled = records.read_records(index.orderBy(F.rand(1)), str(tmp_path / "r"))
    assert {(r.start, bytes(r.data)) for r in shuffled.collect()} == {(r.start, bytes(r.data)) for r in records.read_records(index, str(tmp_path / "r")).collect()}

    name = index.first()["file"]
    data = (tmp_path / "r" / name).read_bytes()
    length = struct.unpack("<Q", data[:8])[0]
    assert data[8:12] == struct.pack("<I", masked(data[:8])) and data[12 + length : 16 + length] == struct.pack("<I", masked(data[12 : 12 + length]))
    (tmp_path / "r" / name).write_bytes(data[:13] + bytes([data[13] ^ 1]) + data[14:])
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, str(tmp_path / "r")).collect()


def test_empty_table(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert records.write_token_records(nothing, str(tmp_path / "r"), vocabulary("word_bpe_49k.json").decode(), 2).count() == 0


def test_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole, start = Tokenizer.from_str(vocabulary("word_bpe_49k.json").decode()), 0
    found = {r.doc_id: r for r in document_token_records(spark, tables).collect()}
    for doc_id, text in sorted(tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()):
        data = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert tuple(found.pop(doc_id)) == (doc_id, start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4
    assert not found


def test_short_parts_have_checksums():
    parts = [b"", b"a", b"ab", b"abc", b"abcd", b"abcde"]
    assert records.masked_checksums(parts).tolist() == [masked(p) for p in parts]


def test_numbers_take_two_bytes_where_they_fit(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    for end_id, width in ((2, 2), (70_000, 4)):
        index = records.write_token_records(docs, str(tmp_path / f"{width}"), vocabulary("word_bpe_49k.json").decode(), end_id)
        files = {r.file for r in index.select("file").distinct().collect()}
        size = sum((tmp_path / f"{width}" / f).stat().st_size for f in files)
        assert size == 2 * 16 + width * index.agg(F.sum("n_tokens")).first()[0]
        ends = [np.frombuffer(r.data, dtype="<u4")[-1] for r in records.read_records(index, str(tmp_path / f"{width}")).collect()]
        assert ends == [end_id] * 2
