"""Token numbers as length-delimited binary records, with an index of where each record is.

A record is framed as TFRecord readers expect: its length (8 bytes), a masked
CRC-32C of the length (4), the data, and a masked CRC-32C of the data (4), all
little-endian.  The data are token numbers, of 16 bits each where all numbers of
the vocabulary fit, else of 32.  The index is a Parquet table
with one row per record, so records can be read in any order, such as a shuffled
one, by sorting the index.
"""

from __future__ import annotations

import io
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .arrays import slices
from .token_files import open_path

#: The bytes of a record are checked in stretches of this length, many at a time.
STRETCH = 512
#: Words whose numbers a task remembers, and characters that are encoded at a time.
REMEMBERED, PIECE = 600_000, 1 << 23
#: Latin letters, and a word of them with or without marks behind it.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN = f"^(?P<unit>{LETTERS})(?P<mark>[!-/:-@\\[-`{{-~]*)$"
INDEX = "doc_id bigint, file string, record int, offset bigint, n_tokens bigint, first_in_file bigint"


def _after_zeros(table: np.ndarray, crc: np.ndarray, zeros: int) -> np.ndarray:
    for _ in range(zeros):
        crc = table[crc & 255] ^ (crc >> np.uint32(8))
    return crc


@lru_cache
def _tables() -> tuple[np.ndarray, list[list[int]]]:
    """CRC-32C of each byte followed by 0 to 3 zeros, and of each byte of a checksum followed by a whole stretch of zeros."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> np.uint32(1)) ^ np.uint32(0x82F63B78), byte >> np.uint32(1))
    near = np.stack([_after_zeros(byte, byte, n) for n in range(4)])
    values = np.arange(256, dtype=np.uint32)
    return near, [_after_zeros(byte, values << np.uint32(8 * k), STRETCH).tolist() for k in range(4)]


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """The CRC-32C of each part, rotated and shifted as record files hold it."""
    near, far = _tables()
    stretches = [-(-len(p) // STRETCH) for p in parts]
    # Zeros in front don't change a checksum that starts from 0; its usual start is the same as inverting the first 4 bytes.
    data = np.zeros((sum(stretches), STRETCH // 4), dtype="<u4")
    flat, end = data.view(np.uint8).ravel(), 0
    for part, n in zip(parts, stretches, strict=True):
        end += n * STRETCH
        flat[end - len(part) : end] = np.frombuffer(part, dtype=np.uint8)
        flat[end - len(part) : end][:4] ^= 255
    crc = np.zeros(len(data), dtype=np.uint32)
    for column in np.ascontiguousarray(data.T):
        crc ^= column
        crc = near[3][crc & 255] ^ near[2][crc >> 8 & 255] ^ near[1][crc >> 16 & 255] ^ near[0][crc >> 24]
    found, out, (a, b, c, d) = iter(crc.tolist()), [], far
    for part, n in zip(parts, stretches, strict=True):
        whole, left = 0, 0xFFFFFFFF >> 8 * min(len(part), 4)  # a short part leaves some of the usual start
        for _ in range(n):
            whole = a[whole & 255] ^ b[whole >> 8 & 255] ^ c[whole >> 16 & 255] ^ d[whole >> 24] ^ next(found)
        out.append(whole ^ left ^ 0xFFFFFFFF)
    crc = np.array(out, dtype=np.uint32)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frames(parts: list[bytes]) -> list[bytes]:
    """Each part as a record."""
    lengths = [len(p).to_bytes(8, "little") for p in parts]
    checks = masked_checksums(lengths + parts).astype("<u4").tobytes()
    check = lambda i: checks[4 * i : 4 * i + 4]
    return [b"".join((n, check(i), p, check(len(parts) + i))) for i, (n, p) in enumerate(zip(lengths, parts, strict=True))]


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and white space and sets letters apart from punctuation.

    No token of such a tokenizer reaches over a space, so a text's numbers are
    those of its words, and those of a plain word are the same with and without
    marks behind it.  They are remembered.  Words are told apart and put
    together again in whole columns, as a text has far more words than new ones.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        content = json.loads(tokenizer)
        vocabulary, end = self.tokenizer.get_vocab(), content["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        # Plain words in lower case need no more preparation than their letters written as the vocabulary has them.
        self.plain = Tokenizer.from_str(json.dumps(content | {"normalizer": None, "pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": " "}}))
        letters = "".join(re.findall(LETTERS, "".join(map(chr, range(256)))))
        self.written = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.units: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token numbers of each whole text as 32-bit integers, without special tokens around them."""
        owner, pieces = [], []
        for i, text in enumerate(texts):
            start = 0
            while text and start < len(text):
                end = text.find(" ", start + PIECE)
                end = end if end > 0 else len(text)
                owner.append(i)
                pieces.append(text[start:end])
                start = end
        out: list[list[bytes]] = [[] for _ in texts]
        for part in slices(pieces, PIECE):
            for i, ids in zip(owner[part], self._words(pieces[part]), strict=True):
                out[i].append(ids)
        return list(map(b"".join, out))

    def _words(self, texts: list[str]) -> list[bytes]:
        words = pc.split_pattern(pa.array([t.replace("\n", " ") for t in texts], pa.large_string()), " ")
        distinct = words.flatten().dictionary_encode()
        plain = pc.extract_regex(distinct.dictionary, PLAIN)
        unit = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "unit")), distinct.dictionary)
        mark = pc.fill_null(pc.struct_field(plain, "mark"), "")
        ids = pc.binary_join_element_wise(self._ids(unit), self._ids(mark), pa.scalar(b"", pa.large_binary())).take(distinct.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [data[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)]

    def _ids(self, units: pa.Array) -> pa.Array:
        distinct = units.dictionary_encode()
        names = distinct.dictionary.to_pylist()
        if len(self.units) > REMEMBERED:
            self.units.clear()
        self._learn([u for u in names if u not in self.units])
        return pa.array([self.units[u] for u in names], pa.large_binary()).take(distinct.indices)

    def _learn(self, units: list[str]) -> None:
        """Plain units are encoded in one text: each ends with its only token that ends a word."""
        letters = re.compile(LETTERS)
        plain, rest = [], []
        for u in units:
            (plain if letters.fullmatch(u) else rest).append(u)
        ids = np.array(self.plain.encode_batch_fast([" ".join(plain).translate(self.written)], add_special_tokens=False)[0].ids, dtype="<u4")
        data, bounds = ids.tobytes(), [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
        self.units.update((u, data[x:y]) for u, x, y in zip(plain, bounds[:-1], bounds[1:], strict=True))
        for unit, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.units[unit] = np.array(found.ids, dtype="<u4").tobytes()


@lru_cache
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the tokens of every row of ``docs`` (doc_id bigint, text) and end_id after each; returns the index.

    tokenizer is the content of a tokenizers file that drops white space.
    Records are in order of doc_id, null first, over files in order of their
    names.  A null text counts as empty; repeated rows are records of their
    own.  ``folder`` must be new.  A task that runs twice leaves a file that the
    index doesn't name.
    """
    end, highest = np.uint32(end_id).tobytes(), max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
    width = 2 if highest < 1 << 16 else 4

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        known, (system, inner) = encoder(tokenizer), open_path(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.tfrecord"
        record = offset = first = 0
        with system.open_output_stream(f"{inner}/{name}") as out:
            for b in batches:
                parts = [ids + end for ids in known.encode(b["text"].tolist())]
                framed = frames(parts if width == 4 else [np.frombuffer(p, dtype="<u4").astype("<u2").tobytes() for p in parts])
                out.write(b"".join(framed))
                size, n = (np.array(list(map(len, x)), dtype=np.int64) for x in (framed, parts))
                yield pd.DataFrame({"doc_id": b["doc_id"], "file": name, "record": np.arange(record, record + len(b)), "offset": offset + np.cumsum(size) - size,
                                    "n_tokens": n // 4, "first_in_file": first + (np.cumsum(n) - n) // 4})
                record, offset, first = record + len(b), offset + int(size.sum()), first + int(n.sum()) // 4

    system, inner = open_path(folder)
    system.create_dir(inner)
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index: doc_id, file, record (its number in the file), offset, n_tokens, and start: the tokens in all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = files.select("file", (F.sum("held").over(Window.orderBy("file")) - F.col("held")).alias("before"))
    return index.join(before, "file").withColumn("start", F.col("before") + F.col("first_in_file")).drop("before", "first_in_file")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The rows of ``index``, in whatever order they are, with their records' token numbers as 32-bit integers in data.

    Neighbours in a file are read in one go.  A record whose checksums don't fit is refused.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inner = open_path(folder)
        name, source = None, None
        for b in batches:
            lengths, parts, checks = [], [], []
            for file, offset in zip(b["file"], b["offset"].tolist(), strict=True):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, io.BufferedReader(system.open_input_file(f"{inner}/{file}"), 1 << 20)
                source.seek(offset)
                head = source.read(12)
                parts.append(source.read(int.from_bytes(head[:8], "little")))
                lengths.append(head[:8])
                checks += [head[8:], source.read(4)]
            held = np.frombuffer(b"".join(checks[::2] + checks[1::2]), dtype="<u4")
            if not np.array_equal(held, masked_checksums(lengths + parts)):
                raise ValueError(f"damaged record in {folder}")
            # A record of n numbers takes 2n or 4n bytes; none is empty, as each ends with the end's number.
            yield b.assign(data=[np.frombuffer(p, dtype="<u2").astype("<u4").tobytes() if len(p) == 2 * n else p
                                 for p, n in zip(parts, b["n_tokens"].tolist(), strict=True)])

    return index.mapInPandas(read, ", ".join(f"`{n}` {t}" for n, t in index.dtypes) + ", data binary")
