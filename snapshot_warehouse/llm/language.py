"""Language identification by compression: a text belongs to the language whose
sample text, given to the compressor as a dictionary, makes it shortest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A letter and the letters and marks that follow it, such as vowel signs.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: What stays of ASCII in lower case: letters, and a space for anything else.
ASCII = bytes(c if chr(c).isalpha() and c < 128 else 32 for c in range(256))
#: Characters of a text that are drawn together for training.
SAMPLED = 160
#: Longer texts are encoded in stretches, so that the dictionary stays the nearest source of matches.
STRETCH = 4096
SHORT = 128
UNKNOWN = "und"


def letters(text: str | None) -> bytes:
    """The words of the text in lower case, with one space between them."""
    text = (text or "").lower()
    if text.isascii():
        return b" ".join(text.encode().translate(ASCII).split())
    return " ".join(WORDS.findall(text)).encode("utf-8", "replace")


def fit_dictionaries(labelled: DataFrame, dictionary_bytes: int = 1 << 16) -> dict[str, bytes]:
    """Per language of (text, lang), a dictionary of sample text, languages with most distinct texts first.

    The sample is drawn by a hash from all places of all distinct texts of a
    language, in stretches of 160 characters, until it fills the dictionary; a
    language with less text gives all of it.  The driver receives about one and
    a half times dictionary_bytes characters a language.  Rows without lang or
    letters are left out.
    """
    # The number of stretches is a column, so that a text's length isn't counted anew for each of them.
    known = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
             .select("lang", "text", F.xxhash64("text").alias("id"), F.ceil(F.length("text") / SAMPLED).alias("n")))
    sizes = (known.groupBy("lang", "id").agg(F.first("n").alias("n")).groupBy("lang")
             .agg(F.count("*").alias("texts"), F.sum("n").alias("n")).collect())
    rates = {r["lang"]: min(1.0, 1.5 * dictionary_bytes / SAMPLED / max(1, r["n"])) for r in sizes}
    if not rates:
        return {}
    parts = labelled.sparkSession.createDataFrame(list(rates.items()), "lang string, part double")
    place = F.xxhash64("id", F.col("at"))
    sample = (known.join(F.broadcast(parts), "lang")  # one row a language
              .withColumn("at", F.explode(F.filter(F.sequence(F.lit(0).cast("bigint"), "n"), lambda i: (i < F.col("n")) & (
                  F.pmod(F.xxhash64("id", i), F.lit(1 << 30)) < F.col("part") * (1 << 30)))))
              .select("lang", place.alias("place"), F.substring("text", (F.col("at") * SAMPLED + 1).cast("int"), F.lit(SAMPLED)).alias("text")).distinct())
    texts: dict[str, list[bytes]] = {}
    for r in sorted(sample.collect()):
        if words := letters(r["text"]):
            texts.setdefault(r["lang"], []).append(words)
    order = sorted(sizes, key=lambda r: (-r["texts"], r["lang"]))
    return {r["lang"]: b" ".join(texts[r["lang"]])[:dictionary_bytes] for r in order if r["lang"] in texts}


def _encoders(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    how = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=STRETCH, dict_size=max(map(len, dictionaries.values()), default=0), min_match=3, strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_dict_id=0)
    out = []
    for d in dictionaries.values():
        data = zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=how)
        out.append(zstandard.ZstdCompressor(dict_data=data, compression_params=how))
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, lang_pred, score, confident.

    score is the winner's probability when code lengths are read as log
    likelihoods.  confident is false where the runner-up needs less than
    min_margin more bytes.  A text that is null or has no letters gets "und"
    with score 0, as does every text when there is no dictionary.  A tie goes to
    the language named first.  Texts of any length are read whole.
    """
    names = list(dictionaries)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = _encoders(dictionaries)
        for b in batches:
            rows = []
            for text in b["text"]:
                data = letters(text)
                if not data or not names:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                if len(data) < SHORT:  # the compressor stores very short input as it is, but not repeated input
                    data = b" ".join([b"", *[data] * (2 + SHORT // len(data)), b""])
                parts = [data[i : i + STRETCH] for i in range(0, len(data), STRETCH)]
                length = np.array([sum(len(e.compress(p)) for p in parts) for e in encoders], dtype=float)
                best = int(length.argmin())
                more = np.delete(length, best).min() - length[best] if len(length) > 1 else np.inf
                odds = np.exp2(-8 * np.minimum(length - length[best], 100))
                rows.append((names[best], float(1 / odds.sum()), bool(more >= min_margin * length[best])))
            yield pd.DataFrame({"doc_id": b["doc_id"]} | {c: [r[i] for r in rows] for i, c in enumerate(("lang_pred", "score", "confident"))})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double, confident boolean")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold of a checksum of its id; a null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
