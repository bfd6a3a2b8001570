"""Filtering documents by their texts without moving them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, judge: Callable[[Sequence[str | None]], Sequence[bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the judge keeps; it sees many texts at a time."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(np.asarray(judge(b.column("text").to_pylist()), dtype=bool)))

    return docs.mapInArrow(keep, docs.schema)
