"""Words, and 64-bit hashes of words and word sequences.

A word is a run of characters other than the space and the control characters
tab to carriage return. Texts travel as UTF-8 bytes: ``bytes.split`` cuts at
exactly those six characters and ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | Column) -> Column:
    """The words of a text column as an array; null texts have none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def whole_number(table: DataFrame, key: str) -> Column:
    """A key column as long; keys of other types than whole numbers are refused."""
    kind = table.schema[key].dataType.simpleString()
    if kind not in ("tinyint", "smallint", "int", "bigint"):
        raise ValueError(f"column {key} has type {kind}; the smallest key stands for a group, so keys must be whole numbers")
    return F.col(key).cast("long")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * _STEP + hashes[i:i + n]
    return mixed(out)


def per_batch(make: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a function of one Arrow batch into one for ``mapInArrow``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows and (out := make(batch)) is not None:
                yield out
    return run
