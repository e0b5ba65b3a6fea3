"""Whole texts in Arrow batches, as bytes, and vectorised hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.sources.tables import read_table

#: Rows turned into Python objects at once; keeps a worker's memory near the size of its longest texts.
ROWS_AT_ONCE = 128

LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])

#: Bytes that separate words: space, tab and the line breaks.
BLANKS = b"\t\n\x0b\x0c\r "

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    share_library(spark)
    return read_table(spark, tables_dir, "documents")


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart by id and text; repeated rows count as one."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def share_library(spark: SparkSession) -> None:
    """Let Python workers look for this library where the driver found it, besides their own path."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY_ROOT)


def most_frequent(counts: DataFrame, limit: int, column: str = "times") -> tuple[np.ndarray, np.ndarray]:
    """The keys seen most often, ``limit`` at most, in ascending order, and what ``column`` holds for them.

    ``counts`` has one row for each ``key``, with how many ``times`` it was seen.
    """
    step = F.floor(F.log2("times") * 8)
    total, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["step"]
    rows = counts.filter(step >= least if least is not None else F.lit(False)).select("key", column).toArrow()
    keys, values = rows["key"].to_numpy(), rows[column].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts of one Arrow batch as UTF-8; NULL counts as an empty text.

    Spark keeps Python workers for later stages, so after a whole batch they return the memory that they no longer use.
    """
    data = texts.cast(pa.large_binary())
    for start in range(0, len(data), ROWS_AT_ONCE):
        for text in data.slice(start, ROWS_AT_ONCE).to_pylist():
            yield text or b""
    if len(data) > ROWS_AT_ONCE:
        release_memory()


def release_memory() -> None:
    """Return memory that Arrow and numpy have freed to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def byte_set(members: bytes) -> np.ndarray:
    """Membership of each of the 256 byte values in ``members``."""
    found = np.zeros(256, bool)
    found[np.frombuffer(members, np.uint8)] = True
    return found


_IS_BLANK = byte_set(BLANKS)


def _power(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every input bit."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_spans(text: bytes, is_gap: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's byte values, and where each of its words starts and ends."""
    values = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(values) + 2, np.int8)
    inside[1:-1] = ~is_gap[values]
    change = np.diff(inside)
    return values, np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def span_hashes(values: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of the text: equal spans have equal hashes wherever they stand.

    Several ends for the same starts give a row of hashes for each.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[values] * _power(_MULTIPLIER, len(values)), out=sums[1:])
    first, back = sums[starts], _power(_INVERSE, len(values) + 1)[starts]
    hashes = [mix((sums[end] - first) * back) for end in ends]
    return hashes[0] if len(ends) == 1 else np.stack(hashes)


def word_hashes(text: bytes) -> np.ndarray:
    return span_hashes(*word_spans(text))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, a text without words has none."""
    size = min(size, len(words))
    if not size:
        return words
    last = len(words) - size + 1
    total = words[:last].copy()
    for k in range(1, size):
        total = total * np.uint64(_MULTIPLIER) + words[k : k + last]
    return mix(total + np.uint64(size))
