"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so it grows with its text, two of them
merge by union, and the share of one found in another estimates containment between texts of very different length.
Short texts, which would keep next to nothing, keep their smallest hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lienspark.llm.texts import iter_bytes, read_documents, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
#: Hashes kept: those in the lowest eighth of their 32-bit range, or so many of the smallest if that is more.
LIMIT = 1 << 29
LEAST = 16
#: Results are handed back once their fingerprints are this long.
BATCH_BYTES = 1 << 24

RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _kept(hashes: np.ndarray) -> np.ndarray:
    below = np.unique(hashes[hashes < LIMIT])
    return below if len(below) >= LEAST else np.unique(hashes)[:LEAST]


def sketch(text: bytes) -> np.ndarray:
    """Sorted 32-bit hashes of the text's shingles that its fingerprint keeps; ASCII case doesn't count."""
    return _kept((shingle_hashes(word_hashes(text.lower()), SHINGLE_WORDS) >> np.uint64(32)).astype(">u4"))


def merge(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of all texts together, from their sketches: the same as from the union of their shingles."""
    return _kept(np.concatenate(sketches))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller text's shingles that the other has too, 0 to 1; texts without words are alike.

    Beside a much longer text, only one in eight of a short text's shingles can be looked up: below about 100 shingles
    such an estimate is rough, and below ten it may miss a text that is contained whole.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # Up to this hash both are complete.
    top = min(max(LIMIT - 1, int(s[-1])) if len(s) >= LEAST else 1 << 32 for s in (a, b))
    a, b = a[a <= top], b[b <= top]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def half_replaced(text: str, following: str) -> str:
    """The text with its last half, rounded down, replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(rows: Iterable[tuple[int, bool, int | None, bytes]]) -> Iterator[tuple]:
    """Results from rows of one or more runs: run, whether the row only ends its run, id and text."""
    before = None
    for run, ends_run, doc_id, text in rows:
        if ends_run and (before is None or before[0] != run):
            continue  # repeated rows may end a run more than once
        kept, whole = sketch(text), text.decode()
        if before and before[0] == run:
            _, last_id, last, last_kept = before
            edited = half_replaced(last, whole).encode()
            edited_kept = sketch(edited)
            yield (last_id, len(last), hashlib.sha256(edited).hexdigest(), last_kept.tobytes().hex(),
                   edited_kept.tobytes().hex(), containment(last_kept, edited_kept), containment(last_kept, kept))
        before = None if ends_run else (run, doc_id, whole, kept)


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited form and with the next document by ``doc_id``.

    Documents are dealt into runs of consecutive ids; a run ends with a copy of the first document of the next, so no
    run needs another.  Repeated ids go by text, a NULL id comes first, and a NULL text is an empty one.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    firsts = (docs.select(key.alias("key")).repartitionByRange(4 * parts, "key")
              .groupBy(F.spark_partition_id()).agg(F.min("key").alias("first")).collect())
    starts = spark.sparkContext.broadcast(np.sort([row["first"] for row in firsts]).astype(np.int64))

    def runs_of(keys: pa.Array) -> pa.Array:
        """The run of each id, and for a run's first id also the run before, which ends with it."""
        ids, count = keys.to_numpy(zero_copy_only=False), len(starts.value)
        runs = np.searchsorted(starts.value, ids, "right") - 1
        return pa.array([[run, (run - 1) % count] if first else [run]
                         for run, first in zip(runs.tolist(), (starts.value[runs] == ids).tolist())], pa.list_(pa.int64()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            batch["run"].to_pylist(), batch["ends_run"].to_pylist(), batch["doc_id"].to_pylist(), iter_bytes(batch["text"])))
        held, size = [], 0
        for result in _compare(rows):
            held.append(dict(zip(RESULT.names, result)))
            size += len(result[3]) + len(result[4])
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, RESULT)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, RESULT)

    dealt = docs.select("doc_id", "text", F.posexplode(F.arrow_udf(runs_of, "array<long>")(key)).alias("ends_run", "run"))
    return (dealt.select("run", (F.col("ends_run") > 0).alias("ends_run"), "doc_id", "text").repartition(parts, "run")
            .sortWithinPartitions("run", "ends_run", "doc_id", "text").mapInArrow(compared, from_arrow_schema(RESULT)))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_with_next(read_documents(spark, tables_dir).select("doc_id", "text"))
