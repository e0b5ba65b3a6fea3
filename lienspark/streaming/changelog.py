"""Idempotent per-batch change logs written from ``foreachBatch``, with periodic compaction.

A streaming aggregation in update mode emits, per micro-batch, the new
values of the keys that changed.  Each batch is written under its own
folder ``batch_id=N`` as a new attempt; a batch replayed after a restart
adds another attempt with the same rows, and readers take one committed
attempt per batch (Spark's ``_SUCCESS`` marker), so nothing is counted
twice and nothing earlier is deleted.

Every ``compact_every`` batches the log is folded into a snapshot stamped
with the last batch it covers (``snapshots/through=N``).  Readers fold the
newest committed snapshot with the batches after it, so reading stays
proportional to the table and the recent batches, not to the stream's
whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lienspark.sources import storage

BATCH_PREFIX = "batch_id="
SNAPSHOT_PREFIX = "through="


def write_batch(batch: DataFrame, base: str, batch_id: int) -> None:
    storage.write_attempt(batch, f"{base.rstrip('/')}/{BATCH_PREFIX}{int(batch_id):012d}")


def _committed_batches(spark: SparkSession, base: str, after: int) -> list[str]:
    base = base.rstrip("/")
    paths = []
    for name in storage.list_names(spark, base):
        if name.startswith(BATCH_PREFIX) and int(name[len(BATCH_PREFIX):]) > after:
            path = storage.committed_attempt(spark, f"{base}/{name}")
            if path:
                paths.append(path)
    return paths


def _latest_snapshot(spark: SparkSession, base: str) -> tuple[int, str | None]:
    root = f"{base.rstrip('/')}/snapshots"
    best = (-1, None)
    for name in storage.list_names(spark, root):
        if name.startswith(SNAPSHOT_PREFIX):
            through = int(name[len(SNAPSHOT_PREFIX):])
            path = storage.committed_attempt(spark, f"{root}/{name}")
            if path and through > best[0]:
                best = (through, path)
    return best


def read_log(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Rows of the newest snapshot and of every committed batch after it (not yet folded)."""
    through, snapshot = _latest_snapshot(spark, base)
    paths = ([snapshot] if snapshot else []) + _committed_batches(spark, base, through)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_folded(spark: SparkSession, base: str, schema: str, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table: ``fold`` applied to the snapshot and the later batches."""
    return fold(read_log(spark, base, schema))


def compact(spark: SparkSession, base: str, schema: str, fold: Callable[[DataFrame], DataFrame],
            through_batch: int) -> None:
    """Fold everything up to ``through_batch`` into a new snapshot (a rerun adds an identical attempt)."""
    done, snapshot = _latest_snapshot(spark, base)
    if through_batch <= done:
        return
    paths = ([snapshot] if snapshot else []) + [
        p for p in _committed_batches(spark, base, done)
        if int(p.rstrip("/").split("/")[-2][len(BATCH_PREFIX):]) <= through_batch]
    if not paths:
        return
    folded = fold(spark.read.schema(schema).parquet(*paths))
    storage.write_attempt(folded, f"{base.rstrip('/')}/snapshots/{SNAPSHOT_PREFIX}{int(through_batch):012d}")


def write_and_maybe_compact(batch: DataFrame, base: str, batch_id: int, schema: str,
                            fold: Callable[[DataFrame], DataFrame], compact_every: int) -> None:
    """Write one batch; after every ``compact_every``-th batch, fold the log into a snapshot."""
    write_batch(batch, base, batch_id)
    if compact_every and (int(batch_id) + 1) % compact_every == 0:
        compact(batch.sparkSession, base, schema, fold, int(batch_id))
