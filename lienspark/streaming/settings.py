"""Query-start settings of streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` state (shuffle) partitions.

    A stateful query fixes its number of state partitions in its checkpoint
    when it first starts, so it is chosen here, for the start only, instead
    of inheriting whatever the session happens to use; restarts read it from
    the checkpoint.  ``None`` keeps the session's setting.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
