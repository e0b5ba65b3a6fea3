"""Connected components of an undirected graph given by its links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienspark.sources.storage import work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a work folder and read back."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _starred(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger ones, or the node and its smaller ones."""
    if larger_only:
        near = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = near.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        tied = near.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        tied = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", "least"))
    return tied.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links.

    ``links`` has two columns of node ids; nodes without links are not returned.  Stars are drawn around ever smaller
    centres until nothing changes; each round is stored, so a lost executor costs no earlier one.
    """
    a, b = links.columns
    current = stored(links.filter(f"{a} != {b}").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .distinct(), "links")
    state = None
    while True:
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
        current = stored(_starred(_starred(current, larger_only=True), larger_only=False), "links")
    centres = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
