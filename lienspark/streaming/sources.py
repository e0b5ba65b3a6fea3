"""Streaming readers of delivered tables landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.plans.feeds import with_layout
from lienspark.sources.tables import table_path

#: Columns of a performance table that the streams read.
STATUS_COLUMNS = ["loan_seq_no", "report_period", "cur_delinquency", "zero_balance_code"]

#: Bytes of a stored table that a micro-batch holds for each core, about.
CORE_BYTES = 64 * 2**20


def parquet_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Files arriving in ``landing_dir`` as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def table_stream(spark: SparkSession, tables_dir: str, name: str, core_bytes: int = CORE_BYTES) -> DataFrame:
    """The delivered table ``name`` as a stream, read where it is stored, oldest files first.

    Micro-batches are cut by size, so a table in many small files doesn't take more of them.
    """
    path = table_path(tables_dir, name)
    folder, file = path.rsplit("/", 1)
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxBytesPerTrigger", core_bytes * max(1, int(spark.sparkContext.defaultParallelism)))
            .parquet(f"{folder}/{{{file}}}"))  # a pattern: streams take a plain path for a folder, but a table may be one file


def _tagged(rows: DataFrame, agency: str) -> DataFrame:
    return rows.select(F.lit(agency).alias("agency_name"), *STATUS_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def performance_stream(spark: SparkSession, landing_dirs: dict[str, str], files_per_batch: int = 1) -> DataFrame:
    """Both agencies' performance rows as one tagged stream (id, month and status columns)."""
    return _union([
        _tagged(parquet_stream(spark, path, L.string_schema(L.FEEDS[L.PERFORMANCE_FEEDS[agency]][1]), files_per_batch), agency)
        for agency, path in landing_dirs.items()])


def performance_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both delivered performance tables as one tagged stream like :func:`performance_stream`, without a copy of them."""
    return _union([_tagged(with_layout(table_stream(spark, tables_dir, table), L.FEEDS[table][1]), agency)
                   for agency, table in L.PERFORMANCE_FEEDS.items()])
