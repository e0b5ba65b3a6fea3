"""Access to the delivered tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the delivered table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
