"""Exactly-once ingestion of newly arrived feed files.

A Structured Streaming file source remembers, in its checkpoint, every file
it has taken; the Parquet file sink commits each micro-batch atomically in
its own log.  Run with an ``availableNow`` trigger, the job takes every file
not yet ingested (one file per micro-batch, so each file's rows commit as a
unit) and stops.  A stopped run restarts from the checkpoint: committed
files are skipped and an uncommitted batch is redone, so no file is
ingested twice or partly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L


def ingest_new_files(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     table_name: str, files_per_batch: int = 1, sep: str = "|") -> DataFrame:
    """Append the rows of every not-yet-ingested file in ``landing_dir`` to the table at ``table_dir``."""
    agency, layout = L.FEEDS[table_name]
    stream = (spark.readStream.schema(L.string_schema(layout))
              .option("sep", sep).option("header", False).option("quote", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST")
              .option("maxFilesPerTrigger", files_per_batch)
              .csv(landing_dir))
    rows = stream.select(*layout, F.lit(agency).alias("agency_name"),
                         F.col("_metadata.file_name").alias("source_file"))
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(table_dir))
    query.awaitTermination()
    return read_ingested(spark, table_dir, table_name)


def read_ingested(spark: SparkSession, table_dir: str, table_name: str) -> DataFrame:
    """The committed rows of an ingested table (the sink's log lists only committed files)."""
    _, layout = L.FEEDS[table_name]
    return spark.read.schema(L.string_schema(layout + ["agency_name", "source_file"])).parquet(table_dir)
