"""Lenders and servicers under one name each, whatever their spelling in the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators.names import common_names
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.histories import later_fannie_performance
from lienspark.plans.integrate import integrate
from lienspark.sources import storage


def match_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common name of every seller and servicer; also stores loans and defaults by the seller's common name."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    columns = [(feeds.fannie_acquisition, "seller_name"), (feeds.freddie_origination, "seller_name"),
               (feeds.freddie_origination, "servicer_name"), (feeds.fannie_performance, "servicer_name"),
               (later_fannie_performance(spark, tables_dir), "servicer_name")]
    # Counted per column first, so that only distinct names are moved.
    counts = [df.groupBy(F.col(c).alias("name")).agg(F.count("*").alias("rows")) for df, c in columns]
    names = reduce(DataFrame.union, counts).filter("name IS NOT NULL").groupBy("name").agg(F.sum("rows").alias("rows"))
    base = storage.work_dir(spark, "company_names")
    common_names(names).write.parquet(f"{base}/names")
    found = spark.read.parquet(f"{base}/names")
    sellers = integrate(feeds).groupBy(F.col("seller_name").alias("name")).agg(
        F.count("*").alias("loans"), F.count_if(F.col(L.LABEL_COLUMN) == "Y").alias("defaults"))
    (sellers.join(found, "name").groupBy("common_name").agg(F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))
     .withColumn("default_rate", F.col("defaults") / F.col("loans")).write.parquet(f"{base}/default_rates"))
    return found
