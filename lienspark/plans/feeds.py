"""The four agency feeds of one data delivery, read by their fixed layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.sources import storage
from lienspark.sources.tables import read_table


def with_layout(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project a delivered table onto a feed layout: named columns, file order, strings."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


@dataclass
class LoanFeeds:
    """Lazily read raw feeds; each is an all-string DataFrame in its file layout."""

    fannie_acquisition: DataFrame
    fannie_performance: DataFrame
    freddie_origination: DataFrame
    freddie_performance: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "LoanFeeds":
        return cls(**{
            name: with_layout(read_table(spark, tables_dir, name), layout)
            for name, (_, layout) in L.FEEDS.items()
        })

    @classmethod
    def from_staged(cls, spark: SparkSession, bases: dict[str, str]) -> "LoanFeeds":
        """Feeds staged from text files by :func:`lienspark.sources.delimited.stage_feed`, by feed name."""
        return cls(**{
            name: with_layout(storage.read_versioned(spark, bases[name]), layout)
            for name, (_, layout) in L.FEEDS.items()
        })

    def loans(self, agency: str) -> DataFrame:
        return getattr(self, L.LOAN_FEEDS[agency])

    def performance(self, agency: str) -> DataFrame:
        return getattr(self, L.PERFORMANCE_FEEDS[agency])

    def tagged_performance(self, columns: list[str] | None = None) -> DataFrame:
        """Both performance feeds stacked, tagged with agency_name, restricted to ``columns``."""
        columns = ["loan_seq_no", "report_period", "cur_delinquency", "zero_balance_code"] \
            if columns is None else columns
        parts = [self.performance(a).select(F.lit(a).alias("agency_name"), *columns)
                 for a in (L.FANNIE, L.FREDDIE)]
        return parts[0].unionByName(parts[1])

    def tagged_loans(self, columns: list[str]) -> DataFrame:
        """Both loan feeds stacked on ``columns`` (raw strings), tagged with agency_name."""
        parts = [self.loans(a).select(F.lit(a).alias("agency_name"), *columns)
                 for a in (L.FANNIE, L.FREDDIE)]
        return parts[0].unionByName(parts[1])
