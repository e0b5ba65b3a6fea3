"""Different spellings of one company name, found without comparing all names with each other.

Two names are alike if their letters and digits differ by at most one edit per ten characters of the longer one.  With
``k`` edits allowed, cutting the longer one into ``k + 1`` pieces leaves at least one piece untouched, which stands in the
other name too, moved by ``k`` places at most.  Only names that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienspark.sources import storage

#: Characters of the longer name for each edit that two spellings may differ by.
CHARACTERS_PER_EDIT = 10


def reduced_name(name: str | Column) -> Column:
    """The name's letters and digits, in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _pieces(length: Column) -> Column:
    """Start (from 0) and size of each piece that a name of so many characters is cut into."""
    count = F.floor(length / CHARACTERS_PER_EDIT).cast("int") + 1
    cut = lambda i: F.floor(i * length / count).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(cut(i).alias("start"), (cut(i + 1) - cut(i)).alias("size")))


def alike_names(forms: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of alike reduced names, from their distinct ``form``s; ``b`` is no shorter than ``a``."""
    size = F.length("form")
    long = forms.filter(size >= CHARACTERS_PER_EDIT).select(F.col("form").alias("b"), F.posexplode(_pieces(size)).alias("piece", "p"))
    long = long.select("b", "piece", F.length("b").alias("length"), F.substring("b", F.col("p.start") + 1, F.col("p.size")).alias("part"))
    # The longest name that one of this size can be alike has a ninth more characters.
    reach = F.floor(size * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int") + 1
    short = forms.select(F.col("form").alias("a"), F.explode(F.sequence(size, reach)).alias("length")).filter(F.col("length") >= CHARACTERS_PER_EDIT)
    short = short.select("a", "length", F.posexplode(_pieces(F.col("length"))).alias("piece", "p"))
    edits = F.floor(F.col("length") / CHARACTERS_PER_EDIT).cast("int")
    starts = F.sequence(F.greatest(F.col("p.start") - edits, F.lit(0)), F.col("p.start") + edits)
    short = short.select("a", "length", "piece", F.explode(F.array_distinct(F.transform(
        starts, lambda s: F.substring(F.col("a"), s + 1, F.col("p.size"))))).alias("part"))
    pairs = short.join(long, ["length", "piece", "part"]).filter("a != b").select("a", "b", "length").distinct()
    return pairs.filter(F.levenshtein("a", "b") <= F.floor(F.col("length") / CHARACTERS_PER_EDIT)).select("a", "b")


def linked_groups(forms: DataFrame, links: DataFrame) -> DataFrame:
    """``form`` and ``company``, the smallest form that a chain of links leads to.

    Every round is stored, and hands each form the smallest one that a neighbour knows of.
    """
    spark, both = forms.sparkSession, links.union(links.select("b", "a")).toDF("form", "near")
    known = forms.select("form", F.col("form").alias("company"))
    while True:
        near = both.join(known.select(F.col("form").alias("near"), F.col("company").alias("heard")), "near")
        path = storage.work_dir(spark, "companies")
        (known.join(near.groupBy("form").agg(F.min("heard").alias("heard")), "form", "left")
         .select("form", F.least("company", "heard").alias("company"), (F.col("heard") < F.col("company")).alias("changed")).write.parquet(path))
        rows = spark.read.parquet(path)
        known = rows.select("form", "company")
        if rows.filter("changed").isEmpty():
            return known


def common_names(names: DataFrame) -> DataFrame:
    """``name``, ``common_name`` and ``rows`` from distinct names and how many ``rows`` have them.

    Names linked by a chain of alike ones are one company; its most frequent name is the common one, the first in code
    point order on a tie.
    """
    path = storage.work_dir(names.sparkSession, "names")
    names.withColumn("form", reduced_name("name")).write.parquet(path)
    names = names.sparkSession.read.parquet(path)
    forms = names.select("form").distinct()
    grouped = names.join(linked_groups(forms, alike_names(forms)), "form")
    best = grouped.groupBy("company").agg(F.min(F.struct((-F.col("rows")).alias("order"), "name")).alias("best"))
    return grouped.join(best, "company").select("name", F.col("best.name").alias("common_name"), "rows")
