"""Mixing sources to target weights: how often each document appears in the training mix.

Every source gets a repetition rate, its target size over its own size.  A document then appears ``floor(rate)``
times, and once more with the probability of the rest, decided by a seeded hash of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienspark.llm.texts import read_documents
from lienspark.sources.storage import work_dir

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix over the size of all documents.
SHARE = 1.5
#: No source, and no document, is repeated more than so many times.
MOST_REPEATS = 2.0
#: Seeds tried for each source.
SEEDS = range(32)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` from rows of ``source`` and ``size``.

    The mix is shared out by weight.  A source stops at ``most`` times its size and its excess goes to the others,
    again by weight: so every source gets the lesser of that limit and its weight times one common level.  Taking the
    sources in order of limit over weight, any first few of them as full and the rest as open gives a level; the
    highest of these is the one that fits.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)) + 1)
    limit, everything = F.col("source_size") * F.lit(most), Window.partitionBy()
    fullness = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    return (by_source.withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target", F.coalesce(
                F.least(F.lit(most), F.try_divide("target", "source_size")), F.lit(0.0)).alias("rate")))


def copies(rate: Column, seed: Column, *key: Column) -> Column:
    """Whole repetitions, plus one if the seeded hash of the key falls below the fraction."""
    chance = F.pmod(F.xxhash64(seed, *key), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def source_plan(sizes: DataFrame) -> DataFrame:
    """``source_targets`` of each source, with the ``seed`` that brings it closest to its target.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  In a source of few documents, a single seed can miss the target by
    a quarter; all seeds are tried in one pass.
    """
    targets = source_targets(sizes)
    rated = sizes.alias("sizes").join(targets.alias("t"), F.col("sizes.source").eqNullSafe(F.col("t.source")))
    miss = lambda seed: F.abs(F.sum(F.col("size") * copies(F.col("rate"), F.lit(seed), F.col("doc_id"))) - F.col("target"))
    return rated.groupBy("t.source", "source_size", "target", "rate").agg(
        F.array_min(F.array(*[F.struct(miss(seed).alias("miss"), F.lit(seed).alias("seed")) for seed in SEEDS]))["seed"].alias("seed"))


def _planned(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, and ``mix`` as :func:`with_source_targets` describes it."""
    spark = docs.sparkSession
    sizes, plan = work_dir(spark, "mix-sizes"), work_dir(spark, "mix-plan")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(sizes)
    source_plan(spark.read.parquet(sizes)).write.parquet(plan)
    joined = docs.alias("docs").join(spark.read.parquet(plan).alias("plan"), F.col("docs.source").eqNullSafe(F.col("plan.source")))
    mix = F.struct(word_count(F.col("docs.text")).alias("size"), F.col("plan.source_size").alias("source_size"),
                   F.col("plan.target").alias("target"),
                   copies(F.col("plan.rate"), F.col("plan.seed"), F.col("docs.doc_id")).alias("copies"))
    return joined.select(F.struct("docs.*").alias("doc"), mix.alias("mix"))


def with_source_targets(docs: DataFrame, name: str = "mix") -> DataFrame:
    """``docs`` with one more column, ``name``: a struct of ``size``, ``source_size``, ``target`` and ``copies``.

    Sources' targets are stored first: a table of one row for each source, whose measured size then decides how it
    is joined.  NULL is a source of its own, a NULL text has size 0, and copies of a row share their fate.  An empty
    table gives an empty result.
    """
    return _planned(docs).select("doc.*", F.col("mix").alias(name))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's rate says."""
    taken = _planned(docs).filter("mix.copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select("doc.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document, its source's size and target, and how many of its words the mix takes."""
    docs = read_documents(spark, tables_dir).select("doc_id", "source", "text")
    return with_source_targets(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                            (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
