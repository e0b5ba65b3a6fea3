"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage takes the session, the documents that its predecessor kept and the folder of tables, and returns
documents with the same columns; the last one returns their tokens.  ``run`` stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm import bpe, jaccard_join, line_dedup, mixing, toxicity
from lienspark.llm.texts import document_key, read_documents, share_library
from lienspark.sources.storage import work_dir
from lienspark.sources.tables import read_table

#: Near-duplicates share four fifths of their runs of five words.
SHINGLE_WORDS, SIMILAR = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity field scores at one half or more."""
    share_library(spark)
    labels = read_table(spark, tables_dir, "labels").filter(~toxicity.is_held_out(F.col("doc_id")))
    field = toxicity.learn_toxicity(docs, labels)
    return docs.filter(toxicity.toxicity_of(spark, F.col("text"), field)["score"] < 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in earlier documents, and drop a document of which nothing else is left."""
    share_library(spark)
    cut = line_dedup.without_repeated_lines(docs, drop_emptied=True)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id; missing ids come last.

    Documents of one id are told apart by their texts, and of rows that repeat both, one stays.
    """
    share_library(spark)
    keyed = docs.select(F.struct("*").alias("doc"), document_key(docs).alias("key"))
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "key")
    found = jaccard_join.near_duplicates(keyed.select(place.alias("doc_id"), "doc.text"), SHINGLE_WORDS, SIMILAR)
    dropped = found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id.key")
    return keyed.dropDuplicates(["key"]).join(dropped, "key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to its share of the mix."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit integers, with digests of them and of the decoded text."""
    share_library(spark)
    coded = bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"))
    return coded.select("doc_id", "lang", "source", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
