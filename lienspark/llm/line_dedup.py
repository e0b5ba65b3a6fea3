"""Removal of repeated passages: runs of lines that stand earlier in the corpus are deleted.

Every line gets a rank, equal for equal lines.  Prefix doubling then ranks runs of 2, 4, 8 ... lines by the ranks of
their halves.  As ranks are hashes, a text's runs can be ranked where the text is, and only the suffixes' ranks are
exchanged.  Suffixes that share their first lines, a passage's length or more, form an interval with one rank: its
first member stays, and the shared lines of all others go.  Longer passages are covered to their last line by several
such runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.texts import document_key, iter_bytes, mix, read_documents, span_hashes
from lienspark.sources.storage import work_dir

#: Unless the caller says otherwise, repeated runs with fewer words stay: headings, menu lines, short answers.
PASSAGE_WORDS = 40


def run_ranks(text: bytes, passage_words: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, first and last line number of the runs that make up all runs of passage length or more.

    From each line on these are the shortest such run, and the longer ones that end before the next line's shortest run
    does: together they reach every line of a longer run without leaving it, and are at most twice as many as the lines.
    Lines without words are skipped; lines with too few words after them start no run.
    """
    lines = text.split(b"\n")
    words = np.array([len(line.split()) for line in lines])
    places = np.flatnonzero(words)
    upto = np.concatenate([[0], np.cumsum(words[places])])
    ends = np.searchsorted(upto, upto[:-1] + passage_words)  # a run covers places[start:end]
    starts = np.flatnonzero(ends <= len(places))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    breaks = np.concatenate([[0], np.cumsum([len(line) + 1 for line in lines])])
    ranks = span_hashes(np.frombuffer(text + b"\n", np.uint8), breaks[places], breaks[places + 1] - 1)
    shortest = ends[starts]
    count = np.maximum(np.append(shortest[1:], len(places) + 1) - shortest, 1)
    starts = np.repeat(starts, count)
    ends = np.repeat(shortest - np.cumsum(count) + count, count) + np.arange(len(starts))
    length, found, size = ends - starts, np.zeros(len(starts), np.uint64), 1
    while True:
        done = (length >= size) & (length < 2 * size)
        at = starts[done]
        found[done] = mix(ranks[at] * np.uint64(3) + ranks[at + length[done] - size] + length[done].astype(np.uint64))
        if length.max() < 2 * size:
            return found, places[starts], places[ends - 1]
        # A run of twice the size is ranked by its two halves.
        ranks = mix(ranks[:-size] * np.uint64(5) + ranks[size:])
        size *= 2


def _ranked(texts: pa.Array, passage_words: int) -> pa.Array:
    run = pa.struct([("rank", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    counts, parts = [0], []
    for text in iter_bytes(texts):
        parts.append(run_ranks(text, passage_words))
        counts.append(counts[-1] + len(parts[-1][0]))
    columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in range(3)]
    values = pa.StructArray.from_arrays([pa.array(columns[0].astype(np.uint64).view(np.int64)),
                                         pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))],
                                        fields=list(run))
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)


def _without_runs(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    kept = []
    for text, first, last in zip(iter_bytes(texts), firsts.to_pylist(), lasts.to_pylist()):
        if first:
            lines = text.split(b"\n")
            change = np.zeros(len(lines) + 1, int)
            np.add.at(change, first, 1)
            np.add.at(change, np.add(last, 1), -1)
            text = b"\n".join(line for line, gone in zip(lines, np.cumsum(change)) if not gone)
            text = text if text.strip() else b""
        kept.append(text)
    return pa.array(kept, pa.binary()).cast(pa.string())


def repeated_runs(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Runs that stand earlier, in the order of ``doc_id``, text and line: ``_key``, and lists of first and last lines.

    ``_key`` identifies a document by id and text, so repeated rows count as one document.
    """
    spark = docs.sparkSession

    def runs_of(texts: pa.Array) -> pa.Array:
        return _ranked(texts, passage_words)

    ranked = F.arrow_udf(runs_of, "array<struct<rank: long, first: int, last: int>>")(F.col("text"))
    path = work_dir(spark, "line-runs")
    (docs.select("doc_id", document_key(docs).alias("_key"), F.explode(ranked).alias("run"))
     .select("doc_id", "_key", "run.*").write.parquet(path))
    runs = spark.read.parquet(path)
    place = F.struct("doc_id", "_key", "first")
    earliest = runs.groupBy("rank").agg(F.min(place).alias("kept"), F.max(place).alias("other")).filter("kept != other")
    later = runs.join(earliest.select("rank", "kept"), "rank").filter(place != F.col("kept"))
    return later.groupBy("_key").agg(F.collect_list("first").alias("_firsts"), F.collect_list("last").alias("_lasts"))


def without_repeated_lines(docs: DataFrame, drop_emptied: bool = False, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with all later copies of repeated passages cut from ``text``; every other column stays.

    Passages are runs of whole lines with ``passage_words`` words or more; shorter ones stay.

    A text that only repeats others becomes empty, or goes with ``drop_emptied``; texts that had no words stay.  Where
    a passage follows itself, one copy stays.  NULL stays NULL, repeated rows count as one document, and an empty table
    stays empty.
    """
    runs = repeated_runs(docs, passage_words)
    # Called non-deterministic, it isn't copied into the filter below, where it would run a second time.
    without_runs = F.arrow_udf(_without_runs, "string").asNondeterministic()
    cut = without_runs(F.col("docs.text"), F.col("runs._firsts"), F.col("runs._lasts"))
    joined = docs.alias("docs").join(runs.alias("runs"), document_key(docs) == F.col("runs._key"), "left")
    text = F.when(F.col("docs.text").isNotNull(), cut).alias("text")
    kept = joined.select(F.struct(*[text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]).alias("doc"),
                         F.col("runs._key").isNotNull().alias("was_cut"))
    if drop_emptied:
        kept = kept.filter(~F.col("was_cut") | F.regexp_like("doc.text", F.lit(r"[^\x20\x09-\x0D]")))
    return kept.select("doc.*")


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that stand earlier in the corpus."""
    return without_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
