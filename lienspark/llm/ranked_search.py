"""Ranked search: the documents that match each query text best, by the words they share.

A word counts the more, the rarer it is in the corpus, and the more it stands out in the document: its impact.  Every
document's impacts are hashed into a sketch of BUCKETS numbers that keeps the greatest of each bucket.  Looking up a
query's words there gives an upper bound of the document's score.  Documents are scored exactly in the order of their
bounds, until the next bound is below the last score that still ranks.  Each task keeps its own best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienspark.llm.texts import byte_set, iter_bytes, read_documents, span_hashes, word_spans
from lienspark.sources.tables import read_table

#: Buckets of a document's sketch, as a power of two.
BUCKET_BITS = 12
#: Documents that are looked up together, and those scored before the bounds are compared again.
LOT, STEP = 64, 8
#: Queries answered in one pass over the documents, about so many.
QUERIES = 1000
BEST = 50

_GAPS = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes) -> np.ndarray:
    """Hashes of all terms: runs of ASCII letters, digits and other characters, ASCII letters taken as lower-case."""
    return span_hashes(*word_spans(text.lower(), _GAPS))


@dataclass
class Queries:
    """Terms of a block of queries: all ``known`` ones in order, and each query's from its entry of ``starts`` on."""

    ids: list[int | None]
    known: np.ndarray
    terms: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, items: pa.Table) -> Queries:
        found = [(i, np.unique(terms_of(t))) for i, t in zip(items["item_id"].to_pylist(), iter_bytes(items["text"].combine_chunks()))]
        found = [(i, t) for i, t in found if len(t)]
        every = np.concatenate([np.zeros(0, np.uint64), *[t for _, t in found]])
        known, terms = np.unique(every, return_inverse=True)
        return cls([i for i, _ in found], known, terms, np.cumsum([0, *[len(t) for _, t in found]])[:-1])


def places_in(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms are known, and their places among the known ones."""
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    here = np.flatnonzero(known[at] == terms)
    return here, at[here]


def corpus_counts(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and how many documents hold each known term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for text in iter_bytes(batch["text"]):
                terms = terms_of(text)
                total[places_in(known, np.unique(terms))[1]] += 1
                total[-2:] += bool(len(terms)), len(terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "times"])

    rows = docs.select("text").mapInArrow(counted, "term long, times long").groupBy("term").agg(F.sum("times").alias("times")).toArrow()
    total = np.zeros(len(known) + 2, np.int64)
    total[rows["term"].to_numpy()] = rows["times"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def impacts_of(times: np.ndarray, length: int, documents: int, all_terms: int) -> np.ndarray:
    """How much terms stand out that occur so many times in a document of so many terms."""
    size = 100 - 50 + 50 * length * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 20 * size)


class BestDocuments:
    """The best documents so far for each query of a block."""

    def __init__(self, queries: Queries, weights: np.ndarray, best: int) -> None:
        self.queries, self.weights, self.best = queries, weights, best
        self.scores = np.zeros((len(queries.ids), best), np.int64)
        self.docs = np.full((len(queries.ids), best), NO_ID)
        self.ends = np.append(queries.starts[1:], len(queries.terms))

    def scored(self, rows: np.ndarray, queries: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a document and a query; ``keys`` has every document's known terms, in order."""
        sizes = (self.ends - self.queries.starts)[queries]
        starts = np.cumsum(sizes) - sizes
        terms = self.queries.terms[np.arange(sizes.sum()) + np.repeat(self.queries.starts[queries] - starts, sizes)]
        here, at = places_in(keys, np.repeat(rows, sizes) * len(self.queries.known) + terms)
        value = np.zeros(len(terms), np.int64)
        value[here] = impacts[at] * self.weights[terms[here]]
        return np.add.reduceat(value, starts)

    def add(self, ids: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Take in a lot of documents, given by their distinct terms and impacts."""
        rows = np.repeat(np.arange(len(texts)), [len(terms) for terms, _ in texts])
        terms, impacts = (np.concatenate(part) for part in zip(*texts))
        if not len(terms):
            return
        buckets = (rows << BUCKET_BITS) + (terms >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        sketches = np.zeros(len(texts) << BUCKET_BITS)
        sketches[buckets[first]] = np.maximum.reduceat(impacts, first)
        asked = (self.queries.known >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        found = sketches.reshape(len(texts), -1)[:, asked] * self.weights
        bounds = np.add.reduceat(found[:, self.queries.terms], self.queries.starts, axis=1)
        here, known = places_in(self.queries.known, terms)
        keys, impacts = rows[here] * len(self.queries.known) + known, impacts[here]
        order = np.argsort(-bounds, axis=0)
        for start in range(0, len(texts) if len(keys) else 0, STEP):
            near = order[start : start + STEP]
            wanted = np.take_along_axis(bounds, near, 0) >= np.maximum(self.scores[:, -1], 1)
            if not wanted.any():
                break
            step, queries = np.nonzero(wanted)
            some, column = np.unique(queries, return_inverse=True)
            scores, docs = np.zeros((len(some), STEP), np.int64), np.full((len(some), STEP), NO_ID)
            scores[column, step] = self.scored(near[step, queries], queries, keys, impacts)
            docs[column, step] = ids[near[step, queries]]
            scores, docs = np.hstack([self.scores[some], scores]), np.hstack([self.docs[some], docs])
            ranked = np.lexsort((docs, -scores), axis=-1)[:, : self.best]
            self.scores[some] = np.take_along_axis(scores, ranked, 1)
            self.docs[some] = np.take_along_axis(docs, ranked, 1)

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores)
        docs = self.docs[query, place]
        return pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array([self.queries.ids[q] for q in query], pa.int64()), pa.array(docs, mask=docs == NO_ID),
             pa.array(self.scores[query, place])], ["query", "item_id", "doc_id", "score"])


def best_documents(docs: DataFrame, items: pa.Table, best: int = BEST) -> DataFrame:
    """Ranks of the best documents for one block of queries."""
    spark = docs.sparkSession
    queries = Queries.read(items)
    schema = "query long, item_id long, doc_id long, score long"
    if not queries.ids:
        return spark.createDataFrame([], schema).withColumn("rank", F.lit(0))
    documents, all_terms, held = corpus_counts(docs, queries.known)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held])
    shared = spark.sparkContext.broadcast((queries, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestDocuments(*shared.value, best)
        ids, texts = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), iter_bytes(batch["text"])):
                terms = terms_of(text)
                distinct, times = np.unique(terms, return_counts=True)
                ids.append(NO_ID if doc_id is None else doc_id)
                texts.append((distinct, impacts_of(times, len(terms), documents, all_terms) if len(terms) else times))
                if len(ids) == LOT:
                    found.add(np.array(ids), texts)
                    ids, texts = [], []
        if ids:
            found.add(np.array(ids), texts)
        yield found.rows()

    rows = docs.select("doc_id", "text").mapInArrow(searched, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each query text in ``items``.

    All documents take part; those that share no word of weight with a query are never returned for it.  Equal scores
    rank by ``doc_id``, a whole number, with NULL last.  NULL texts have no words.  Repeated documents rank one by one,
    repeated queries are answered once.  Queries are taken in blocks, each with a pass over the documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // QUERIES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [best_documents(docs, items.filter(block == k).toArrow(), best) for k in range(blocks)]
    return reduce(DataFrame.union, found).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item, to see what of the benchmark the corpus holds."""
    return search(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
