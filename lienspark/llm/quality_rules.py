"""Quality rules for documents: plain counts, and how much a text resembles trusted documents rather than the corpus.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials over the buckets, one counted over
trusted documents and one over the whole corpus, give each text a log-likelihood ratio.  Divided by the number of its
n-grams, it decides at a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.texts import iter_bytes, read_documents, shingle_hashes, word_hashes
from lienspark.sources.tables import read_table

BUCKETS = 1 << 14
#: Imagined n-grams for each bucket, spread as in the corpus, that the trusted counts start from.
PRIOR = 8.0
#: Trusted documents that are counted, about so many at most; their ids are sent to every task.
TRUSTED = 100_000
#: Mean log-likelihood ratio below which a document is dropped.
THRESHOLD = -0.065

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def gram_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of all words and word pairs, from the words' hashes."""
    pairs = shingle_hashes(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(words: np.ndarray) -> int:
    """Words that stand in some window of three that the text has twice or more."""
    if len(words) < 3:
        return 0
    _, which, times = np.unique(shingle_hashes(words, 3), return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The plain counts, in the order of COUNTS."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = b"".join(text.split())
    return (len(words), len(letters.decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def trusted_ids(labels: DataFrame, limit: int | None = TRUSTED) -> DataFrame:
    """Ids of documents labelled as good: all, or an even share of about ``limit``, ready to be sent to every task."""
    good = labels.filter((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    if limit is None:
        return good
    share = min(1.0, limit / max(1, good.count()))
    return F.broadcast(good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20))))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in trusted documents over its share in all documents.

    With the ids of all trusted documents, however many, texts are shuffled to meet them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(iter_bytes(batch["text"]), batch["trusted"].to_pylist()):
                found = np.bincount(gram_buckets(word_hashes(text)), minlength=BUCKETS)
                total[0] += found
                if good:
                    total[1] += found
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                         ["bucket", "corpus", "trusted"])

    marked = docs.select("doc_id", "text").join(trusted.select("doc_id", F.lit(True).alias("trusted")), "doc_id", "left")
    rows = (marked.select("text", "trusted").mapInArrow(counted, "bucket long, corpus long, trusted long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy(int)] = rows[["corpus", "trusted"]].to_numpy(float).T
    corpus = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    return np.log((counts[1] + PRIOR * BUCKETS * corpus) / (counts[1].sum() + PRIOR * BUCKETS) / corpus)


def quality_of(spark: SparkSession, text: Column, log_ratios: np.ndarray) -> Column:
    """A struct of the plain counts and the mean log-likelihood ratio, 0 for a text without words."""
    shared = spark.sparkContext.broadcast(log_ratios)

    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for text in iter_bytes(texts):
            words = word_hashes(text)
            rows.append((*text_counts(text, words), float(shared.value[gram_buckets(words)].mean()) if len(words) else 0.0))
        columns = list(zip(*rows)) or [[]] * (len(COUNTS) + 1)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.float64())],
                                          [*COUNTS, "log_ratio"])

    return F.arrow_udf(judged, f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, log_ratio: double>")(text)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts for every document.

    A document fails the plain rules with fewer than 50 words, or with more than half of them in repeated windows; the
    others are kept if their log-likelihood ratio reaches the threshold.  NULL counts as a text without words.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    log_ratios = fit_log_ratios(docs, trusted_ids(read_table(spark, tables_dir, "labels")))
    judged = docs.select("doc_id", quality_of(spark, F.col("text"), log_ratios).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("log_ratio") >= THRESHOLD)).alias("kept"), "log_ratio")
