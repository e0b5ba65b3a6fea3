"""Probability of texts under a byte model that is learned from part of the corpus, by context-tree weighting.

Every byte is eight binary decisions.  Each decision has a node in the tree of the bytes before it, for every context
from none to DEPTH bytes, and each node a Krichevsky-Trofimov estimate of its decisions.  A node's weight is the mean of
two probabilities of all its training decisions: by its own estimate, and by the nodes one byte deeper.  How the two
share that weight tells how far a prediction trusts the longer context.  Contexts that training never held are skipped.

What a prediction needs depends only on a byte and the DEPTH bytes before it, so each distinct such run is worked out
once for the whole corpus.  The most frequent runs and words, a bounded number, are sent to every task; a text's other
ones meet their values in a join.  Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.components import stored
from lienspark.llm.texts import iter_bytes, most_frequent, read_documents, word_hashes

#: Bytes of context.  All runs that share their nearest two bytes, 2 ** 24 at most, are weighed in one place.
DEPTH = 4
#: Marks a text's start and end; UTF-8 never uses this byte.
EDGE = 0xFF
#: Key of the token that ends each text.  It's a bare number, as no word is its own hash.
END_KEY = 1
#: Words, and runs of bytes, whose values every task gets.
SENT = 1 << 20
#: Keys held before they are counted, and counted keys held before they are handed on.
HELD, COUNTED = 1 << 21, 1 << 21
#: Runs weighed at once, when they don't share their nearest two bytes.
WEIGHED = 1 << 18

WORD, LEARNED_RUN, OTHER_RUN = 0, 1, 2


def token_keys(text: bytes) -> np.ndarray:
    """A key for each word of a lower-case text, and one for its end."""
    return np.append(word_hashes(text).view(np.int64), END_KEY)


def byte_runs(text: bytes) -> np.ndarray:
    """Each byte of the text, and its end, as the lowest byte of a number; above it those before, the nearest highest."""
    edge = bytes([EDGE])
    values = np.frombuffer(edge * DEPTH + text + edge, np.uint8).astype(np.int64)
    runs = values[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        runs |= values[DEPTH - back : len(values) - back] << (8 * (DEPTH + 1 - back))
    return runs


class Tally:
    """Counts keys in bounded memory; ``full`` tells when it should be handed on."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.keys, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(keys)
        self.size += len(keys)
        if self.size >= HELD:
            self.count()

    def count(self) -> None:
        new, times = np.unique(np.concatenate([*self.held, self.keys[:0]]), return_counts=True)
        self.keys, place = np.unique(np.concatenate([self.keys, new]), return_inverse=True)
        self.times = np.bincount(place, np.concatenate([self.times, times]), len(self.keys)).astype(np.int64)
        self.held, self.size = [], 0

    @property
    def full(self) -> bool:
        return len(self.keys) >= COUNTED


def count_keys(docs: DataFrame) -> DataFrame:
    """How often each word of the texts to learn from, and each run of bytes of all texts, occurs.

    ``docs`` has the columns ``text`` and ``learn``.  Returns ``is_run``, ``key``, ``learned`` and ``times``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {kind: Tally() for kind in (WORD, LEARNED_RUN, OTHER_RUN)}

        def handed_on(kind: int) -> pa.RecordBatch:
            tally = tallies[kind]
            tally.count()
            rows = pa.RecordBatch.from_arrays([pa.array(np.full(len(tally.keys), kind, np.int32)), pa.array(tally.keys),
                                               pa.array(tally.times)], ["kind", "key", "times"])
            tally.clear()
            return rows

        for batch in batches:
            for text, learn in zip(iter_bytes(batch["text"]), batch["learn"].to_pylist()):
                text = text.lower()
                if learn:
                    tallies[WORD].add(token_keys(text))
                tallies[LEARNED_RUN if learn else OTHER_RUN].add(byte_runs(text))
                for kind, tally in tallies.items():
                    if tally.full:
                        yield handed_on(kind)
        for kind in tallies:
            yield handed_on(kind)

    rows = docs.select("text", "learn").mapInArrow(counted, "kind int, key long, times long")
    return rows.groupBy((F.col("kind") != WORD).alias("is_run"), "key").agg(
        F.sum(F.when(F.col("kind") != OTHER_RUN, F.col("times")).otherwise(0)).alias("learned"), F.sum("times").alias("times"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series above 8."""
    below = sum(np.log(x + k) for k in range(8))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - below


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of a sequence with so many zeros and ones under the Krichevsky-Trofimov estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(runs: np.ndarray, times: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Predict one bit of each run's last byte from contexts of DEPTH down to two bytes.

    ``runs`` are distinct, with all that share their nearest two bytes.  Returns the chance of a one, whether training
    held the context of two bytes, and that depth's nodes: the nearest byte and the bits so far as ``node``, the
    decisions ``zeros`` and ``ones``, and the log of the node's ``weight``.
    """
    so_far = (1 << bit) | ((runs & 255) >> (8 - bit))
    one = (runs >> (7 - bit)) & 1
    for depth in range(DEPTH, 1, -1):
        label = (runs >> (8 * (DEPTH + 1 - depth)) << 8) | so_far
        nodes, first, place = np.unique(label, return_index=True, return_inverse=True)
        ones = np.bincount(place, times * one, len(nodes))
        zeros = np.bincount(place, times * (1 - one), len(nodes))
        own, estimate = (ones + 0.5) / (zeros + ones + 1), log_estimate(zeros, ones)
        if depth == DEPTH:
            weight, chance = estimate, own[place]
        else:
            deeper = np.bincount(place[below], weight, len(nodes))
            weight = np.logaddexp(estimate, deeper) - np.log(2)
            stay = np.exp(estimate - np.log(2) - weight)[place]
            chance = np.where(seen, stay * own[place] + (1 - stay) * chance, own[place])
        below, seen = first, (zeros + ones > 0)[place]
    return chance, seen, {"node": (runs[first] >> (8 * DEPTH) << 8) | so_far[first], "zeros": zeros, "ones": ones, "weight": weight}


def whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and their counts, in lots that keep together what shares its nearest two bytes."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held)
        return table["key"].to_numpy(), table["learned"].to_numpy()

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= WEIGHED:
            runs, times = joined()
            cut = int(np.searchsorted(runs, runs[-1] >> 24 << 24))
            if cut:
                yield runs[:cut], times[:cut]
                held = [pa.RecordBatch.from_arrays([pa.array(runs[cut:]), pa.array(times[cut:])], ["key", "learned"])]
    if held:
        yield joined()


def top_nodes(nodes: dict[str, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of one byte and of none: each node's chance of a one, share of its own estimate, and if it was seen.

    ``nodes`` has 65,536 entries: the nearest byte, then the bits so far.
    """
    zeros, ones, deeper = (nodes[name].reshape(256, 256) for name in ("zeros", "ones", "weight"))
    levels = []
    for _ in range(2):
        estimate = log_estimate(zeros, ones)
        weight = np.logaddexp(estimate, deeper) - np.log(2)
        levels.append(((ones + 0.5) / (zeros + ones + 1), np.exp(estimate - np.log(2) - weight), zeros + ones > 0))
        zeros, ones, deeper = (level.sum(0, keepdims=True) for level in (zeros, ones, weight))
    return levels


def run_chances(runs: np.ndarray, times: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 of the chance of each run's last byte after the bytes before it."""
    total = np.zeros(len(runs))
    for bit in range(8):
        chance, seen, _ = weigh(runs, times, bit)
        so_far, nearest = (1 << bit) | ((runs & 255) >> (8 - bit)), runs >> (8 * DEPTH)
        for (own, stay, known), row in zip(levels, (nearest, 0)):
            own, stay = own[row, so_far], stay[row, so_far]
            chance, seen = np.where(seen, stay * own + (1 - stay) * chance, own), known[row, so_far]
        total += np.log10(np.where((runs >> (7 - bit)) & 1, chance, 1 - chance))
    return total


def learn_runs(counts: DataFrame) -> DataFrame:
    """``key``, ``times`` and ``value``, the log10 of its last byte's chance, of every run in ``counts``."""
    dealt = counts.filter("is_run").repartition(F.shiftright("key", 24)).sortWithinPartitions("key")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, times in whole_contexts(batches):
            for bit in range(8):
                yield pa.RecordBatch.from_pydict(weigh(runs, times, bit)[2])

    found = (dealt.select("key", "learned").mapInArrow(nodes, "node long, zeros double, ones double, weight double")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weight")]).toArrow())
    top = {name: np.zeros(1 << 16) for name in ("zeros", "ones", "weight")}
    for name, values in top.items():
        values[found["node"].to_numpy()] = found[name].to_numpy()
    levels = counts.sparkSession.sparkContext.broadcast(top_nodes(top))

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, times in whole_contexts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(run_chances(runs, times, levels.value))], ["key", "value"])

    values = dealt.select("key", "learned").mapInArrow(valued, "key long, value double")
    return values.join(counts.filter("is_run").select("key", "times"), "key")


def with_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with token counts and two log10 probabilities of each text, ASCII letters taken as lower-case.

    Both models learn from the rows where ``learn`` is true.  ``base_score`` is that of the text's words and end, each
    on its own, with one added to every count.  ``score`` is that of all its bytes and its end by context-tree weighting,
    and ``bits_per_byte`` the length of the code that it gives.  ``n_known`` counts tokens that training held,
    ``train_tokens`` all of training's.  NULL counts as an empty text, and repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    counts = stored(count_keys(docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))), "text-counts")
    words = counts.filter("NOT is_run")
    totals = words.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    values = stored(words.select("is_run", "key", "times", F.log10(F.col("learned") + 1).alias("value")).unionByName(
        learn_runs(counts).withColumn("is_run", F.lit(True))), "text-values")
    sent = spark.sparkContext.broadcast([most_frequent(values.filter(F.col("is_run") == kind), SENT, "value") for kind in (False, True)])

    def scored(texts: pa.Array) -> pa.Array:
        rows, rare, ends = [], [[], [], []], [0]
        for text in iter_bytes(texts):
            text = text.lower()
            sums, known, size = [], 0, 0
            for is_run, keys in enumerate((token_keys(text), byte_runs(text))):
                size += 0 if is_run else len(keys)
                keys, times = np.unique(keys, return_counts=True)
                frequent, value = sent.value[is_run]
                at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                here = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
                sums.append(float(value[at[here]] @ times[here]))
                known += 0 if is_run else int(times[here].sum())
                for column, part in zip(rare, (np.full((~here).sum(), bool(is_run)), keys[~here], times[~here])):
                    column.append(part)
            rows.append((size, known, *sums, len(text) + 1))
            ends.append(ends[-1] + sum(map(len, rare[0][-2:])))
        kinds = (np.bool_, np.int64, np.int64)
        parts = [pa.array(np.concatenate([*c, np.zeros(0, k)]).astype(k)) for c, k in zip(rare, kinds)]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["is_run", "key", "times"]))
        columns = list(zip(*rows)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
        return pa.StructArray.from_arrays([*[pa.array(c, t) for c, t in zip(columns, types)], lists],
                                          ["n_tokens", "known", "base", "score", "n_bytes", "rare"])

    result = ("struct<n_tokens: long, known: long, base: double, score: double, n_bytes: long, "
              "rare: array<struct<is_run: boolean, key: long, times: long>>>")
    # Row numbers are stored with the rows, so they stay as they are.
    rows = stored(docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              F.arrow_udf(scored, result)("text").alias("s")), "text-scores")
    met = rows.select("row", F.explode("s.rare").alias("r")).select("row", "r.*").join(values.select("is_run", "key", "value"), ["is_run", "key"])
    of_words = lambda c: F.sum(F.when(~F.col("is_run"), c).otherwise(0))
    more = met.groupBy("row").agg(
        of_words(F.col("times")).alias("known"), of_words(F.col("times") * F.col("value")).alias("base"),
        F.sum(F.when(F.col("is_run"), F.col("times") * F.col("value")).otherwise(0)).alias("score"))
    both = lambda c: F.col(f"s.{c}") + F.coalesce(more[c], F.lit(0))
    one_token = float(np.log10(totals["tokens"] + totals["distinct"] + 1))
    return rows.join(more, "row", "left").select(
        "doc.*", "s.n_tokens", both("known").alias("n_known"), F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (both("base") - F.col("s.n_tokens") * one_token).alias("base_score"), both("score").alias("score"),
        (-both("score") * float(np.log2(10)) / F.col("s.n_bytes")).alias("bits_per_byte"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document; a seventh of them is held out from learning, by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_documents(spark, tables_dir).select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return with_scores(docs, ~F.col("held_out"))
