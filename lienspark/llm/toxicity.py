"""Toxic spans and document scores by a linear-chain conditional random field.

Documents carry the labels, so tokens are labelled first: in a toxic document, those words or word beginnings that
stand out against the clean ones.  The field learns to tag these from hashed features of each word and from its
neighbours' tags.  Forward-backward marginals then give every word of a text its chance of being toxic; the highest is
the document's score, and words that reach one half are its offending spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.texts import ROWS_AT_ONCE, byte_set, iter_bytes, read_documents, release_memory, span_hashes, word_spans
from lienspark.sources.tables import read_table

#: Labelled documents to learn from, at most, in the order of a hash of their ids.
MOST_TOXIC, MOST_CLEAN = 1_000, 3_000
BUCKETS = 1 << 22
#: Besides the whole word, its first bytes.
BEGINNINGS = (4, 5, 6)
#: Texts are laid out in stretches of so many words, worked on side by side; messages pass from each to the next.
STRETCH = 32
#: How much likelier the labels must be, as a logarithm, if a feature marks toxic documents than if it doesn't.
EVIDENCE = 14.0
ROUNDS, STEP, SHRINK = 25, 0.7, 1e-5
#: Stretches worked on at a time while fitting, or a whole text if that has more.
LOT = 8192

_GAPS = ~byte_set(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


@dataclass
class TokenField:
    """Weights of the features, of the toxic tag itself, and of the steps from one tag to the next."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray


def token_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, in bytes, and its hashed features, one row for each kind."""
    values, starts, ends = word_spans(text.lower(), _GAPS)
    hashes = span_hashes(values, starts, ends, *[np.minimum(ends, starts + n) for n in BEGINNINGS])
    kinds = np.arange(len(hashes), dtype=np.uint64)[:, None]
    return starts, ends, ((hashes + kinds) % np.uint64(BUCKETS)).astype(np.int32)


def _in_stretches(values: np.ndarray, fill: float) -> np.ndarray:
    """Values of one text's words as columns of STRETCH words each; at least one ``fill`` marks the text's end."""
    padded = np.full((len(values) // STRETCH + 1) * STRETCH, fill, values.dtype)
    padded[: len(values)] = values
    return padded.reshape(-1, STRETCH).T


def _opening(columns: list[np.ndarray]) -> np.ndarray:
    """Which of the texts' stretches, laid side by side, open a text."""
    opens = np.zeros(sum(c.shape[1] for c in columns), bool)
    opens[np.cumsum([0, *[c.shape[1] for c in columns[:-1]]])] = True
    return opens


def _between(passed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward messages that enter each stretch and backward ones that come from the next, by what each passes on."""
    rows, entering, returning = passed.reshape(4, -1).T.tolist(), [], []
    clean = toxic = 0.5
    for a, b, c, d in rows:
        entering.append((clean, toxic))
        clean, toxic = clean * a + toxic * c, clean * b + toxic * d
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    clean = toxic = 0.5
    for a, b, c, d in reversed(rows):
        returning.append((clean, toxic))
        clean, toxic = a * clean + b * toxic, c * clean + d * toxic
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    return np.array(entering).T, np.array(returning[::-1]).T


def _messages(scores: np.ndarray, steps: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Odds factors of the toxic tag, normalised forward and backward messages, and the forward ones of the words before.

    Scores come in columns, a stretch each; messages run over all stretches of a text.
    """
    odds, move = np.exp(np.clip(scores, -30, 30)), np.exp(steps)
    # From either tag before the stretch to either tag of each word; a text's first word follows nothing.
    paths = np.empty((2, 2, *odds.shape))
    paths[:, :, 0] = np.where(opens, 1.0, move[:, :, None])
    for t in range(len(odds)):
        if t:
            paths[:, 0, t] = paths[:, 0, t - 1] * move[0, 0] + paths[:, 1, t - 1] * move[1, 0]
            paths[:, 1, t] = paths[:, 0, t - 1] * move[0, 1] + paths[:, 1, t - 1] * move[1, 1]
        paths[:, 1, t] *= odds[t]
        paths[:, :, t] /= paths[:, :, t].sum((0, 1))
    entering, returning = _between(paths[:, :, -1])
    forward = paths[0] * entering[0] + paths[1] * entering[1]
    forward /= forward.sum(0)
    backward = np.empty_like(forward)
    backward[:, -1] = returning
    for t in range(len(odds) - 2, -1, -1):
        clean, toxic = backward[0, t + 1], backward[1, t + 1] * odds[t + 1]
        backward[0, t] = move[0, 0] * clean + move[0, 1] * toxic
        backward[1, t] = move[1, 0] * clean + move[1, 1] * toxic
        backward[:, t] /= backward[0, t] + backward[1, t]
    return odds, forward, backward, np.concatenate([entering[:, None], forward[:, :-1]], 1)


def marginals(scores: np.ndarray, steps: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Chance of the toxic tag for each word, from columns of scores; ``opens`` marks those that open a text."""
    _, forward, backward, _ = _messages(scores, steps, opens)
    both = forward * backward
    return both[1] / (both[0] + both[1])


def label_tokens(features: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Which words of the labelled documents are toxic: those with a feature that marks toxic documents.

    A feature counts once for each word that it follows, so a passage that many documents share is one witness.
    """
    words = [np.array([f[0].size for f, y in zip(features, toxic) if y == label]).sum() for label in (0, 1)]
    seen = np.zeros((2, BUCKETS), np.int32)
    for label in (0, 1):
        own = [f for f, y in zip(features, toxic) if y == label and f.size]
        for kind in range(1 + len(BEGINNINGS)):
            pairs = [f[kind].astype(np.int64) * BUCKETS + np.roll(f[0], 1) for f in own]
            if pairs:
                seen[label] += np.bincount(np.unique(np.concatenate(pairs)) // BUCKETS, minlength=BUCKETS)
    base = np.clip(words[1] / max(sum(words), 1), 1e-9, 1 - 1e-9)
    marks, able = np.zeros(BUCKETS, bool), np.flatnonzero(seen[1])
    seen = seen[:, able]
    share = np.clip(seen[1] / seen.sum(0), 1e-9, 1 - 1e-9)
    evidence = seen[1] * np.log(share / base) + seen[0] * np.log((1 - share) / (1 - base))
    marks[able] = (share >= 0.8) & (evidence >= EVIDENCE)
    return [marks[found].any(0) & bool(label) for found, label in zip(features, toxic)]


def fit_field(texts: list[bytes], toxic: np.ndarray) -> TokenField:
    """Maximum-likelihood weights by adaptive gradient steps; without any toxic word everything is clean."""
    features = [token_features(text)[2] for text in texts]
    tags = label_tokens(features, toxic)
    field = TokenField(np.zeros(BUCKETS, np.float32), -6.0, np.zeros((2, 2)))
    if not any(t.any() for t in tags):
        return field
    # Bucket 0 fills the last stretch of a text; it is left without weight.
    columns = np.stack([np.hstack([_in_stretches(f[k], 0) for f in features]) for k in range(1 + len(BEGINNINGS))])
    # Only the buckets that occur take part in fitting, numbered anew.
    occurs = np.zeros(BUCKETS, bool)
    occurs[columns] = True
    columns = (np.cumsum(occurs, dtype=np.int32) - 1)[columns]
    size = int(occurs.sum())
    weights = np.zeros(size, np.float32)
    by_text = [_in_stretches(t.astype(float), 0.0) for t in tags]
    truth, opens = np.hstack(by_text), _opening(by_text)
    first = np.flatnonzero(opens)
    cuts = [*first[np.unique(np.searchsorted(first, np.arange(0, first[-1] + 1, LOT)))], len(opens)]
    squares, bias_square, step_squares = np.full(size, 1e-8, np.float32), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(ROUNDS):
        slope, bias_slope, step_slope = -SHRINK * weights, 0.0, np.zeros((2, 2))
        for start, end in pairwise(cuts):
            lot, tags_of_lot = columns[:, :, start:end], truth[:, start:end]
            odds, forward, backward, before = _messages(weights[lot].sum(0) + field.bias, field.steps, opens[start:end])
            both = forward * backward
            miss = tags_of_lot - both[1] / (both[0] + both[1])
            slope += np.bincount(lot.ravel(), np.broadcast_to(miss, lot.shape).ravel(), size)
            bias_slope += miss.sum()
            # Pairs of neighbouring tags as they are, less those that the field expects.
            pairs = np.exp(field.steps)[:, :, None, None] * before[:, None] * (backward * np.stack([np.ones_like(odds), odds]))
            follows = np.ones_like(odds)
            follows[0] = ~opens[start:end]
            earlier = np.concatenate([np.roll(tags_of_lot[-1:], 1), tags_of_lot[:-1]])
            step_slope += (np.einsum("itn,jtn->ij", np.stack([1 - earlier, earlier]) * follows, np.stack([1 - tags_of_lot, tags_of_lot]))
                           - (pairs / pairs.sum((0, 1)) * follows).sum((2, 3)))
        slope[0] = 0
        squares += slope**2
        weights += STEP * slope / np.sqrt(squares)
        bias_square += bias_slope**2
        field.bias += STEP * bias_slope / np.sqrt(bias_square)
        step_squares += step_slope**2
        field.steps += STEP * step_slope / np.sqrt(step_squares)
    field.weights[occurs] = weights
    return field


def toxic_words(texts: list[bytes], field: TokenField) -> list[tuple[float, list[tuple[int, int]]]]:
    """Each text's score, and start and end in code points of its toxic words; 0 for a text without words."""
    words = [token_features(text) for text in texts]
    columns = [_in_stretches(field.weights[f].sum(0) + field.bias, -30.0) for _, _, f in words]
    chances, result, column = marginals(np.hstack(columns), field.steps, _opening(columns)).T, [], 0
    for text, (starts, ends, _), own in zip(texts, words, columns):
        chance = chances[column : column + own.shape[1]].ravel()[: len(starts)]
        column += own.shape[1]
        found, points, done = [], 0, 0
        for k in np.flatnonzero(chance >= 0.5):
            start, end = int(starts[k]), int(ends[k])
            points += len(text[done:start].decode())
            found.append((points, points + len(text[start:end].decode())))
            done = start
        result.append((float(chance.max(initial=0.0)), found))
    return result


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> TokenField:
    """Fit the field on a bounded sample of the labelled documents, ``labels`` being rows of ``doc_id`` and ``toxic``."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (known.filter("toxic = 1").orderBy(*order).limit(MOST_TOXIC)
              .union(known.filter("toxic = 0").orderBy(*order).limit(MOST_CLEAN)))
    # The sample's size is fixed, so every task can hold its ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    texts, toxic = [(row["text"] or "").encode() for row in rows], np.array([row["toxic"] for row in rows], float)
    del rows
    field = fit_field(texts, toxic)
    release_memory()
    return field


def toxicity_of(spark: SparkSession, text: Column, field: TokenField) -> Column:
    """A struct of ``score`` and ``spans`` for a text column; NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast(field)

    def tagged(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for some in batched(iter_bytes(texts), ROWS_AT_ONCE):
            for score, found in toxic_words(some, shared.value):
                scores.append(score)
                spans.append([{"start": start, "end": end} for start, end in found])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], ["score", "spans"])

    return F.arrow_udf(tagged, "struct<score: double, spans: array<struct<start: int, end: int>>>")(text)


def is_held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, verdict and toxic spans of every document; repeated rows give repeated results."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    scored = docs.select("doc_id", toxicity_of(spark, F.col("text"), learn_toxicity(docs, labels)).alias("t"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "t.score",
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans")
