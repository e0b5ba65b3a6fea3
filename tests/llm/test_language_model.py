"""Text probabilities against a plain context tree and plain word counts, on texts made up for the tests."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lienspark.llm import language_model

LEARNED = ["the cat sat on the mat", "the cat ate", "THE dog sat", "été 日本", None, "", "the cat ate", "a\x00b\nthe end"]
OTHERS = ["the rat sat on a mat", "unheard-of words", None, "x " * 3000]


def log_estimate(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainTree:
    """Every node in a dictionary: a context, nearest byte last, and the bits so far of the byte that follows it."""

    def __init__(self, texts):
        self.seen, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, byte in self.steps(text):
                for bit in range(8):
                    so_far, one = byte >> (8 - bit), byte >> (7 - bit) & 1
                    for depth in range(5):
                        node = (context[4 - depth :], bit, so_far)
                        self.seen[node][one] += 1
                        if depth < 4:
                            self.longer[node].add((context[3 - depth :], bit, so_far))
        self.weights = {}

    @staticmethod
    def steps(text):
        data = b"\xff" * 4 + (text or "").lower().encode() + b"\xff"
        return [(data[k - 4 : k], data[k]) for k in range(4, len(data))]

    def weight(self, node):
        if node not in self.weights:
            own = log_estimate(*self.seen[node])
            if len(node[0]) < 4:
                own = math.log(math.exp(own) / 2 + math.exp(sum(self.weight(n) for n in self.longer[node])) / 2)
            self.weights[node] = own
        return self.weights[node]

    def score(self, text):
        total = 0.0
        for context, byte in self.steps(text):
            for bit in range(8):
                chance = None
                for depth in range(4, -1, -1):
                    node = (context[4 - depth :], bit, byte >> (8 - bit))
                    if node in self.seen:
                        zeros, ones = self.seen[node]
                        own = (ones + 0.5) / (zeros + ones + 1)
                        stay = math.exp(log_estimate(zeros, ones) - self.weight(node)) / 2
                        chance = own if chance is None else stay * own + (1 - stay) * chance
                chance = 0.5 if chance is None else chance
                total += math.log10(chance if byte >> (7 - bit) & 1 else 1 - chance)
        return total


@pytest.mark.parametrize("sent", [language_model.SENT, 20, 0])
def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "SENT", sent)
    texts = LEARNED + OTHERS
    docs = spark.createDataFrame([(k, t, k < len(LEARNED), 1) for k, t in enumerate(texts)], "doc_id long, text string, learn boolean, row int")
    got = {r.doc_id: r for r in language_model.with_scores(docs.repartition(3), F.col("learn")).collect()}
    tree = PlainTree(LEARNED)
    counts = Counter(w for t in LEARNED for w in [*(t or "").lower().encode().split(), None])
    assert sorted(got) == list(range(len(texts)))
    for k, text in enumerate(texts):
        tokens = [*(text or "").lower().encode().split(), None]
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(tokens), sum(t in counts for t in tokens), sum(counts.values()))
        assert got[k].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (sum(counts.values()) + len(counts) + 1)) for t in tokens))
        assert got[k].score == pytest.approx(tree.score(text))
        assert got[k].bits_per_byte == pytest.approx(-got[k].score * math.log2(10) / (len((text or "").encode()) + 1))


def test_chances_of_all_next_bytes_add_up_to_one():
    import numpy as np

    learned = language_model.byte_runs(b"the cat sat on the mat")
    runs, times = np.unique(learned, return_counts=True)
    every = np.unique(np.concatenate([(learned[5] & ~255) + np.arange(256), runs]))
    counted = np.zeros(len(every), int)
    counted[np.searchsorted(every, runs)] = times
    top = {name: np.zeros(1 << 16) for name in ("zeros", "ones", "weight")}
    for bit in range(8):
        nodes = language_model.weigh(every, counted, bit)[2]
        for name, values in top.items():
            np.add.at(values, nodes["node"], nodes[name])
    chances = 10 ** language_model.run_chances(every, counted, language_model.top_nodes(top))
    assert chances[every >> 8 == learned[5] >> 8].sum() == pytest.approx(1)


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = language_model.with_scores(docs, F.lit(False)).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and row.bits_per_byte == pytest.approx(8)
    assert language_model.with_scores(docs.limit(0), F.lit(True)).count() == 0
