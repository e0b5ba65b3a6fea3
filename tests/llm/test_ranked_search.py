"""Ranked search against a plain version that scores every document for every query, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from lienspark.llm import ranked_search


def ranked_plainly(docs, items, best):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for _, text in docs]
    held = Counter(t for found in terms for t in set(found))
    n_docs, n_terms = sum(map(bool, terms)), sum(map(len, terms))
    rows = set()
    for item, text in set(items):
        scores = []
        for (doc_id, _), found in zip(docs, terms):
            times, score = Counter(found), 0
            for t in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))):
                if t in times:
                    size = 100 - 50 + 50 * len(found) * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (1_000_000_000 * times[t] // (1000 * times[t] + 20 * size))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:best], 1)}
    return rows


def test_best_documents_equal_scoring_them_all(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 5)
    rng = random.Random(4)
    words = [rng.choice("abcdefgé日") * rng.randrange(1, 4) + str(rng.randrange(9)) for _ in range(150)]
    pick = lambda size: rng.choice((" ", "-", "_", "\n")).join(rng.choice(words[: rng.choice((5, 30, 150))]) for _ in range(size))
    docs = [(k, pick(rng.randrange(1, 60))) for k in range(300)]
    docs += [(300 + k, docs[7][1].upper()) for k in range(12)] + [(400, None), (401, ""), (402, " _-! "), (403, "a1 " * 20_000), (None, docs[3][1])]
    items = [(k, pick(rng.randrange(1, 20))) for k in range(14)] + [(20, docs[7][1]), (20, docs[7][1]), (21, None), (22, "?"), (23, "unheard of")]
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string"), 10)
    assert {tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()} == ranked_plainly(docs, items, 10)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.search(docs, items).select("item_id", "rank", "doc_id").collect()] == [(1, 1, 1)]
