"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lienspark.llm import bpe, fingerprints, jaccard_join, license_scan, line_dedup, mixing, quality_rules, secret_scan, toxicity, url_filter

WORDS = "the cat sat on a mat while rain fell over old town roofs and nobody came home before dawn".split()


def texts() -> list[str | None]:
    """Near copies, repeated lines, odd characters, NULL, empty, blank and one long text."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(120)]
    rows = [None, "", " \n\t", "one", "two words", "Été 日本 \U0001f937 a\x00b", "x " * 30_000, " ".join(base)]
    for k in range(12):
        copy = base.copy()
        copy[k * 7] = f"edit{k}"
        if k % 3 == 0:
            copy[k * 7 + 5] = copy[k * 7 + 6] = "other"
        rows.append(" ".join(copy))
    passage = " ".join(rng.choice(WORDS) for _ in range(45))
    rows += [f"own line {k}\n{passage}\nlast words {k}" for k in range(3)] + [passage, passage]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", None if k % 5 == 0 else f"s{k % 3}", 0) for k, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic")).write.parquet(
        f"{path}/labels.parquet")
    docs.limit(0).write.parquet(f"{path}/empty/documents.parquet")
    docs.limit(0).selectExpr("doc_id", "0 quality", "0 toxic").write.parquet(f"{path}/empty/labels.parquet")
    return path


JOBS = (bpe.encode_documents, secret_scan.scan_documents, jaccard_join.join_documents, toxicity.score_documents,
        fingerprints.fingerprint_documents, quality_rules.judge_documents, mixing.mix_documents,
        license_scan.scan_licenses, line_dedup.dedup_lines)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_document_gets_one_row_and_empty_tables_none(spark, folder, job):
    assert sorted(r.doc_id for r in job(spark, folder).collect()) == list(range(len(texts())))
    assert job(spark, f"{folder}/empty").count() == 0


def test_encoding_equals_the_tokenizer_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    codec, library = bpe.load_codec(path), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["a", "'s", " ", "  ", "\n", "the", "ing", "<|endoftext|>", "12", "\x1c", "\x85", "日本", "՘", "é", "=" * 9, "a" * 40]
    for text in [t or "" for t in texts()] + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == text


def test_secrets_equal_a_plain_search():
    body = "a1B2" * 7 + "xy"
    checked = f"ghp_{body}{secret_scan.token_checksum(body)}"
    rng = random.Random(2)
    # Invented credentials and fragments of them.
    parts = ["token", "API_KEY", "passwd", "=", ": ", "'", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "é", " ", "x/y+z", checked]
    plain = {"assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                        lambda m: len(m[1]) >= 12),
             "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
             "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)}
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        found = secret_scan.find_secrets(text.encode())
        assert {(*m.span(), kind) for kind, (p, ok) in plain.items() for m in p.finditer(text) if ok(m)} == {
            x for x in found if x[2] in secret_scan.BASE_KINDS}
    assert (0, 40, "code") in secret_scan.find_secrets(checked.encode())
    assert not secret_scan.find_secrets((checked[:-1] + "!").encode())


def test_components_equal_all_pairs(spark, docs):
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    sets = []
    for text in texts():
        words = (text or "").lower().encode().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    least = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    assert found == dict(enumerate(least))


def test_large_groups_of_alike_texts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    rng = random.Random(8)
    rows = [["start", *(f"w{k}" for k in range(60))]]
    for k in range(1, 150):  # copies of copies, so that the ends of a chain are unlike each other
        copy = rng.choice(rows[-12:]).copy()
        for place in rng.sample(range(40, 61), rng.choice((1, 2, 2))):
            copy[place] = f"edit{k}at{place}"
        rows.append(copy)
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, 1, 94).collect()}
    sets, least = [set(words) for words in rows], list(range(len(rows)))
    while True:
        before = least.copy()
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 94 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    assert 1 < len(set(least)) < 120
    assert found == dict(enumerate(least))


def test_one_row_of_each_group_stays(spark):
    near = " ".join(f"w{k}" for k in range(100))
    rows = [(1, near), (1, near), (1, f"{near} end"), (1, "other words"), (2, near), (None, near), (None, "no id"), (None, "no id"),
            (None, f"x {near[:200]}"), (None, f"x {near[:200]}"), (3, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()))
    alone = Counter([(1, "other words"), (None, "no id"), (None, f"x {near[:200]}"), (3, None), (4, None), (5, "")])
    assert len(alone - kept) == 0 and list((kept - alone).values()) == [1]
    assert next(iter(kept - alone)) in {(1, near), (1, f"{near} end")}


def test_blocked_product_finds_the_links_of_one_product():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[k:], rng.integers(0, 1 << 60, k, dtype=np.uint64)])) for k in range(0, 24, 2)]
    whole = {(a, b) for a in range(12) for b in range(a + 1, 12) if len(np.intersect1d(sets[a], sets[b])) * 190 >= 90 * (len(sets[a]) + len(sets[b]))}
    found = jaccard_join.linked_pairs(sets, 90, 0)
    assert whole and set(found) <= whole
    assert set(jaccard_join.linked_pairs(sets, 90, 6)) <= {(a, b) for a, b in whole if a < 6 <= b}


def test_later_copies_of_passages_go(docs):
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    own, first = texts(), len(texts()) - 5
    assert found[first] == own[first]
    assert [found[first + k] for k in (1, 2, 3, 4)] == ["own line 1\nlast words 1", "own line 2\nlast words 2", "", ""]
    assert all(found[k] == own[k] for k in range(first))


def test_the_shortest_passage_is_a_parameter(spark):
    docs = spark.createDataFrame([(1, "one\ntwo words\nthree"), (2, "own\ntwo words\nthree\nend"), (3, "three")], "doc_id long, text string")
    cut = lambda words: [r.text for r in line_dedup.without_repeated_lines(docs, passage_words=words).orderBy("doc_id").collect()]
    assert cut(3) == ["one\ntwo words\nthree", "own\nend", "three"]
    assert cut(1) == ["one\ntwo words\nthree", "own\nend", ""]
    assert cut(4)[1:] == ["own\ntwo words\nthree\nend", "three"]


def test_passages_go_to_their_last_line(spark):
    long, short = " ".join(f"a{k}" for k in range(45)), " ".join(f"b{k}" for k in range(10))
    rows = [f"{long}\n{short}\nend one", f"start\n{long}\n{short}\nend two", f"{long}\n{short}\nend one", f"{long}\n\n{short}\n\n"]
    rng = random.Random(7)
    lines = [" ".join(f"w{k}" for _ in range(size)) for k, size in enumerate((1, 3, 8, 15, 25, 38, 41, 60))]
    rows += ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(80)]
    seen, expected = set(), []
    for text in rows:
        own = [line for line in text.split("\n") if line]
        gone = set()
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(own[start:end])
                if len(" ".join(run).split()) >= line_dedup.PASSAGE_WORDS:
                    gone |= set(range(start, end)) if run in seen else set()
                    seen.add(run)
        expected.append("\n".join(line for k, line in enumerate(own) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r.text for r in line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found[1:4] == ["start\nend two", "", ""]
    assert found == expected


def test_fingerprints_and_edited_texts(spark, docs):
    rows = fingerprints.fingerprint_with_next(docs.select("doc_id", "text")).orderBy("doc_id").collect()
    own = [t or "" for t in texts()]
    for row, text, after in zip(rows, own, own[1:] + own[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[-1].fingerprint == rows[-2].fingerprint and rows[-2].near_next == 1


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = spark.range(6000).selectExpr("id doc_id", "repeat('w ', int(id % 7)) text", "if(id % 3 = 0, 'a', if(id % 8 = 0, null, 'b')) source")
    mixed = mixing.with_source_targets(rows)
    per_source = mixed.groupBy("source").agg(F.sum(F.expr("mix.size * mix.copies")).alias("taken"), F.first("mix.target").alias("target"),
                                             F.first("mix.source_size").alias("size")).collect()
    assert abs(sum(r.target for r in per_source) / sum(r["size"] for r in per_source) - 1.5) < 1e-9
    assert all(r.target <= 2 * r["size"] and abs(r.taken / r.target - 1) < 0.1 for r in per_source)
    assert mixing.mixed_documents(rows).count() == mixed.agg(F.sum("mix.copies")).first()[0] == mixing.mixed_documents(rows).count()


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(12)
    rows = spark.createDataFrame([(k, "w " * rng.choice((20, 90, 300)), f"s{k % 20}" if k < 1000 else "large") for k in range(8000)],
                                 "doc_id long, text string, source string")
    mixed = mixing.with_source_targets(rows).groupBy("source").agg(
        F.sum(F.expr("mix.size * mix.copies")).alias("taken"), F.first("mix.target").alias("target"), F.max("mix.copies").alias("most"))
    assert all(abs(r.taken / r.target - 1) < 0.05 and r.most <= 2 for r in mixed.collect())


def test_targets_equal_sharing_out_again_and_again(spark):
    rng = random.Random(13)
    sizes = {f"s{k:02}": rng.choice((5, 60, 700, 8000)) for k in range(11)} | {None: 90}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    weights = {source: (3, 1, 2)[k % 3] for k, source in enumerate(sizes)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        open_weight = sum(w for source, w in weights.items() if source not in targets)
        full = {s: 2.0 * sizes[s] for s in sizes if s not in targets and left * weights[s] / open_weight > 2 * sizes[s]}
        if not full:
            break
        targets |= full
        left -= sum(full.values())
    targets |= {s: left * weights[s] / open_weight for s in sizes if s not in targets}
    assert {r.source: r.target for r in mixing.source_targets(rows).collect()} == {s: pytest.approx(t) for s, t in targets.items()}


def test_merged_sketches_equal_the_sketch_of_all_shingles():
    rng = random.Random(14)
    for sizes in ((3, 4), (40, 900), (2000, 3000), (1, 5000), (0, 20)):
        texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(size)).encode() for size in sizes]
        shingles = np.concatenate([fingerprints.shingle_hashes(fingerprints.word_hashes(t), 5) for t in texts])
        hashes = np.unique(shingles >> np.uint64(32))
        below = hashes[hashes < fingerprints.LIMIT]
        expected = below if len(below) >= fingerprints.LEAST else hashes[: fingerprints.LEAST]
        assert fingerprints.merge(*map(fingerprints.sketch, texts)).tolist() == expected.tolist()


def test_clashing_columns_stay_as_they_are(spark, docs):
    names = ["_key", "_mix", "_copy", "_target", "_was_cut", "key", "doc", "mix", "plan", "seed", "rate", "runs", "size"]
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names])
    for stage in (corpus_pipeline.cut_repeated_lines, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_sources):
        kept = stage(spark, wide, "")
        assert kept.columns == wide.columns and list(kept.select(names).distinct().first()) == names


def test_the_whole_pipeline(spark, folder):
    text = {k: t or "" for k, t in enumerate(texts())}
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    first = len(text) - 5
    assert kept <= set(text) and not kept & {first + 3, first + 4}  # whole copies of a passage are gone
    assert all(r.ids_sha256 == hashlib.sha256(r.ids).hexdigest() and len(r.ids) == 4 * r.n_tokens for r in rows)
    assert all(r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest() for r in rows if r.doc_id < first)
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_license_places_and_labels(spark, tmp_path):
    notes = ["Under the MIT License! Apache License, Version 2.0", "cc-by-nc 4.0, under  the\nmit license", "under the mitt license", None,
             "GNU Lesser General Public License v3", "SPDX-License-Identifier: BSD-3-Clause"]
    spark.createDataFrame(list(enumerate(notes)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = license_scan.scan_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:4]] == [
        (9, 2, 0, 4, "apache-2,mit"), (9, 2, 0, 5, "cc-by-nc,mit"), (4, 0, None, None, ""), (0, 0, None, None, "")]
    assert [r.labels for r in rows[4:]] == ["lgpl-3", "bsd-3-clause"]


def test_license_places_equal_a_word_by_word_search(spark, tmp_path):
    rng = random.Random(9)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "\U0001f937", "é", "mit\u00e9"]
    phrases = {**license_scan.PHRASES, "under the mit license\x00": "mit"}
    notes = []
    for _ in range(300):
        words = [w for _ in range(rng.randrange(9)) for w in rng.choice([[rng.choice(parts)], rng.choice(list(phrases)).split()])]
        notes.append("".join(f"{w}{rng.choice((' ', ', ', '-', chr(10)))}" for w in words))
    notes.append("\U0001f937" * 6 + " a b under the MIT license")
    spark.createDataFrame(list(enumerate(notes)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(spark, str(tmp_path)).collect()}
    for k, text in enumerate(notes):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                 if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        assert (rows[k].n_words, rows[k].n_base, rows[k].first_word, rows[k].last_word, rows[k].base_labels) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({l for _, l in found}))), text


def test_long_statements_are_read_to_their_end(spark, tmp_path):
    text = ("licensed under the terms of the GNU Lesser General Public License as published by the Free Software Foundation "
            "either version 3 of it")
    spark.createDataFrame([(1, text)], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert license_scan.scan_licenses(spark, str(tmp_path)).first().labels == "lgpl-3"


def test_license_tags_short_names_and_texts(spark, tmp_path):
    grant = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    rights = ("the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
              "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:\n"
           " * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
           " * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
           "in the documentation and/or other materials provided with the distribution.\n * ")
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    notes = {
        "// SPDX-License-Identifier: MIT\nimport isc": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: Zlib": "zlib",
        "/* SPDX-License-Identifier: EPL-2.0 */": "epl-2", "SPDX-License-Identifier: BSL-1.0.": "bsl-1", "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: (Apache-2.0 OR MIT) AND CC-BY-4.0": "apache-2,cc-by,mit",
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": "gpl-2", "SPDX-License-Identifier: AGPL-3.0+": "agpl-3",
        "Licensed under MIT.": "mit", "released under the ISC": "isc", "MIT No Attribution": "mit-0", "code under CC0": "cc0-1", "WTFPL": "wtfpl",
        "Mozilla Public License, v. 2.0": "mpl-2", f"{grant}to deal in {rights}, subject to the following conditions:": "mit",
        f"{grant}to deal in {rights}.\n\nTHE SOFTWARE IS PROVIDED": "mit-0", f"{grant}to deal with {rights}": "ncsa",
        f"{bsd}\nTHIS SOFTWARE IS PROVIDED": "bsd-2-clause", f"{bsd}3. Neither the name of": "bsd-3-clause", f"{bsd}3. All advertising materials": "bsd-4-clause",
        isc: "0bsd", f"{isc}, provided that the above": "isc", "the mit students asked permission": "", "he was under the bridge": ""}
    spark.createDataFrame(list(enumerate(notes)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = license_scan.scan_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert dict(zip(notes, [r.labels for r in rows])) == notes
    assert [r.score for r in rows[:9]] == [1.0] * 9


def test_urls(spark):
    urls = ["http://A.Example.org/es/1?x", "https://x.org/de/", "http://b.com/de/1#t", "nothing", None, "http://cheap-pills.example.net/en/4", "http://quiet.example.net/en/4"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_filter.judge_urls(pages, url_filter.fit_url_model(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:5]] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("x.org", "/de/", "org/"), ("b.com", "/de/1", "com/de/"), ("", "", None), ("", "", None)]
    assert [r.verdict for r in rows[5:]] == ["block", "allow"]


def test_long_and_repeated_urls(spark):
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    pages = spark.createDataFrame([(k, f"http://long.example.net/{'a/b' * 33_000}") for k in range(4)], "page_id int, url string")
    rows = url_filter.judge_urls(pages, model).collect()
    assert len(rows) == 4 and len({(r.verdict, r.block_score) for r in rows}) == 1 and len(rows[0].path) == 99_001
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_url_grams_equal_slices(spark):
    host, path = "a.exämple.net", "/x\n\U0001f937y/zz"
    found = spark.range(1).select(url_filter.url_grams(F.lit(host), F.lit(path)).alias("g")).first().g
    assert found == [sign + text[k : k + n] for sign, text in (("h", f"<{host}>"), ("p", f"{path}>")) for n in (3, 4, 5)
                     for k in range(len(text) - n + 1)]


def test_urls_of_sites_not_learnt_from(spark):
    rows = url_filter.labelled_urls(spark).withColumn("site", F.regexp_extract("url", r"://(?:www\.|blog\.|m\.)?(.*\.)?example", 1))
    held_out = F.pmod(F.crc32("site"), F.lit(3)) == 0
    judged = url_filter.judge_urls(rows.filter(held_out).selectExpr("label page_id", "url"), url_filter.fit_url_model(rows.filter(~held_out)))
    right = judged.agg(F.avg(((F.col("block_score") >= 0.5) == (F.col("page_id") == 1)).cast("int"))).first()[0]
    assert right > 0.7


def test_repeated_words():
    rng = random.Random(4)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randrange(12))
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        hashes = quality_rules.word_hashes(" ".join(words).encode())
        assert quality_rules.repeated_words(hashes) == len(covered)


def test_all_trusted_documents_count(spark):
    labels = spark.range(50_000).selectExpr("id doc_id", "int(id % 2) quality")
    assert quality_rules.trusted_ids(labels.union(labels)).count() == 25_000


def test_toxic_words_of_unseen_texts():
    rng = random.Random(6)

    def text(toxic: bool) -> str:
        words = ["".join(rng.choices("aeiourstln", k=6)) for _ in range(60)]
        return " ".join(words[:30] + ["vileword" + rng.choice("abc")] * toxic + words[30:])

    labels = np.array([k % 4 == 0 for k in range(400)], float)
    field = toxicity.fit_field([text(bool(y)).encode() for y in labels], labels)
    unseen = [text(k < 20) for k in range(60)] + [""]
    found = toxicity.toxic_words([t.encode() for t in unseen], field)
    assert [score >= 0.5 for score, _ in found] == [True] * 20 + [False] * 41
    assert all(unseen[k][slice(*found[k][1][0])].startswith("vileword") for k in range(20))


def test_tags_depend_on_the_whole_text():
    rng = np.random.default_rng(4)
    steps = np.array([[0.3, -1.0], [-0.5, 2.5]])
    texts = [rng.normal(0, 1.5, size) for size in (5, 0, 1, 64, 200, 31)]
    columns = [toxicity._in_stretches(scores, -30.0) for scores in texts]
    found = toxicity.marginals(np.hstack(columns), steps, toxicity._opening(columns)).T
    place = 0
    for scores, own in zip(texts, columns):
        # One word after another, with the clean end mark as the last.
        odds = np.stack([np.ones(len(scores) + 1), np.exp(np.append(scores, -30.0))], 1)
        forward, backward = [odds[0]], [np.ones(2)]
        for k in range(1, len(odds)):
            forward.append(forward[-1] @ np.exp(steps) * odds[k])
            backward.append(np.exp(steps) @ (backward[-1] * odds[-k]))
        both = np.array(forward) * np.array(backward[::-1])
        chance = found[place : place + own.shape[1]].ravel()[: len(scores)]
        assert np.allclose(chance, (both[:, 1] / both.sum(1))[:-1])
        place += own.shape[1]
