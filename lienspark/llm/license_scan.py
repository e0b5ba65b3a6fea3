"""License notices in texts, by ordered signature rules.

A keyword decides which texts are looked at and which rules are tried at a word.  Every rule reads on from its
keyword.  Where detections overlap, one that lies within a detection of a stronger or longer rule is dropped.  SPDX
tags are read apart, as expressions of identifiers.
Words are lower-case runs of ASCII letters, digits and all other characters; anything else only separates them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.texts import read_documents

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases that are always reported, each with its label.
PHRASES = {"apache license version 2": "apache-2", "cc by nc": "cc-by-nc", "under the mit license": "mit"}

#: Label and pattern of each license's name, as words with single spaces; the first word is the rule's keyword.
#: What may be missing brings its space along, so that " licen[sc]e" can be made optional.
NAMES = """
apache-1 | apache( software)? licen[sc]e (version |v ?)?1( [01])?
apache-2 | apache( software)? licen[sc]e (version |v ?)?2( 0)?
apache-2 | apache 2( 0)?( licen[sc]e)?
apache | apache( software)? licen[sc]e
mit | mit( x11)? licen[sc]e
mit | expat licen[sc]e
mit-0 | mit no attribution( licen[sc]e)?
x11 | x11 licen[sc]e
bsd-2-clause | bsd (2|two) clause( licen[sc]e)?
bsd-2-clause | simplified bsd licen[sc]e
bsd-2-clause | freebsd licen[sc]e
bsd-3-clause | bsd (3|three) clause( licen[sc]e)?
bsd-3-clause | new bsd licen[sc]e
bsd-3-clause | revised bsd licen[sc]e
bsd-3-clause-clear | bsd (3|three) clause clear( licen[sc]e)?
bsd-4-clause | bsd (4|four) clause( licen[sc]e)?
bsd-4-clause | original bsd licen[sc]e
0bsd | zero clause bsd( licen[sc]e)?
bsd | bsd licen[sc]e
isc | isc licen[sc]e
zlib | zlib( libpng)? licen[sc]e
libpng | libpng licen[sc]e
curl | curl licen[sc]e
gpl-2 | gnu general public licen[sc]e (version |v ?)?2( 0)?
gpl-2 | gpl (version )?(2|v2)( 0)?( only| or later)?
gpl-3 | gnu general public licen[sc]e (version |v ?)?3( 0)?
gpl-3 | gpl (version )?(3|v3)( 0)?( only| or later)?
gpl-2 | gnu general public licen[sc]e as published by the free software foundation (either )?version 2
gpl-3 | gnu general public licen[sc]e as published by the free software foundation (either )?version 3
gpl | gnu general public licen[sc]e
gpl | gnu gpl
gpl | general public licen[sc]e
lgpl-2.1 | gnu lesser general public licen[sc]e (version |v ?)?2( 1)?
lgpl-2.1 | lgpl (version )?(2|v2)( 1)?
lgpl-3 | gnu lesser general public licen[sc]e (version |v ?)?3( 0)?
lgpl-3 | lgpl (version )?(3|v3)( 0)?
lgpl-2.1 | gnu (lesser|library) general public licen[sc]e as published by the free software foundation (either )?version 2( 1)?
lgpl-3 | gnu lesser general public licen[sc]e as published by the free software foundation (either )?version 3
lgpl | gnu (lesser|library) general public licen[sc]e
lgpl | lesser general public licen[sc]e
agpl-3 | gnu affero general public licen[sc]e( (version |v ?)?3( 0)?)?
agpl-3 | affero general public licen[sc]e
agpl-3 | agpl (version )?(3|v3)( 0)?
gfdl | gnu free documentation licen[sc]e
mpl-1.1 | mozilla public licen[sc]e (version |v ?)?1( 1)?
mpl-2 | mozilla public licen[sc]e (version |v ?)?2( 0)?
mpl | mozilla public licen[sc]e
mpl-2 | mpl (version )?(2|v2)( 0)?
epl-1 | eclipse public licen[sc]e (version |v ?)?1( 0)?
epl-2 | eclipse public licen[sc]e (version |v ?)?2( 0)?
epl | eclipse public licen[sc]e
edl-1 | eclipse distribution licen[sc]e( (version |v ?)?1( 0)?)?
cddl-1 | common development and distribution licen[sc]e( (version |v ?)?1( [01])?)?
cpl-1 | common public licen[sc]e( (version |v ?)?1( 0)?)?
eupl-1 | european union public licen[sc]e( (version |v ?)?1( [012])?)?
cecill-2 | cecill( free software)? licen[sc]e
artistic-1 | artistic licen[sc]e (version |v ?)?1( 0)?
artistic-2 | artistic licen[sc]e (version |v ?)?2( 0)?
artistic | artistic licen[sc]e
bsl-1 | boost software licen[sc]e( (version |v ?)?1( 0)?)?
busl-1.1 | business source licen[sc]e( (version |v ?)?1( 1)?)?
sspl-1 | server side public licen[sc]e( (version |v ?)?1)?
elastic-2 | elastic licen[sc]e( (version |v ?)?2( 0)?)?
psf-2 | python software foundation licen[sc]e( (version |v ?)?2)?
php-3 | php licen[sc]e( (version |v ?)?3( 0?1)?)?
ruby | ruby licen[sc]e
openssl | openssl licen[sc]e
postgresql | postgresql licen[sc]e
ofl-1.1 | sil open font licen[sc]e( (version |v ?)?1( 1)?)?
ofl-1.1 | open font licen[sc]e
odbl-1 | open database licen[sc]e( (version |v ?)?1( 0)?)?
odc-by-1 | open data commons attribution licen[sc]e
pddl-1 | public domain dedication and licen[sc]e
ms-pl | microsoft public licen[sc]e
ms-rl | microsoft reciprocal licen[sc]e
w3c | w3c( software( notice and)?)? licen[sc]e
wtfpl | do what the fuck you want to public licen[sc]e
wtfpl | wtfpl( (version |v ?)?2)?
unlicense | unlicense
upl-1 | universal permissive licen[sc]e( (version |v ?)?1( 0)?)?
afl-3 | academic free licen[sc]e( (version |v ?)?3( 0)?)?
osl-3 | open software licen[sc]e( (version |v ?)?3( 0)?)?
ncsa | university of illinois ncsa open source licen[sc]e
openrail | openrail( m)?( licen[sc]e)?
cc0-1 | creative commons zero( (version |v ?)?1( 0)?)?
cc0-1 | cc0( 1( 0)?)?( universal)?
cc0-1 | cc 0( 1 0)?
cc-by | creative commons attribution( [1-4] [0-9])?( (international|unported))?( licen[sc]e)?
cc-by | cc by( [1-4] [0-9])?
cc-by-sa | creative commons attribution share ?alike( [1-4] [0-9])?( (international|unported))?( licen[sc]e)?
cc-by-sa | cc by sa( [1-4] [0-9])?
cc-by-nd | creative commons attribution no ?deriv(ative)?s( [1-4] [0-9])?
cc-by-nd | cc by nd( [1-4] [0-9])?
cc-by-nc | creative commons attribution non ?commercial( [1-4] [0-9])?
cc-by-nc | cc by nc( [1-4] [0-9])?
cc-by-nc-sa | creative commons attribution non ?commercial share ?alike( [1-4] [0-9])?
cc-by-nc-sa | cc by nc sa( [1-4] [0-9])?
cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [0-9])?
cc-by-nc-nd | cc by nc nd( [1-4] [0-9])?
creative-commons | creative commons( licen[sc]e)?
public-domain | public domain
all-rights-reserved | all rights reserved
"""

#: Label and pattern of sentences from the licenses' own texts, written like the names.
TEXTS = """
mit | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | permission is hereby granted free of charge to any person obtaining a copy( [^ ]+){30,60}? to do so the software is provided
ncsa | permission is hereby granted free of charge to any person obtaining a copy( [^ ]+){5,15}? to deal with the software
bsl-1 | permission is hereby granted free of charge to any person or organization obtaining a copy
0bsd | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
isc | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that
postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause | redistribution and use in source and binary forms( [^ ]+){40,80}? provided with the distribution this software is provided
bsd-3-clause | redistribution and use in source and binary forms( [^ ]+){40,80}? provided with the distribution( [^ ]+)? neither the name
bsd-4-clause | redistribution and use in source and binary forms( [^ ]+){40,80}? provided with the distribution( [^ ]+)? all advertising materials
zlib | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered software released into the public domain
apache-2 | contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
psf-2 | psf hereby grants licensee a nonexclusive royalty free world wide
"""

#: Identifiers of SPDX tags, without "-only", "-or-later" and "+".
SPDX_IDS = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-1.0 APSL-1.1
APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8 Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause
BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSL-1.0
BUSL-1.1 bzip2-1.0.6 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5
CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-2.0
CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0
CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0
CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl ECL-1.0 ECL-2.0
EFL-1.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.0 EUPL-1.1 EUPL-1.2 FSFAP FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0
GPL-2.0 GPL-3.0 HPND HPND-sell-variant ICU IJG Intel IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng libpng-2.0
libtiff LPL-1.02 LPPL-1.3c MirOS MIT MIT-0 MIT-CMU MIT-Modern-Variant MPL-1.0 MPL-1.1 MPL-2.0
MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 NASA-1.3 NCSA NTP ODbL-1.0 ODC-By-1.0 OFL-1.0
OFL-1.1 OLDAP-2.8 OpenSSL OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PolyForm-Noncommercial-1.0.0
PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby Sleepycat SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim
W3C WTFPL X11 Xnet Zend-2.0 Zlib zlib-acknowledgement ZPL-2.0 ZPL-2.1
"""

#: Identifiers whose label is not the identifier itself, lower-case and without a last ".0".
SPDX_LABELS = {"apache-1.1": "apache-1", "cecill-2.1": "cecill-2", "lgpl-2.0": "lgpl-2.1", "php-3.01": "php-3",
               "python-2.0": "psf-2", "gfdl-1.1": "gfdl", "gfdl-1.2": "gfdl", "gfdl-1.3": "gfdl"}

_SPDX_ID = r"\(*[A-Za-z0-9.+-]+\)*"
SPDX_TAG = (rf"(?i)spdx{_GAP}+licen[sc]e{_GAP}+identifier{_GAP}+"
            rf"({_SPDX_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_SPDX_ID})*)")

#: Ways to state a license, strongest first: keyword, pattern around the name, how sure the statement is, and whether
#: the name can do without the word "license".
FORMS = (
    ("licensed", "licen[sc]ed under (the )?(terms of (the )?)?{}", 0.95, True),
    ("released", "released under (the )?(terms of (the )?)?{}", 0.95, True),
    ("under", "under (the )?(terms of (the )?)?{}", 0.9, False),
    (None, "{}", 0.7, False),
)


def _listed(rules: str) -> list[list[str]]:
    return [line.split(" | ") for line in rules.strip().splitlines()]


def _keyword(pattern: str) -> str:
    return re.match("[a-z0-9]+", pattern)[0]


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """Every text, and every form of every name: keyword, pattern, priority (0 first), sureness and label."""
    rules = [(_keyword(text), f"^(?:{text})(?= |$)", 0, 0.95, label) for label, text in _listed(TEXTS)]
    for priority, (keyword, form, sure, short) in enumerate(FORMS):
        for label, name in _listed(NAMES):
            said = name.replace(" licen[sc]e", "( licen[sc]e)?") if short else name
            rules.append((keyword or _keyword(name), f"^{form.format(f'(?:{said})')}(?= |$)", priority, sure, label))
    return rules


def most_words(patterns: Iterable[str]) -> int:
    """Words that the longest match of any of the patterns can have, at most."""
    return max(p.count(" ") + 1 + sum(map(int, re.findall(r"\{\d+,(\d+)\}", p))) for p in patterns)


def mention_pattern() -> str:
    """What every text with a detection contains: the word "license", or the fixed words that another rule starts with."""
    starts = {"released under"}
    for _, pattern in _listed(NAMES) + _listed(TEXTS):
        needed = pattern
        while (fewer := re.sub(r"\([^()]*\)(\?|\{\d+,\d+\}\?)", "", needed)) != needed:
            needed = fewer
        if not re.search(r"licen(\[sc\]|s)e", needed):
            starts.add(re.match(r"[a-z0-9]+( [a-z0-9]+(?= [a-z0-9(]|\(|$))*", pattern)[0])
    shortest = sorted(s for s in starts if not any(s.startswith(f"{other} ") for other in starts))
    return rf"(?i)licen[sc]e|spdx|(?<!{_WORD})(?:{'|'.join(shortest)})(?!{_WORD})".replace(" ", f"{_GAP}+")


#: Texts without a match name no license.
MENTION = mention_pattern()


def spdx_labels(text: Column) -> Column:
    """Labels of all known identifiers in the text's SPDX tags."""
    known = {}
    for name in SPDX_IDS.lower().split():
        plain = re.sub(r"^(cc-by.*)-\d\.\d$", r"\1", name)
        known[name] = SPDX_LABELS.get(name, plain.removesuffix(".0"))
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), lambda tag: F.split(
        F.lower(tag), r"[ \t()]+")))
    plain = F.transform(names, lambda n: F.regexp_replace(n, r"(-only|-or-later|\+)?[.-]*$", ""))
    return F.array_compact(F.transform(plain, lambda n: F.try_element_at(table, n)))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{_WORD}+")), F.lit(0)).cast("long")


def detections(text: Column) -> Column:
    """All detections that no other covers: ``start`` and ``end`` in words, ``priority``, ``sure`` and ``label``.

    NULL, and a text that mentions no license, has none.
    """
    rules = signature_rules()
    fields = ("keyword", "pattern", "priority", "sure", "label")
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(fields, rule)]) for rule in rules])
    keywords = sorted({r[0] for r in rules})
    of_texts = sorted({_keyword(text) for _, text in _listed(TEXTS)})
    window_of_text = most_words(r[1] for r in rules)
    window_of_name = most_words(r[1] for r in rules if r[0] not in of_texts)
    words = F.filter(F.split(F.lower(text), f"{_GAP}+"), lambda w: w != "")

    def found_at(words: Column, place: Column) -> Column:
        keyword = F.element_at(words, place + 1)
        window = F.array_join(F.slice(words, place + 1, F.when(keyword.isin(of_texts), window_of_text).otherwise(window_of_name)), " ")
        tried = F.filter(table, lambda r: (r["keyword"] == keyword) & F.regexp_like(window, r["pattern"]))
        return F.transform(tried, lambda r: F.struct(
            place.alias("start"),
            (place + F.size(F.split(F.regexp_substr(window, r["pattern"]), " "))).alias("end"),
            r["priority"].alias("priority"), r["sure"].alias("sure"), r["label"].alias("label")))

    # Wrapped in one-element arrays, so that words and matches are worked out once for each text.
    with_words = F.transform(F.array(F.struct(words.alias("words"))), lambda t: F.flatten(F.transform(
        F.filter(F.transform(t["words"], lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull()),
        lambda place: found_at(t["words"], place))))
    kept = F.flatten(F.transform(with_words, lambda found: F.filter(found, lambda m: ~F.exists(
        found, lambda o: (o["start"] <= m["start"]) & (o["end"] >= m["end"]) & (
            (o["end"] - o["start"] > m["end"] - m["start"])
            | (o["end"] - o["start"] == m["end"] - m["start"]) & (o["priority"] < m["priority"]))))))
    return F.when(F.regexp_like(text, F.lit(MENTION)), kept)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: word count, places and labels of the fixed phrases, all labels, a score.

    The score is the sureness of the strongest statement, 0 without any.  Repeated rows give repeated results;
    columns other than ``doc_id`` and ``text`` are not read.
    """
    text = F.col("text")
    phrase = {label: rf"(?<!{_WORD}){words.replace(' ', f'{_GAP}+')}(?!{_WORD})" for words, label in PHRASES.items()}
    any_phrase = f"(?:{'|'.join(phrase.values())})"
    mentioned = F.regexp_like(text, F.lit(MENTION))
    has_phrase = F.col("n_base") > 0
    base = F.array_compact(F.array(*[F.when(has_phrase & F.regexp_like(text, F.lit(f"(?i){p}")), F.lit(label))
                                     for label, p in phrase.items()]))
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    places = F.when(mentioned, F.regexp_count(text, F.lit(f"(?i){any_phrase}"))).otherwise(0)
    docs = docs.withColumn("n_base", places.cast("long"))
    found = docs.select(
        "doc_id", count_words(text).alias("n_words"), "n_base",
        F.when(has_phrase, count_words(F.regexp_extract(text, f"(?is)^(.*?){any_phrase}", 1))).alias("first_word"),
        F.when(has_phrase, count_words(F.regexp_extract(text, f"(?is)^(.*){any_phrase}", 1))).alias("last_word"),
        base.alias("base"), F.coalesce(detections(text), F.array()).alias("found"),
        F.when(F.regexp_like(text, F.lit("(?i)spdx")), spdx_labels(text)).otherwise(F.array()).alias("tagged"))
    labels = F.array_sort(F.array_union(F.array_union("base", "tagged"), F.transform("found", lambda m: m["label"])))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
                        F.array_join(labels, ",").alias("labels"),
                        F.when(F.size("tagged") > 0, 1.0).otherwise(F.coalesce(
                            F.array_max(F.transform("found", lambda m: m["sure"])), F.lit(0.0))).alias("score"))
