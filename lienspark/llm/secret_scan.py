"""Secrets in texts: a keyword automaton finds where to look, an anchored pattern reads the secret from there, and
kinds that carry a checksum must pass it.

======== ==================================================================================
assign   a password, secret, token or API key set to a value of 12 characters or more
access   a cloud access key id: ``AKIA`` and more capitals or digits, 18 characters or more
hex      16 or more lower-case hexadecimal digits
code     a code host's access token, whose last six characters are the checksum of the rest
package  a package registry's access token, with the same checksum
======== ==================================================================================

Spans of one kind never overlap; a place that fails a kind's length still uses up its characters.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.llm.texts import iter_bytes, read_documents

KINDS = ("assign", "access", "hex", "code", "package")
BASE_KINDS = KINDS[:3]

_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PATTERNS = {
    "assign": re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "code": _CHECKED,
    "package": _CHECKED,
}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    # A run of 16 digits starts with one of these.
    "hex": tuple(map("".join, product("0123456789abcdef", repeat=4))),
    "code": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "package": ("npm_",),
}


def token_checksum(body: str) -> str:
    """CRC-32 of a token's random part, as six digits to the base 62."""
    rest, signs, found = zlib.crc32(body.encode()), digits + ascii_uppercase + ascii_lowercase, ""
    for _ in range(6):
        rest, sign = divmod(rest, 62)
        found = signs[sign] + found
    return found


def _is_secret(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[1]) >= 12
    if kind in ("access", "hex"):
        return found.end() - found.start() >= (18 if kind == "access" else 16)
    return token_checksum(found[1]) == found[2]


@lru_cache
def _keyword_automaton() -> ahocorasick.Automaton:
    """One automaton over all kinds' keywords; a match gives the kind and the keyword's length."""
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: bytes) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in a UTF-8 text, in code points, by start and then kind."""
    view = text.decode("latin-1")  # one character a byte: offsets are those of the bytes
    used, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in _keyword_automaton().iter(text.lower().decode("latin-1")):
        start = last + 1 - length
        if start >= used[kind] and (match := PATTERNS[kind].match(view, start)):
            used[kind] = match.end()
            if _is_secret(kind, match):
                found.append((start, match.end(), kind))
    found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
    if not text.isascii():
        done, points, spans = 0, 0, []
        for start, end, kind in found:
            points += len(text[done:start].decode())
            spans.append((points, points + end - start, kind))  # secrets are ASCII
            done = start
        return spans
    return found


def _found(texts: pa.Array) -> pa.Array:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(text)]
                     for text in iter_bytes(texts)], pa.list_(span))


def secret_spans(text: Column) -> Column:
    """All secrets of a text column, as an array of kind, start and end; none for NULL and empty texts."""
    return F.arrow_udf(_found, "array<struct<kind: string, start: int, end: int>>")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three plain kinds, a digest of their spans, and all spans.

    Repeated rows give repeated results; columns other than ``doc_id`` and ``text`` are not read.
    """
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return read_documents(spark, tables_dir).select("doc_id", secret_spans(F.col("text")).alias("spans")).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
