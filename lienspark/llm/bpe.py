"""Byte-pair encoding by an automaton built from the merge list, and decoding by its arc labels.

The automaton reads tokens.  It starts as one state with an arc for every byte.  Each merge ``u v -> w``, in
order, adds one gadget: after ``u`` the arc ``v`` is cut, and an arc ``w`` is laid over every remaining path
``u v``, ending where that path ended.  What is left accepts exactly one token sequence for any word: the one
that merging would give.  Encoding a word follows the only path whose labels spell it.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lienspark.llm.texts import ROWS_AT_ONCE, iter_bytes, read_documents, release_memory

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Words and tokens remembered by each worker; beyond that the memory starts anew, which changes no result.
REMEMBERED = 700_000

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"
#: Letters and numbers of newer Unicode versions, which the vocabulary's splitting rule takes for symbols.
NEWER = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf"
    "\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)


@lru_cache
def _splitters() -> tuple:
    """Splitting patterns for ASCII texts, for most others, and for those with newer letters; then those letters."""
    ascii_only = re.compile(SPLIT.format(letter="[A-Za-z]", number="[0-9]", other=r"[^\s0-9A-Za-z]"))
    common = regex.compile(SPLIT.format(letter=r"\p{L}", number=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
    careful = regex.compile(SPLIT.format(
        letter=rf"(?:(?![{NEWER}])\p{{L}})", number=rf"(?:(?![{NEWER}])\p{{N}})",
        other=rf"(?:[^\s\p{{L}}\p{{N}}]|[{NEWER}])"))
    return ascii_only, common, careful, re.compile(f"[{NEWER}]")


#: Separators 0x1c to 0x1f count as white space in Python's patterns, not in the vocabulary's rule.
_FILE_MARKS = re.compile("[\x1c-\x1f]")


def split_words(text: str) -> list[str]:
    """The text cut into the pieces that are encoded on their own; joined, they give the text."""
    ascii_only, common, careful, newer = _splitters()
    if text.isascii() and not _FILE_MARKS.search(text):
        return ascii_only.findall(text)
    return (careful if newer.search(text) else common).findall(text)


class MergeAutomaton:
    """The token automaton of a merge list.

    A state is named by the token that leads to it: ``cuts`` has the merge that cut arc ``v`` after ``u``.
    A later token keeps the cuts of its last part up to then, so a lookup walks the last parts of one token and the
    first parts of the next.  Each answer becomes an entry of the transition table.
    """

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.cuts = {u << 32 | v: rank for rank, (u, v, _) in enumerate(merges)}
        self.parts = {w: (u, v, rank) for rank, (u, v, w) in enumerate(merges)}
        self.arcs: dict[bytes, int] = {}
        merged = set(self.parts)
        for token, label in enumerate(labels):
            if len(label) == 1 or token in merged:
                for end in range(1, len(label)):
                    self.arcs.setdefault(label[:end], -1)
                self.arcs[label] = token
        self.table: dict[int, bool] = {}
        self.spines: tuple[dict, dict] = {}, {}

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token's last (side 1) or first (side 0) parts, each with the merge that took it up."""
        spine = self.spines[side].get(token)
        if spine is None:
            spine, part, rank = [], token, len(self.cuts)
            while True:
                spine.append((part, rank))
                if part not in self.parts:
                    break
                rank, part = self.parts[part][2], self.parts[part][side]
            self.spines[side][token] = spine
        return spine

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc ``token``."""
        known = self.table.get(last << 32 | token)
        if known is None:
            if len(self.table) >= REMEMBERED:
                self.table.clear()
            cut, firsts, known = self.cuts.get, self._spine(token, 0), True
            for u, u_taken in self._spine(last, 1):
                for v, v_taken in firsts:
                    rank = cut(u << 32 | v)
                    if rank is not None and rank < u_taken and rank <= v_taken:
                        known = False
            self.table[last << 32 | token] = known
        return known

    def encode(self, word: bytes) -> list[int]:
        """The tokens of the one accepted path that spells ``word``.

        Long arcs are tried first.  Only one path reaches any position, so one that leads nowhere is left for good.
        """
        arc, known, size = self.arcs.get, self.table.get, len(word)
        path, ends, untried, dead = [-1], [0], [], set()
        while (start := ends[-1]) < size:
            if len(untried) < len(ends):
                # Ends and tokens, by turns, of the labels that the word goes on with; the shortest first.
                labels = []
                for end in range(start + 1, size + 1):
                    token = arc(word[start:end])
                    if token is None:
                        break
                    if token >= 0:
                        labels += end, token
                untried.append(labels)
            last, labels = path[-1], untried[-1]
            while labels:
                token, end = labels.pop(), labels.pop()
                if end not in dead and (last < 0 or known(last << 32 | token) or self.follows(last, token)):
                    path.append(token)
                    ends.append(end)
                    break
            else:
                dead.add(ends.pop())
                path.pop()
                untried.pop()
        return path[1:]


class Codec(dict):
    """Texts to packed token ids and back; as a dict, the packed ids of each word met so far."""

    def __init__(self, automaton: MergeAutomaton, specials: dict[str, int]):
        super().__init__()
        self.automaton, self.specials = automaton, specials
        self.at_special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")

    def __reduce__(self):
        return Codec, (self.automaton, self.specials)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self.automaton.encode(word.encode())
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(word) < 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        packed, start = [], 0
        for special in self.at_special.finditer(text):
            packed += map(self.__getitem__, split_words(text[start : special.start()]))
            packed.append(self.specials[special[0]].to_bytes(4, "little"))
            start = special.end()
        packed += map(self.__getitem__, split_words(text[start:] if start else text))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        labels = self.automaton.labels
        return b"".join(map(labels.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(errors="replace")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def load_codec(path: str) -> Codec:
    """Compile the merge list of a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocab, letters = content["model"]["vocab"], _byte_letters()
    specials = {t["content"]: t["id"] for t in content["added_tokens"]}
    labels = [b""] * (1 + max([*vocab.values(), *specials.values()]))
    for token, number in vocab.items():
        labels[number] = bytes(map(letters.__getitem__, token))
    for token, number in specials.items():
        labels[number] = token.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    return Codec(MergeAutomaton(labels, [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs]), specials)


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``text``, which gives way to ``n_tokens``, ``ids`` (packed 32-bit, little-endian) and ``decoded``.

    NULL is encoded as an empty text; the other columns stay.  The vocabulary lies in ``tokenizer_dir``, by default the
    folder that the environment variable TOKENIZER_DIR names.  The compiled automaton, whose size the vocabulary fixes,
    is broadcast.  Workers hand rows back in small batches, so they hold few tokens at a time.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shared = docs.sparkSession.sparkContext.broadcast(load_codec(path))
    others = [c for c in docs.columns if c != "text"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [codec.encode(text.decode()) for text in iter_bytes(rows["text"])]
                tokens = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                          pa.array(map(codec.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*map(rows.column, others), *tokens], [*others, "n_tokens", "ids", "decoded"])
            release_memory()

    kept = StructType([docs.schema[c] for c in others])
    return docs.mapInArrow(encoded, kept.add("n_tokens", "long").add("ids", "binary").add("decoded", "string"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    Repeated rows give repeated results; columns other than ``doc_id`` and ``text`` are not read.
    """
    coded = with_tokens(read_documents(spark, tables_dir).select("doc_id", "text"), tokenizer_dir)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
