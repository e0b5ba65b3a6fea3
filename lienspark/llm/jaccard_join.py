"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Overlaps come from the product of the document-by-shingle incidence matrix with its transpose, block by block.  Only
documents that can reach the threshold meet in a block:

1. Documents with equal shingle sets are one class and go on as one.
2. Two sets of similarity ``t`` share a shingle among the ``n - ceil(t n) + 1`` first of each, in any common order.
   The order is rare shingles first, so that few others meet.
3. Similar sets of like size share many of these, not just one.  Where few documents meet at a shingle, their pairs are
   counted, and those that share too few for their sizes are discarded.  Where many meet, they form a group named by
   the smallest of them, its hub; large groups are cut into blocks of bounded sets and shingles.
4. Each block is multiplied together with the hub.  Sets that links tie to the hub need not meet those of other blocks
   that are tied to it as well; only the loose ones meet all others, in further products of bounded size.
5. A product's pairs above the size-derived bound are reduced to the links that connect them, and these to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienspark.llm.components import connected_components, stored
from lienspark.llm.texts import document_key, iter_bytes, mix, most_frequent, read_documents, shingle_hashes, word_hashes
from lienspark.sources.storage import work_dir

SHINGLE_WORDS = 3
#: Similarity, in hundredths, from which two documents are linked.
SIMILAR = 90
#: The most frequent shingles, so many at most, come last in the common order; the rest goes by hash.
MOST_FREQUENT = 1 << 20
#: Shingles counted together in a task; those in fewer than LEAST_SEEN documents of such a lot are not frequent.
LOT, LEAST_SEEN = 1 << 21, 2
#: Up to so many documents at a shingle are counted as pairs.
FEW = 8
#: Sets meet by size: each class of sizes reaches up to so many times its least.
SIZE_STEP = 1.5
#: Marks that tell which texts may be needed again.
MARKS = 1 << 20
#: Shingles seen so often are shared out by parts of their documents.
HOT = 1000
#: Shingles and sets in a block of documents, on average.
BLOCK, BLOCK_SETS = 1 << 19, 1 << 11
#: Columns of the incidence matrix multiplied at a time, and rows of the product compared at a time.
STRIP, ROWS = 1024, 256


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; ASCII case doesn't count."""
    return np.unique(shingle_hashes(word_hashes(text.lower()), words))


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the most frequent shingles of all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def lot() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64),) * 2
            often = times >= LEAST_SEEN
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often].astype(np.int64))],
                                              ["shingle", "times"])

        for batch in batches:
            for text in iter_bytes(batch["text"]):
                held.append(shingle_set(text, words))
                size += len(held[-1])
                if size >= LOT:
                    yield lot()
                    held, size = [], 0
        yield lot()

    counts = (docs.select("text").mapInArrow(counted, "shingle long, times long")
              .groupBy(F.col("shingle").alias("key")).agg(F.sum("times").alias("times")))
    hashes, times = most_frequent(stored(counts, "shingle-counts"), MOST_FREQUENT)
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], times[order]


def first_shingles(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], similar: int) -> tuple[np.ndarray, int]:
    """The first shingles of a set, in the common order, one of which any similar set shares among its own.

    Also how many of them, which come first, are seen less than HOT times.
    """
    count = len(shingles) - -(-similar * len(shingles) // 100) + 1 if len(shingles) else 0
    rank = np.zeros(len(shingles), np.int64)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], shingles), len(frequent[0]) - 1)
        rank = np.where(frequent[0][at] == shingles, frequent[1][at], 0)
    first = np.lexsort((shingles, rank))[:count]
    return shingles[first], int(np.searchsorted(rank[first], HOT))


def linked_pairs(sets: list[np.ndarray], similar: int, split: int) -> list[tuple[int, int]]:
    """Links that connect the similar ones among the sets, by the blocked product of their incidence matrix.

    With ``split``, only pairs of a set before it and one from it on are compared.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(shingles)) > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    overlap = np.zeros((len(sizes[left]), len(sizes[right])), np.float32)
    for start in range(0, int(shared.sum()), STRIP):
        a, b = np.searchsorted(column, (start, start + STRIP))
        strip = np.zeros((len(sets), STRIP), np.float32)
        strip[row[a:b], column[a:b] - start] = 1
        overlap += strip[left] @ strip[right].T
    found = []
    for start in range(0, len(overlap), ROWS):
        both = sizes[left][start : start + ROWS, None] + sizes[right][None, :]
        found.append(np.argwhere((100 + similar) * overlap[start : start + ROWS].astype(np.int64) >= similar * both)
                     + [start, split])
    found = np.concatenate(found)
    parent = list(range(len(sets)))

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    links = []
    for a, b in found[found[:, 0] < found[:, 1]].tolist():
        low, high = sorted((root(a), root(b)))
        if low != high:
            parent[high] = low
            links.append((a, b))
    return links


def shingle_table(docs: DataFrame, words: int, similar: int) -> tuple[DataFrame, str]:
    """Stored rows of ``doc_id``, ``key``, ``n_shingles``, ``set_id``, equal for equal sets, ``rare`` and ``hot``.

    The last two are the set's first shingles.  Also returns the table's folder.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, words))

    def described(texts: pa.Array) -> pa.Array:
        sizes, ids, rare, hot = [], [], [], []
        for text in iter_bytes(texts):
            own = shingle_set(text, words)
            first, many = first_shingles(own, frequent.value, similar)
            sizes.append(len(own))
            ids.append(int(mix(own * np.uint64(7) + np.uint64(len(own))).sum(dtype=np.uint64).view(np.int64)))
            rare.append(first[:many].view(np.int64))
            hot.append(first[many:].view(np.int64))
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(rare, longs),
                                           pa.array(hot, longs)], ["n_shingles", "set_id", "rare", "hot"])

    described_type = "struct<n_shingles: long, set_id: long, rare: array<long>, hot: array<long>>"
    path = work_dir(spark, "shingles")
    docs.select("doc_id", document_key(docs).alias("key"), F.arrow_udf(described, described_type)("text").alias("s")).select(
        "doc_id", "key", "s.*").write.parquet(path)
    return spark.read.parquet(path), path


def meetings(table: DataFrame, similar: int) -> DataFrame:
    """Sets that share a first shingle: ``shingle``, ``hub``, the smallest of them, ``many``, ``set_id``, ``n_shingles``.

    Similar sets differ little in size, so a set only meets those of its own class of sizes and of the larger ones that
    it can be similar to.  Equal sets count once.
    """
    size_class = lambda n: F.floor(F.log(n) / math.log(SIZE_STEP) + 1e-9)
    size_classes = F.sequence(size_class(F.col("n_shingles")), size_class(F.col("n_shingles") * 100 / similar))
    sized = table.filter("n_shingles > 0").withColumn("size_class", F.explode(size_classes))
    placed = lambda firsts: sized.select(F.explode(F.transform(firsts, lambda s: F.xxhash64(s, "size_class"))).alias("shingle"),
                                         "set_id", F.col("n_shingles").cast("int").alias("n_shingles"))
    at = Window.partitionBy("shingle")
    rare = placed("rare").repartition("shingle").distinct().select(
        "shingle", F.min("set_id").over(at).alias("hub"), F.count("*").over(at).alias("many"), "set_id", "n_shingles")
    hot = placed("hot").distinct()
    hubs = hot.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.count("*").alias("many"))
    return rare.unionByName(hot.join(hubs, "shingle")).filter("many > 1")


def counted_pairs(met: DataFrame, similar: int) -> DataFrame:
    """Groups of two, as rows of ``hub``, ``set_id`` and ``n_shingles``, from shingles at which few sets meet.

    A set's first shingles leave out ``ceil(t n) - 1``.  Of the overlap that two sizes ask for, at most the left-out
    ones of one side can lie elsewhere, so the rest must be among the shared first shingles.
    """
    own = F.struct("set_id", "n_shingles")
    lists = met.groupBy("shingle").agg(F.sort_array(F.collect_list(own)).alias("sets"))
    pairs = lists.select(F.explode(F.flatten(F.transform("sets", lambda a, i: F.transform(
        F.slice("sets", i + 2, FEW), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("pair"))
    sizes = F.col("pair.a.n_shingles"), F.col("pair.b.n_shingles")
    overlap = F.ceil((sizes[0] + sizes[1]) * similar / (100 + similar))
    left_out = F.greatest(*[F.ceil(n * similar / 100) - 1 for n in sizes])
    pairs = pairs.filter(F.least(*sizes) * 100 >= F.greatest(*sizes) * similar)
    alike = pairs.groupBy("pair").count().filter(F.col("count") >= overlap - left_out)
    return alike.select(F.col("pair.a.set_id").alias("hub"), F.explode(F.array("pair.a", "pair.b")).alias("own")).select("hub", "own.*")


def block_links(blocks: DataFrame, similar: int) -> DataFrame:
    """Products of blocks, given as rows of ``hub``, ``a``, ``b``, ``set_id``, ``side`` and ``shingles``.

    Returns links as pairs ``low`` and ``high``, and with ``high`` NULL the sets that no links of the block tie to its
    hub.  Within a block all sets are of side 0; if there is a side 1, only sets of different sides are compared.
    """

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by([("side", "ascending"), ("set_id", "ascending")])
        ids, side, hub = group["set_id"].to_numpy(), group["side"].to_numpy(), group["hub"][0].as_py()
        split = int((side == 0).sum()) % len(side)
        pairs = linked_pairs([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], similar, split)
        low, high = ids[np.array(pairs, int).reshape(-1, 2).T]
        loose = ids[:0]
        if not side.any():
            near: dict[int, list[int]] = {}
            for a, b in zip(low.tolist(), high.tolist()):
                near.setdefault(a, []).append(b)
                near.setdefault(b, []).append(a)
            tied, left = {hub}, [hub]
            while left:
                new = [n for n in near.get(left.pop(), ()) if n not in tied]
                tied.update(new)
                left += new
            loose = np.array([i for i in ids.tolist() if i not in tied], np.int64)
        return pa.table({"hub": pa.array([hub] * (len(low) + len(loose)), pa.int64()), "low": np.concatenate([low, loose]),
                         "high": pa.array([*high.tolist(), *[None] * len(loose)], pa.int64())})

    return blocks.groupBy("hub", "a", "b").applyInArrow(linked, "hub long, low long, high long")


def similar_links(docs: DataFrame, table: DataFrame, classes: DataFrame, words: int, similar: int) -> DataFrame:
    """Links, as pairs of ``set_id``, that connect all similar classes."""
    spark = docs.sparkSession
    met = stored(meetings(table, similar), "meetings")
    many = met.filter(F.col("many") > FEW).select("hub", "set_id", "n_shingles")
    members = stored(many.union(counted_pairs(met.filter(F.col("many") <= FEW), similar)).distinct(), "groups")
    sizes = members.groupBy("hub").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    members = members.join(sizes, "hub").withColumn("own", F.pmod(F.xxhash64("set_id", "hub"), "blocks").cast("int"))

    def sets_of(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, words).tobytes() for text in iter_bytes(texts)], pa.binary())

    # One document of each class lends its text.  Marks, MARKS at most, spare most other texts the way to this join.
    lenders = classes.select("key", "set_id").join(members.select("set_id").distinct(), "set_id")
    mark = F.pmod("key", F.lit(MARKS))
    marked = docs.select(document_key(docs).alias("key"), "text").withColumn("mark", mark).join(
        F.broadcast(lenders.select(mark.alias("mark")).distinct()), "mark", "left_semi")
    texts = lenders.join(marked, "key").dropDuplicates(["key"])
    sets = texts.select("set_id", F.arrow_udf(sets_of, "binary")("text").alias("shingles"))

    # The hub goes to every block of its group, any other set to its own.
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.when(F.col("set_id") == F.col("hub"), everywhere).otherwise(F.array("own"))
    placed = members.select("hub", "set_id", F.explode(block).alias("a")).withColumns({"b": F.col("a"), "side": F.lit(0)})
    found = stored(block_links(placed.join(sets, "set_id"), similar), "links")

    # Loose sets of groups with several blocks meet all sets of the other blocks.
    loose = members.filter("blocks > 1").join(found.filter("high IS NULL").select("hub", F.col("low").alias("set_id")),
                                              ["hub", "set_id"])
    links = found.filter("high IS NOT NULL").select("low", "high")
    if loose.isEmpty():
        return links
    lots = loose.groupBy("hub").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK, F.count("*") / BLOCK_SETS)).cast("int").alias("lots"))
    lot = F.pmod(F.xxhash64("hub", "set_id"), "lots").cast("int")
    ones = loose.join(lots, "hub").select("hub", "set_id", F.explode(everywhere).alias("a"), lot.alias("b"), F.lit(0).alias("side"))
    others = members.join(lots, "hub").select("hub", "set_id", F.col("own").alias("a"), F.explode(
        F.sequence(F.lit(0), F.col("lots") - 1)).alias("b"), F.lit(1).alias("side"))
    across = block_links(ones.union(others).join(sets, "set_id"), similar).filter("high IS NOT NULL AND low != high")
    return links.union(across.select("low", "high"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row.

    A text without words, or NULL, is linked with nothing.  A text with fewer words than a shingle is one shingle.
    """
    table, _ = shingle_table(docs, words, similar)
    classes = table.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))
    components = connected_components(similar_links(docs, table, classes, words, similar))
    named = classes.select("set_id", "doc_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_id", "component_id")
    found = table.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    return found.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_documents(spark, tables_dir).select("doc_id", "text"))
