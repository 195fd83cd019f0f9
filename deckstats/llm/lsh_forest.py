"""Near-duplicate groups by an LSH forest over word shingles.

Documents with the same set of shingles are one class from the start. The minhashes
of a class are read in several orders, each begun at another place, and the classes
are sorted by each of them. Classes that agree in the first ``DEPTH`` minhashes of an
order form a region. Each class is compared with its nearest neighbour, the one with
which it has the longest common prefix in any order; this joins most of a group.

Regions that still hold several groups are then compared in full: every class outside
a region's largest group with all others. The texts come in blocks, and a task counts
the common shingles of two blocks at once, so a large region sends each text to a few
tasks and not once for every pair.

Every link is confirmed on the full shingle sets. Groups are the connected components
of the links.

Odd rows: texts without words have no shingles and are linked with nothing;
repeated rows get equal results; texts that share a doc_id are grouped each for
itself; a null doc_id never names a group, and a row that has one is kept unless a
row with a doc_id is in its group; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import discard, read, row_key, stored, with_key

#: Minhashes that two orders must share at their beginning for a region.
DEPTH = 5
#: Chance that a pair at the limit of similarity shares no region, at most.
MISSED = 1e-4
#: Texts of a region that one task compares with as many others.
BLOCK = 1000
_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes of the runs of ``width`` words, sorted; only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        out = (out ^ h[k:len(h) - width + 1 + k]) * FACTORS[k]
        out ^= out >> np.uint64(31)
    return np.unique(out)


@lru_cache(4)
def multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(12).integers(1, 2**63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labels(found: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(regions, tails) of a shingle set: the first ``DEPTH`` minhashes of each order as one number, and a byte of each of the next eight."""
    orders = math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** DEPTH)) if percent < 100 else 1
    lowest = np.min([(multipliers(orders * DEPTH) * found[k:k + 512]).min(axis=1) for k in range(0, len(found), 512)], axis=0)
    begins = lowest.reshape(orders, DEPTH)
    regions = np.array([xxhash.xxh3_64_intdigest(x.tobytes(), seed=k) for k, x in enumerate(begins)], np.uint64).view(np.int64)
    following = (np.arange(orders)[:, None] * DEPTH + DEPTH + np.arange(8)) % len(lowest)
    return regions, lowest.astype(np.uint8)[following].view(">i8").ravel().astype(np.int64)


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: key, doc_id, n_shingles, ``members`` (a digest of the set) and its labels."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = (shingles(text, width) for text in batch["text"])
            rows = [(len(x), xxhash.xxh3_128_digest(x.tobytes()), *labels(x, percent)) if len(x) else (0, None, None, None) for x in sets]
            out = pd.DataFrame(rows, columns=["n_shingles", "members", "regions", "tails"])
            yield pd.concat([batch[["doc_id", "key"]].astype({"doc_id": "Int64"}), out], axis=1)

    return docs.select("doc_id", "text", row_key("doc_id", "text").alias("key")).mapInPandas(
        described, "doc_id bigint, key bigint, n_shingles bigint, members binary, regions array<bigint>, tails array<bigint>")


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = lru_cache(64)(lambda text: shingles(text, width))
        for batch in batches:
            keep = []
            for x, y in zip(batch["text_a"], batch["text_b"]):
                x, y = sets(x), sets(y)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    of = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInPandas(confirmed, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round every node takes the smallest name among its neighbours, then the
    name that this name has itself taken, so long chains shrink quickly.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "names")
    while True:
        near = (both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("near")))
        taken = names.join(near, names.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = names.select(F.col("node").alias("name"), F.col("component").alias("further"))
        names = stored(taken.join(jump, taken.component == jump.name, "left")
                       .select("node", "old", F.least("component", F.coalesce("further", "component")).alias("component")), "names")
        changed = names.where("old <> component").limit(1).count()
        names = names.drop("old")
        if not changed:
            return names


def shared_regions(rows: DataFrame) -> DataFrame:
    """The rows (region, node, ...) of regions that several classes share, with the region's size."""
    sizes = rows.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    return stored(rows.join(sizes, "region"), "regions")


def nearest_neighbours(trees: DataFrame) -> DataFrame:
    """Each class with its neighbour of the longest common prefix, over all orders.

    Neighbours that fall into different tasks are passed over; they still share their region.
    """

    def adjacent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.c_[last, batch[["region", "tail", "node"]].to_numpy().T]
            region, tail, node = rows
            same = region[1:] == region[:-1]
            distance = (tail[1:] ^ tail[:-1]).view(np.uint64) >> np.uint64(1)  # the smaller, the longer the common prefix
            yield pd.DataFrame({"a": node[:-1][same], "b": node[1:][same], "distance": distance[same].astype(np.int64)})
            last = rows[:, -1:]

    ordered = trees.select("region", "tail", "node").repartitionByRange("region", "tail", "node").sortWithinPartitions("region", "tail", "node")
    pairs = ordered.mapInPandas(adjacent, "a bigint, b bigint, distance bigint")
    both = pairs.union(pairs.select("b", "a", "distance"))
    nearest = both.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("nearest")).select("a", F.col("nearest.b").alias("b"))
    return nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def still_apart(trees: DataFrame, names: DataFrame) -> DataFrame:
    """(region, node, component, size) for the regions that hold several groups."""
    named = trees.join(names, "node", "left").select("region", "node", F.coalesce("component", "node").alias("component"))
    mixed = (named.groupBy("region").agg(F.count("*").alias("size"), F.min("component").alias("one"), F.max("component").alias("other"))
             .where("one < other").select("region", "size"))
    return named.join(mixed, "region")


def overlapping(apart: DataFrame) -> DataFrame:
    """(region, node, component) with those regions taken together whose most shared class is the same."""
    central = apart.groupBy("node").agg(F.sum("size").alias("shared"))
    names = apart.join(central, "node").groupBy("region").agg(F.max(F.struct("shared", "node")).alias("most"))
    return apart.join(names, "region").select(F.col("most.node").alias("region"), "node", "component").distinct()


def similar(one: list[np.ndarray], other: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each set of ``one`` which sets of ``other`` are similar enough; no set is empty."""
    sizes = np.array([len(x) for x in other])
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(other), return_inverse=True)
    for x in one:
        held = np.zeros(len(values), np.int32)
        at = np.minimum(np.searchsorted(values, x), len(values) - 1)
        held[at[values[at] == x]] = 1
        shared = np.add.reduceat(held[places], starts)
        yield 100 * shared >= percent * (len(x) + sizes - shared)


def links_between(regions: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of groups that connect all groups with links between them within the ``regions`` (region, node, component).

    One of two groups is not the region's largest, so only the classes outside that one look for links.
    """
    sizes = (regions.groupBy("region", "component").agg(F.count("*").alias("many")).groupBy("region")
             .agg(F.sum("many").alias("size"), F.max(F.struct("many", "component")).alias("most"))
             .select("region", F.col("most.component").alias("largest"),
                     F.ceil((F.col("size") - F.col("most.many")) / BLOCK).cast("int").alias("rows"), F.ceil(F.col("size") / BLOCK).cast("int").alias("columns")))
    members = regions.join(sizes, "region").join(texts, "node")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    side = [F.col(c).alias(c) for c in ("region", "component", "text")]  # named anew, so that the two sides can meet
    one = members.where("component <> largest").select(*side, own("rows").alias("row"), every("columns").alias("column"))
    other = members.where("rows > 0").select(*side, own("columns").alias("column"), every("rows").alias("row"))

    def linked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        joined: dict[int, int] = {}  # each group to a smaller one, so that a block gives fewer pairs than it has groups

        def smallest(group: int) -> int:
            while group in joined:
                group = joined[group]
            return group

        if len(left) and len(right):
            sets = [[shingles(x, width) for x in side["text"]] for side in (left, right)]
            groups = right["component"].to_numpy()
            for group, near in zip(left["component"], similar(*sets, percent)):
                for x in np.unique(groups[near]).tolist():
                    a, b = sorted((smallest(group), smallest(x)))
                    if a < b:
                        joined[b] = a
        return pd.DataFrame(list(joined.items()), columns=["b", "a"], dtype="int64")[["a", "b"]]

    block = ["region", "row", "column"]
    return one.groupBy(*block).cogroup(other.groupBy(*block)).applyInPandas(linked, "a bigint, b bigint").distinct()


def find_links(classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of the classes (node, regions, tails) that are linked with another."""
    label = F.explode(F.arrays_zip("regions", "tails")).alias("label")
    trees = shared_regions(classes.select("node", label).select("node", F.col("label.regions").alias("region"), F.col("label.tails").alias("tail")))
    texts = stored(texts.join(trees.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("text").alias("text")), "texts")
    names = components(stored(confirm(nearest_neighbours(trees), texts, width, percent), "links"))
    regions = stored(overlapping(stored(still_apart(trees, names), "apart")), "regions")
    discard(trees)
    more = stored(links_between(regions, texts, width, percent), "links")
    discard(texts)
    if more.isEmpty():
        return names
    joined = components(more)
    further = joined.select(F.col("node").alias("component"), F.col("component").alias("further"))
    return (names.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
            .union(joined.join(names, "node", "left_anti")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """key, doc_id, n_shingles, component_id and kept per row; linked are sets with ``percent`` % of their union in common."""
    described = stored(describe(docs, width, percent), "shingle-labels")
    classes = stored(described.where("members IS NOT NULL").groupBy("members").agg(
        F.min("key").alias("node"), F.min("doc_id").alias("first_id"), F.min(F.struct("regions", "tails")).alias("labels")), "classes")
    texts = docs.select(row_key("doc_id", "text").alias("node"), "text")
    names = find_links(classes.select("node", "labels.*"), texts, width, percent)
    named = classes.join(names, "node", "left").select("members", "first_id", F.coalesce("component", "node").alias("component"))
    groups = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return described.join(named.join(groups, "component").select("members", "component_id"), "members", "left").select(
        "key", "doc_id", "n_shingles", F.when(F.col("members").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all columns of ``docs``."""
    kept = near_duplicates(docs, width, percent).where("kept").select("key").distinct()
    return with_key(docs).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read(spark, tables_dir, "documents"), 3, 85).drop("key")
