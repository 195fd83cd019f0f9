"""Benchmark items inside documents, in DataFrame functions only.

A window is as many words of a document as a benchmark item has. Windows are laid
wherever a run of five words of some item occurs, in line with it; others share
nothing with any item. Each window gets a SimHash of its five-word shingles. Eight
blocks of eight bits, each also looked up with any one or two bits changed, find every
item whose fingerprint is within 23 bits. Those are confirmed by the exact weighted
similarity of the shingles: what both have of each shingle over what either has.

Words are lower-cased and stripped of punctuation.

Odd rows: null texts and texts or items of fewer than five words match nothing;
repeated documents are each found; repeated items count once per item_id; null ids
are ordinary values; empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import read, row_key, with_key, words

SHINGLE = 5
BLOCKS = 8
#: With this many differing bits one of the blocks still differs in at most two.
RADIUS = 3 * BLOCKS - 1
#: What to change in a block of eight bits: nothing, one bit or two.
CHANGES = sorted({1 << a | 1 << b for a in range(8) for b in range(8)} | {0})
#: Up to this many rows (some 10 MB) the benchmark's side of a join is sent to all executors; beyond, both sides are shuffled.
BROADCAST_ROWS = 500_000


def plain_words(text: str) -> Column:
    return words(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", "")))


def with_shingles(df: DataFrame) -> DataFrame:
    """Adds ``shingles``, a hash per run of five of the array ``words``.

    Explode it with the outer generators: for the others Spark infers a filter on
    the array and computes all of this again, several times over, to apply it.
    """
    df = df.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
    pairs = lambda left, right, width: F.expr(
        f"CASE WHEN size({right}) <= {width} THEN cast(array() AS array<bigint>) ELSE "
        f"zip_with(slice({left}, 1, size({right}) - {width}), slice({right}, {width + 1}, size({right})), (a, b) -> xxhash64(a, b)) END")
    df = df.withColumn("two", pairs("one", "one", 1)).withColumn("four", pairs("two", "two", 2))
    return df.withColumn("shingles", pairs("four", "one", 4)).drop("one", "two", "four")


def simhash(shingles: str) -> Column:
    """64 bits; each is what most of the shingles have there."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
        CASE WHEN 2 * aggregate({shingles}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({shingles}) THEN 1L ELSE 0L END, b))""")


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over combined shingles, each counted as often as it occurs."""
    return F.expr(f"""aggregate(array_union({a}, {b}), struct(0 AS both, 0 AS any),
        (s, h) -> struct(s.both + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))) AS both,
                         s.any + greatest(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))) AS any),
        s -> s.both / s.any)""")


def _explode_blocks(df: DataFrame, fingerprint: str) -> DataFrame:
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    return df.select("*", block).withColumn("bits", F.expr(f"shiftrightunsigned({fingerprint}, 8 * block) & 255L"))


def _sent_if_small(table: DataFrame) -> DataFrame:
    """``table``, whose rows are a few numbers each, marked to be sent to every task if it has no more than ``BROADCAST_ROWS``."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(key, doc_id, item_id, start, n_words, similarity): the best window per document and item found in it."""
    items = with_shingles(benchmark.select("item_id", plain_words("text").alias("words")).where(f"size(words) >= {SHINGLE}").dropDuplicates())
    items = items.select("item_id", F.size("words").alias("size"), "shingles", simhash("shingles").alias("item_print"),
                         F.xxhash64("item_id", "words").alias("item"))
    starts = _sent_if_small(items.select("size", F.posexplode_outer("shingles").alias("offset", "shingle")).distinct())
    near = _sent_if_small(_explode_blocks(items, "item_print")
                          .select("item", "item_print", "block", "bits", F.explode(F.array(*map(F.lit, CHANGES))).alias("change"))
                          .withColumn("bits", F.expr("bits ^ cast(change AS bigint)")).drop("change"))
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    hits = (with_shingles(docs.select("key", plain_words("text").alias("words"))).select("key", F.posexplode_outer("shingles").alias("at", "shingle"))
            .join(starts, "shingle").select("key", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size").distinct()
            .groupBy("key").agg(F.collect_set(F.struct("start", "size")).alias("windows")))
    # a window's shingles are cut out before the windows are dealt out, so that no row carries a whole text
    cut = F.expr(f"transform(windows, w -> struct(w.start AS start, w.size AS size, slice(shingles, w.start + 1, w.size - {SHINGLE - 1}) AS shingles))")
    found = (with_shingles(docs.join(hits, "key").withColumn("words", plain_words("text"))).select("key", "doc_id", cut.alias("windows"))
             .select("key", "doc_id", F.inline_outer("windows")).where("size(shingles) > 0").withColumn("print", simhash("shingles")))
    close = (_explode_blocks(found, "print").join(near, ["block", "bits"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).drop("item_print")
             .join(items.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item")
             .withColumn("similarity", weighted_similarity("shingles", "item_shingles")).where(F.col("similarity") >= least))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best")
    return close.groupBy("key", "doc_id", "item_id").agg(best).select(
        "key", "doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.size").alias("n_words"), "best.similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all columns of ``docs``."""
    found = leaks(docs, benchmark).select("key").distinct()
    return with_key(docs).join(found, "key", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, where it starts (in words) and how similar it is."""
    return leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("key")
