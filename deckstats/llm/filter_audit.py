"""How quality filters interact: what each removes, in every order they could run in.

Four filters judge a text by itself. The fifth fails a text that an earlier
document, one with a smaller doc_id, holds already. It is an existential self-join:
a document is marked if a row with its text's hash, exactly its text and a smaller
doc_id exists. One row per text stands for all of them there, so no pairs of copies
are made, and texts with very many copies are dealt over several tasks.

The marked documents are united with the failures of the other filters into one set
of failures per document. Documents are counted by that set, and the effect of every
order of the filters follows from those counts, at most 32 for each part.

Odd rows: a null text is empty; a null doc_id is neither smaller nor larger than
another; rows that agree in doc_id, text and part are one document; documents
without labels count as neither good nor toxic; an empty table gives an empty
table. Very long texts are read whole.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import read, stored, words

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Texts that make up at least one in this many rows are dealt over ``SALTS`` tasks; there are never more such texts.
SHARES, SALTS = 1000, 64


def own_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: too short, too repetitive, too many capitals, symbols."""
    found = words(text)
    n = F.size(found)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    fails = (n < 50, 100 * F.size(F.array_distinct(found)) < 65 * n, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _seats(common: Column) -> Column:
    """The tasks that need a common text, all of them, or any other text."""
    return F.explode(F.when(common, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))).alias("seat")


def copies(docs: DataFrame) -> DataFrame:
    """The ``document`` keys of ``docs`` (document, doc_id, content, text) whose text a smaller doc_id has too."""
    again = stored(docs.groupBy("content").agg(F.count("*").alias("n")).where("n > 1"), "repeated-texts")
    again = again.select("content", (F.col("n") * SHARES >= docs.count()).alias("common"))
    seat = F.when(F.col("common"), F.pmod(F.xxhash64("document"), F.lit(SALTS)).cast("int")).otherwise(0)
    dealt = docs.join(F.broadcast(again.where("common")), "content", "left").withColumn("seat", seat)
    repeated = stored(dealt.join(again.select("content", _seats(F.col("common"))), ["content", "seat"], "left_semi"), "texts-with-copies")
    firsts = repeated.groupBy("content", "text").agg(F.min("doc_id").alias("first"), F.max("common").alias("common"))
    firsts = firsts.select("content", "text", "first", _seats(F.col("common")))
    earlier = [F.col(f"d.{c}") == F.col(f"f.{c}") for c in ("content", "seat", "text")] + [F.col("f.first") < F.col("d.doc_id")]
    return repeated.alias("d").join(firsts.alias("f"), earlier, "left_semi").select("document")


def failure_sets(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents per part and set of failed filters: part, fails, n, good, toxic."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    rows = rows.withColumn("content", F.xxhash64("text")).withColumn("document", F.struct("doc_id", "content", "part"))
    judged = rows.select("document", own_failures(F.col("text")).alias("fails"))
    marked = copies(rows).select("document", F.lit(COPY).alias("fails"))
    sets = judged.union(marked).groupBy("document").agg(F.bit_or("fails").alias("fails")).select("document.*", "fails")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counted = lambda c: F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c)
    return sets.join(known, "doc_id", "left").groupBy("part", "fails").agg(F.count("*").alias("n"), counted("good"), counted("toxic"))


def steps(spark: SparkSession) -> DataFrame:
    """The 600 steps of all orders: filter_order, step, its filter and those that ran before it, as bits."""
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    rows = [{"filter_order": "".join(order), "step": i + 1, "filter": bit[name], "before": sum(map(bit.get, order[:i]))}
            for order in permutations(FILTERS) for i, name in enumerate(order)]
    schema = "array<struct<filter_order: string, step: int, filter: int, before: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def interactions(sets: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what is kept, what goes and why, from the counts of ``failure_sets``."""
    every = steps(sets.sparkSession)
    turns = F.array(*[F.struct(F.lit(1 << i).alias("filter"), F.lit(before).alias("before"))
                      for i in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> i & 1])
    fails = F.col("fails").bitwiseAND(F.col("filter")) != 0
    earlier = F.col("fails").bitwiseAND(F.col("before")) != 0
    total = lambda n, when: F.sum(F.when(when, F.col(n)).otherwise(0))
    # of all orders, a document falls to each of its m filters equally often
    share = F.expr(f"n * {factorial(len(FILTERS))} div bit_count(fails)")
    effects = sets.select("*", F.inline(turns)).groupBy("part", "filter", "before").agg(
        total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"),
        total("n", fails & earlier).alias("redundant"), total("n", F.col("fails") == F.col("filter")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
    return effects.join(F.broadcast(every), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, with a part for each source."""
    return interactions(failure_sets(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), "source"))
