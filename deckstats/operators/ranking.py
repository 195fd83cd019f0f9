"""Top-K rankings of deck statistics.

Every ranking keeps decks with at least ``min_games`` games, orders them by a
criterion and breaks ties by deck string, greatest first, then numbers the
first ``k`` 1..k with no shared ranks.

* ``ratio``      victories / games as a double, highest first
* ``victories``, ``games``, ``players``, ``clanMax`` (clan_max), highest first
* ``strength``   lowest first: decks that win while weaker

An overall ranking is a bounded top-K (``TakeOrderedAndProject``: each task
keeps its best K rows, one task merges them), so no step holds more than K
rows per task. Rankings per period use a windowed ``row_number() <= k``, which
Spark limits per group before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckstats.functions.scoring import (CRITERIA, DEFAULT_K, MIN_GAMES, check_criterion,
                                         criterion_order, criterion_score)
from deckstats.schemas import STATS_COLUMNS
from deckstats.sources.workspace import shared_dir


def top_decks(stats: DataFrame, criterion: str = "ratio", k: int = DEFAULT_K,
              min_games: int = MIN_GAMES) -> DataFrame:
    """The best ``k`` decks under one criterion, with ``rank`` 1..k."""
    order = criterion_order(criterion)
    best = (stats.select(*STATS_COLUMNS)
            .filter(F.col("games") >= min_games)
            .orderBy(*order)
            .limit(k))
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *STATS_COLUMNS)


def top_decks_all_criteria(stats: DataFrame, criteria: Sequence[str] = CRITERIA,
                           k: int = DEFAULT_K, min_games: int = MIN_GAMES) -> DataFrame:
    """One labelled top-``k`` block per criterion."""
    for c in criteria:
        check_criterion(c)
    blocks = [top_decks(stats, c, k, min_games).select(F.lit(c).alias("criterion"), "*")
              for c in criteria]
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


def top_decks_by_period(stats: DataFrame, criteria: Sequence[str] = CRITERIA,
                        k: int = DEFAULT_K, min_games: int = MIN_GAMES,
                        by: Sequence[str] = ("granularity", "period")) -> DataFrame:
    """Top ``k`` per criterion within every group of ``by`` (periods, by default).

    All criteria are ranked in one pass: each eligible row is repeated once per
    criterion with a score where greater is better, and a single window ranks
    by (criterion, group).
    """
    for c in criteria:
        check_criterion(c)
    eligible = stats.filter(F.col("games") >= min_games).select(*by, *STATS_COLUMNS)
    labelled = eligible.withColumn("criterion", F.explode(F.array(*[F.lit(c) for c in criteria])))
    scored = labelled.withColumn("_score", criterion_score(F.col("criterion")))
    w = Window.partitionBy("criterion", *by).orderBy(F.col("_score").desc(), F.col("deck").desc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("criterion", *by, "rank", *STATS_COLUMNS)


def rank_all(df: DataFrame, order: Sequence, name: str = "rank", kind: str = "int") -> DataFrame:
    """Number every row 1..n in ``order`` (which must be total) without one task holding them.

    A sort by range partitioning puts consecutive ranks in consecutive
    partitions, and ids taken right after it grow with the order inside each
    partition. One count per partition gives the partitions' offsets; that small
    table (one row per partition) is broadcast, and rank = offset + position.
    The sorted ids are checkpointed so that both uses see the same partitions.
    """
    shared_dir(df.sparkSession)
    pos_bits = 33
    ordered = (df.sort(*order)
               .withColumn("_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_id"), pos_bits)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    position = F.col("_id") - F.shiftleft(F.col("_part"), pos_bits)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + position + F.lit(1)).cast(kind))
            .drop("_id", "_part", "_offset"))


def standings(stats: DataFrame, min_games: int = MIN_GAMES, by: Sequence[str] = ("granularity", "period")) -> DataFrame:
    """Every eligible deck's place under all criteria within its group of ``by``, and how many decks are ``ranked`` there.

    All groups and criteria are numbered in one sort over all tasks. A deck's place
    is its number less that of the group's first deck, so no task ranks a whole group.
    """
    eligible = stats.where(F.col("games") >= min_games).select(*by, *STATS_COLUMNS)
    labelled = eligible.withColumn("criterion", F.explode(F.array(*map(F.lit, CRITERIA))))
    scored = labelled.select("criterion", *by, "deck", "games", criterion_score(F.col("criterion")).alias("score"))
    order = [F.asc("criterion"), *map(F.asc, by), F.desc("score"), F.desc("deck")]
    numbered = rank_all(scored, order, "place", "bigint")
    firsts = numbered.groupBy("criterion", *by).agg(F.min("place").alias("first"), F.count("*").alias("ranked"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("criterion", *by)]
    placed = (numbered.alias("n").join(F.broadcast(firsts).alias("f"), same)  # a row per group and criterion
              .select("n.*", "ranked", (F.col("place") - F.col("first") + 1).alias("rank")))
    names = {c: "clan_max" if c == "clanMax" else c for c in CRITERIA}
    return placed.groupBy(*by, "deck").agg(
        F.max("games").alias("games"), F.max("ranked").alias("ranked"),
        *(F.max(F.when(F.col("criterion") == c, F.col("rank"))).alias(f"{name}_rank") for c, name in names.items()))
