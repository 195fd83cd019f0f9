"""What players change to from one match to the next, and whether losing makes them change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstats.functions import dates as D
from deckstats.operators.ranking import rank_all


def deck_switches(uses: DataFrame) -> DataFrame:
    """deck, next_deck, moves, after_loss (the earlier use was lost) and players.

    A player's uses are ordered by time, then deck, then lost before won; uses whose
    date has no time are left out. All uses are numbered in one sort over all tasks,
    and each is joined with the next number, so a player with very many matches needs
    no task of their own.
    """
    timed = uses.select("player", "deck", "won", D.match_time(F.col("date")).alias("time")).where("time IS NOT NULL")
    numbered = rank_all(timed, [F.asc("player"), F.asc("time"), F.asc("deck"), F.asc("won")], "place", "bigint")
    after = numbered.select((F.col("place") - 1).alias("place"), F.col("player").alias("same"), F.col("deck").alias("next_deck"))
    moves = numbered.join(after, "place").where(F.col("player").eqNullSafe(F.col("same")))
    return (moves.groupBy("deck", "next_deck", "player").agg(F.count("*").alias("moves"), F.count_if(~F.col("won")).alias("after_loss"))
            .groupBy("deck", "next_deck")
            .agg(F.sum("moves").alias("moves"), F.sum("after_loss").alias("after_loss"), F.count("*").alias("players")))
