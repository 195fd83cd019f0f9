"""Which decks are in form: wins, uses and players of the last days, from figures kept per deck and day.

Games and victories of several days add up. Players don't, since many play on more
than one day, so each day keeps a sketch of its players. Sketches of any days can be
united, and the estimate from them counts every player once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstats.functions import dates as D

#: A sketch has 2 to this power of registers; its estimates are off by 1.6 % as a rule.
SKETCH_BITS = 12


def daily_figures(uses: DataFrame) -> DataFrame:
    """day, deck, games, victories and ``players``, a sketch; uses whose date has no time are left out."""
    return (uses.withColumn("day", D.utc_day(D.match_time(F.col("date")))).where("day IS NOT NULL").groupBy("day", "deck")
            .agg(F.count("*").alias("games"), F.count_if("won").alias("victories"),
                 F.hll_sketch_agg("player", SKETCH_BITS).alias("players")))


def _combined(figures: DataFrame, *by: str) -> DataFrame:
    return figures.groupBy(*by).agg(
        F.sum("games").alias("games"), F.sum("victories").alias("victories"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_estimate"),
    ).select(*by, "games", "victories", (F.col("victories") / F.col("games")).alias("ratio"), "players_estimate")


def figures_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Each deck's results from day ``first`` to day ``last``, both included."""
    return _combined(daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), "deck")


def deck_form(daily: DataFrame, days: int = 7) -> DataFrame:
    """For every day up to the last one played, each deck's results on that day and the ``days`` - 1 before it.

    A day's figures count toward every window that holds the day, so a row is
    repeated ``days`` times at most, however many matches it stands for.
    """
    last = daily.agg(F.max("day").alias("last"))
    windows = F.sequence("day", F.least(F.date_add("day", days - 1), "last"))
    return _combined(daily.join(F.broadcast(last)).withColumn("day", F.explode(windows)), "day", "deck")
