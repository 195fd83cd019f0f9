"""Games that stand in the match table more than once.

Deduplication compares date strings, so two reports of one game both stay when
their clocks differ by a second or their dates are written differently. Such
matches have the same two sides, in either order, and times close to each other.

Matches of the same two sides are walked in order of time. A gap of more than
``seconds`` begins a new game; everything between two such gaps is linked, directly
or through others. No pairs are made. A side is a player with deck, strength,
trophies and crowns, so even a player in very many matches is spread over as many
groups as there are opponents and scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckstats.functions import dates as D


def double_reports(matches: DataFrame, seconds: int = 60) -> DataFrame:
    """(line_id, game_id, reports) of every match whose game has two matches or more.

    ``game_id`` is the game's smallest line_id and ``reports`` its number of matches.
    Matches without a time are left out.
    """
    side = lambda n: F.struct(F.col(f"player{n}").alias("player"), F.col(f"crown{n}").alias("crown"))
    timed = matches.select("line_id", F.unix_micros(D.match_time(F.col("date"))).alias("time"),
                           F.least(side(1), side(2)).alias("one"), F.greatest(side(1), side(2)).alias("other")).where("time IS NOT NULL")
    walk = Window.partitionBy("one", "other").orderBy("time", "line_id")
    begins = F.coalesce(F.col("time") - F.lag("time").over(walk) > seconds * 1_000_000, F.lit(True))
    games = timed.withColumn("begins", begins.cast("int")).withColumn("game", F.sum("begins").over(walk))
    game = Window.partitionBy("one", "other", "game")
    return (games.select("line_id", F.min("line_id").over(game).alias("game_id"), F.count("*").over(game).alias("reports"))
            .where("reports > 1"))
