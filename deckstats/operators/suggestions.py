"""Decks that players could build from the cards they have played.

A deck suits a player who owns all its cards. Players are not compared with every
deck: each deck is filed under its two rarest cards, those that the fewest players
own, and only players who own both look at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckstats.functions.scoring import MIN_GAMES
from deckstats.operators.cards import HELD, card_bits, deck_results, with_cards

#: All pairs of an array of cards, and each card alone for decks that repeat one card eight times.
PAIRS = """flatten(transform(owned, (a, i) -> concat(array(a), transform(slice(owned, i + 2, size(owned)), b -> concat(a, b)))))"""


def deck_suggestions(uses: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """player, rank, deck, games and ratio of every deck that a player owns but hasn't played, best ratio first.

    ``uses`` has deck, player and won. Decks of the same cards in another order count as played.
    """
    played = with_cards(uses.select("player", "deck").distinct()).select("player", "cards").distinct()
    # a player owns at most as many cards as there are codes
    owned = played.select("player", F.explode("cards").alias("card")).distinct()
    rarity = owned.groupBy("card").agg(F.count("*").alias("owners"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("owners", "card"))), 1, 2)["card"]
    filed = (
        with_cards(deck_results(uses)).where(F.col("games") >= min_games).withColumn("card", F.explode("cards"))
        .join(F.broadcast(rarity), "card")  # 256 codes at most
        .groupBy("deck", "cards", "games", "victories").agg(F.array_join(F.sort_array(rarest), "").alias("pair"))
        .select("pair", "deck", "games", (F.col("victories") / F.col("games")).alias("ratio"), *card_bits("cards"))
    )
    looking = (owned.groupBy("player").agg(F.sort_array(F.collect_list("card")).alias("owned"))
               .select("player", F.struct(*card_bits("owned")).alias("own"), F.expr(PAIRS).alias("pairs"))  # once per player, not per pair
               .select("player", "own", F.explode("pairs").alias("pair"))
               .join(F.broadcast(filed.select("pair").distinct()), "pair"))  # no more than there are pairs of codes
    owns_all = " AND ".join(f"{x} & ~own.{x} = 0" for x in HELD)
    # the decks of all players are too many to send to every task, however small their files are
    found = (looking.join(filed, "pair").where(owns_all)
             .join(played.select("player", *card_bits("cards")).hint("merge"), ["player", *HELD], "left_anti"))
    best = Window.partitionBy("player").orderBy(F.desc("ratio"), F.desc("deck"))
    return found.select("player", F.row_number().over(best).alias("rank"), "deck", "games", "ratio")
