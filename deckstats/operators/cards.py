"""What single cards and combinations of cards achieve, from per-deck results.

A deck string of 16 characters of 0-9 and a-f is eight two-character card codes.
Uses are added up per deck before decks are split into cards, so the expansion
grows with the number of different decks and not with the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckstats.functions.scoring import DEFAULT_K, MIN_GAMES, side1_wins

#: A set of cards as four numbers of 64 bits, one bit per possible code.
HELD = [f"held{k}" for k in range(4)]


def with_cards(decks: DataFrame) -> DataFrame:
    """The rows whose ``deck`` is eight card codes, with ``cards``: its distinct codes in ascending order."""
    codes = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring("deck", 2 * i + 1, F.lit(2)))
    return decks.where(F.col("deck").rlike(r"\A[0-9a-f]{16}\z")).withColumn("cards", F.array_sort(F.array_distinct(codes)))


def card_bits(cards: str) -> list[Column]:
    """The set of cards in the array column ``cards`` as the columns ``HELD``."""
    code = "cast(conv(c, 16, 10) AS int)"
    return [F.expr(f"aggregate({cards}, 0L, (bits, c) -> bits | if({code} div 64 = {k}, shiftleft(1L, {code} % 64), 0L))").alias(name)
            for k, name in enumerate(HELD)]


def deck_results(uses: DataFrame) -> DataFrame:
    """deck, games and victories."""
    return uses.groupBy("deck").agg(F.count("*").alias("games"), F.count_if("won").alias("victories"))


def card_usage(uses: DataFrame) -> DataFrame:
    """Uses, victories and win rate of every card; a card counts once per use of a deck that holds it."""
    cards = with_cards(deck_results(uses)).select(F.explode("cards").alias("card"), "games", "victories")
    totals = cards.groupBy("card").agg(F.sum("games").alias("uses"), F.sum("victories").alias("victories"))
    return totals.withColumn("win_rate", F.col("victories") / F.col("uses"))


def top_combinations(uses: DataFrame, k: int = DEFAULT_K, min_games: int = MIN_GAMES) -> DataFrame:
    """The ``k`` combinations of each size from 2 to 7 cards that win most often, whatever deck they are played in.

    A combination that some further card accompanies in every use says nothing of
    its own and is left out: the cards common to all its decks are more than it has.
    """
    subsets = F.expr("filter(sequence(1, shiftleft(1, size(cards)) - 1), s -> bit_count(s) BETWEEN 2 AND 7)")
    codes = [F.expr(f"coalesce(cast(conv(get(cards, {i}), 16, 10) AS bigint), 0L)").alias(f"code{i}") for i in range(8)]
    # a combination is one number while it is counted: its size, then a byte for each of its cards
    chosen = "cast(bit_count(subset) AS bigint)"
    for i in range(8):
        taken = f"(shiftright(subset, {i}) & 1)"
        chosen = f"(shiftleft({chosen}, 8 * {taken}) | (code{i} * {taken}))"
    size = F.expr("cast((length(hex(packed)) - 1) / 2 AS int)")
    found = (
        # once per deck: what stands in one select with explode is computed for every subset
        with_cards(deck_results(uses)).select("games", "victories", *codes, *card_bits("cards"), subsets.alias("subsets"))
        .withColumn("subset", F.explode("subsets"))
        .groupBy(F.expr(chosen).alias("packed"))
        .agg(F.sum("games").alias("games"), F.sum("victories").alias("victories"), *(F.bit_and(x).alias(x) for x in HELD))
        .where(F.col("games") >= min_games).withColumn("size", size)
        .where(sum(F.bit_count(x) for x in HELD) == F.col("size"))
        .withColumn("combination", F.lower(F.substring(F.hex("packed"), 2, 14)))
        .withColumn("ratio", F.col("victories") / F.col("games"))
    )
    best = Window.partitionBy("size").orderBy(F.desc("ratio"), F.desc("combination"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("size", "rank", "combination", "games", "victories", "ratio"))


def card_swaps(stats: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Every ordered pair of decks that differ in one card, with both win ratios.

    Each deck is listed under the seven cards that are left without each of its
    eight, so decks meet only where they share seven.
    """
    decks = (with_cards(stats.where(F.col("games") >= min_games)).where(F.size("cards") == 8)
             .select("deck", "games", (F.col("victories") / F.col("games")).alias("ratio"), "cards", F.explode("cards").alias("card"))
             .withColumn("others", F.expr("array_join(array_remove(cards, card), '')")))
    own = decks.select("others", "deck", F.col("card").alias("card_out"), "games", "ratio")
    other = decks.select("others", F.col("deck").alias("variant"), F.col("card").alias("card_in"),
                         F.col("games").alias("variant_games"), F.col("ratio").alias("variant_ratio"))
    return (own.join(other, "others").where("card_out <> card_in")
            .select("deck", "variant", "card_out", "card_in", "games", "ratio", "variant_games", "variant_ratio"))


def card_counters(matches: DataFrame) -> DataFrame:
    """Every card's results against every card on the other side, beside ``usual_ratio``, its share of wins overall.

    Only side 1's view of each match is split into pairs of cards. Side 2's is the
    same table with the cards exchanged, which has no more rows than there are pairs of codes.
    """
    side = lambda df, n: with_cards(df.withColumn("deck", F.col(f"player{n}.deck.cards"))).withColumnRenamed("cards", f"cards{n}")
    seen = side(side(matches, 1), 2).select("cards1", "cards2", side1_wins(F.col("crown1"), F.col("crown2")).alias("won"))
    totals = (F.sum("games").alias("games"), F.sum("victories").alias("victories"))

    pairs = (seen.select("cards2", "won", F.explode("cards1").alias("card")).select("card", F.explode("cards2").alias("against"), "won")
             .groupBy("card", "against").agg(F.count("*").alias("games"), F.count_if("won").alias("victories")))
    exchanged = F.inline(F.array(
        F.struct("card", "against", "games", "victories"),
        F.struct(F.col("against").alias("card"), F.col("card").alias("against"), "games", (F.col("games") - F.col("victories")).alias("victories"))))
    both = pairs.select(exchanged).groupBy("card", "against").agg(*totals)

    held = F.inline(F.array(F.struct(F.col("cards1").alias("cards"), "won"), F.struct(F.col("cards2").alias("cards"), (~F.col("won")).alias("won"))))
    usual = (seen.select(held).select(F.explode("cards").alias("card"), "won")
             .groupBy("card").agg((F.count_if("won") / F.count("*")).alias("usual_ratio")))
    return both.join(usual, "card").select("card", "against", "games", "victories", (F.col("victories") / F.col("games")).alias("ratio"), "usual_ratio")
