"""Match records: nesting, flattening, outcomes and per-deck participations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstats.functions.scoring import is_draw, side1_wins

MATCH_COLUMNS = ["date", "player1", "player2", "crown1", "crown2"]


def _player(id_: Column, cards: Column, strength: Column, trophies: Column) -> Column:
    return F.struct(
        id_.alias("id"),
        F.struct(cards.alias("cards"), strength.alias("strength")).alias("deck"),
        trophies.alias("clan_trophies"),
    )


def nest_matches(valid: DataFrame) -> DataFrame:
    """Valid parsed lines to nested match records; other columns pass through."""
    c = F.col
    fields = {"date", "player", "player2", "cards", "cards2", "deck", "deck2",
              "clanTr", "clanTr2", "crown", "crown2", "is_object"}
    extra = [x for x in valid.columns if x not in fields]
    return valid.select(
        *extra,
        c("date"),
        _player(c("player"), c("cards"), c("deck"), c("clanTr")).alias("player1"),
        _player(c("player2"), c("cards2"), c("deck2"), c("clanTr2")).alias("player2"),
        c("crown").alias("crown1"),
        c("crown2"),
    )


def archive_as_matches(archive: DataFrame) -> DataFrame:
    """The flat archive layout as nested match records with a NULL ``line_id``."""
    c = F.col
    return archive.select(
        F.lit(None).cast("bigint").alias("line_id"),
        c("date"),
        _player(c("player1_id"), c("player1_cards"), c("player1_strength"),
                c("player1_clan_trophies")).alias("player1"),
        _player(c("player2_id"), c("player2_cards"), c("player2_strength"),
                c("player2_clan_trophies")).alias("player2"),
        c("crown1"),
        c("crown2"),
    )


def matches_as_archive(matches: DataFrame) -> DataFrame:
    """Match records in the flat archive layout."""
    sides = [F.col(f"{side}.{field}").alias(f"{side}_{name}") for side in ("player1", "player2") for field, name in
             (("id", "id"), ("deck.cards", "cards"), ("deck.strength", "strength"), ("clan_trophies", "clan_trophies"))]
    return matches.select("date", *sides, "crown1", "crown2")


def match_outcomes(matches: DataFrame) -> DataFrame:
    """Winner and loser of every match; a draw goes to side 2."""
    one_wins = side1_wins(F.col("crown1"), F.col("crown2"))
    winner = F.when(one_wins, F.col("player1")).otherwise(F.col("player2"))
    loser = F.when(one_wins, F.col("player2")).otherwise(F.col("player1"))
    return matches.select(
        "line_id",
        winner["id"].alias("winner_id"),
        loser["id"].alias("loser_id"),
        winner["deck"]["cards"].alias("winner_cards"),
        loser["deck"]["cards"].alias("loser_cards"),
        is_draw(F.col("crown1"), F.col("crown2")).alias("is_draw"),
    )


def _side(n: int, me: str, other: str, won: Column) -> Column:
    return F.struct(
        F.lit(n).alias("side"),
        F.col(me)["deck"]["cards"].alias("deck"),
        F.col(me)["id"].alias("player"),
        F.col(me)["clan_trophies"].alias("clan"),
        (F.col(me)["deck"]["strength"] - F.col(other)["deck"]["strength"]).alias("delta"),
        won.alias("won"),
        F.col(other)["deck"]["cards"].alias("opponent"),
        F.col(other)["clan_trophies"].alias("opponent_clan"),
    )


def deck_participations(matches: DataFrame, keep: tuple[str, ...] = ("line_id", "date"),
                        with_opponent: bool = False, with_crowns: bool = False) -> DataFrame:
    """Two rows per match, one per side, also when both sides play the same deck.

    ``delta`` is the side's strength minus the opponent's; exactly one side per
    match has ``won`` true. Columns named in ``keep`` pass through.
    """
    one_wins = side1_wins(F.col("crown1"), F.col("crown2"))
    sides = F.array(_side(1, "player1", "player2", one_wins),
                    _side(2, "player2", "player1", ~one_wins))
    extra = [F.col("crown1"), F.col("crown2")] if with_crowns else []
    out = matches.select(*keep, *extra, F.inline(sides))
    return out if with_opponent else out.drop("opponent", "opponent_clan")
