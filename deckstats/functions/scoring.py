"""Scoring rules of a match and the ranking criteria.

Side 1 wins only when it has strictly more crowns; otherwise side 2 wins, so
a draw is a win for side 2. Rankings keep decks with at least ``MIN_GAMES``
games and break ties by deck string, greatest first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_K = 100
MIN_GAMES = 10

# The ranking criteria by name, in the order they are reported.
CRITERIA = ("ratio", "victories", "games", "players", "clanMax", "strength")


def side1_wins(crown1: Column, crown2: Column) -> Column:
    return crown1 > crown2


def is_draw(crown1: Column, crown2: Column) -> Column:
    return crown1 == crown2


def check_criterion(criterion: str) -> str:
    if criterion not in CRITERIA:
        raise ValueError(f"unknown criterion {criterion!r}; expected one of {', '.join(CRITERIA)}")
    return criterion


def win_ratio(victories: Column, games: Column) -> Column:
    return victories.cast("double") / games.cast("double")


def criterion_order(criterion: str) -> list[Column]:
    """Sort order of a criterion, best first, ties by deck string descending."""
    check_criterion(criterion)
    key = {
        "ratio": win_ratio(F.col("victories"), F.col("games")).desc(),
        "victories": F.col("victories").desc(),
        "games": F.col("games").desc(),
        "players": F.col("players").desc(),
        "clanMax": F.col("clan_max").desc(),
        "strength": F.col("strength").asc(),
    }[criterion]
    return [key, F.col("deck").desc()]


def criterion_score(criterion: Column) -> Column:
    """One double per row where greater is better, for ranking all criteria in one pass.

    Counts stay exact as doubles (far below 2**53). The strength gap ranks
    lowest first, so it is negated; ``0.0 - x`` never yields ``-0.0``.
    """
    return (
        F.when(criterion == "ratio", win_ratio(F.col("victories"), F.col("games")))
        .when(criterion == "victories", F.col("victories").cast("double"))
        .when(criterion == "games", F.col("games").cast("double"))
        .when(criterion == "players", F.col("players").cast("double"))
        .when(criterion == "clanMax", F.col("clan_max").cast("double"))
        .when(criterion == "strength", F.lit(0.0) - F.col("strength"))
    )
