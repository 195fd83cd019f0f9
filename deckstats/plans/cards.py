"""Reports on cards: which are played, which win, and which to swap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckstats.operators import cards
from deckstats.plans.statistics import archive_participations, season_stats


def deck_card_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and win rate of every card in the stored matches."""
    return cards.card_usage(archive_participations(spark, tables_dir))


def top_card_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best combinations of each size in the stored matches."""
    return cards.top_combinations(archive_participations(spark, tables_dir))


def deck_card_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored decks with at least ten games that differ in one card."""
    return cards.card_swaps(season_stats(spark, tables_dir))
