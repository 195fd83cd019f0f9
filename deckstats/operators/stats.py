"""Per-deck statistics over participations.

For every deck (optionally per period):

* ``games``      its uses; a mirror match counts two
* ``victories``  its won uses; a mirror match counts one
* ``players``    exact number of distinct players, winners and losers alike
* ``clan_max``   the greatest of 0 and the clan trophies of winning uses
* ``strength``   strength gaps of won uses summed, divided by **all** games;
                 0.0 with no wins
* ``strength_per_win``  mean strength gap of won uses; NULL with no wins

Aggregation runs in two levels: first per (deck, player), which makes the
distinct count a plain count and lets partial aggregation absorb hot decks and
hot players before any shuffle; then per deck over the much smaller pairs.
Nothing collects the rows of a deck in one place unless the player ids
themselves are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstats.functions import dates as D
from deckstats.operators.matches import deck_participations
from deckstats.schemas import STATS_COLUMNS


def _per_player(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    won = F.col("won")
    return parts.groupBy(*by, "deck", "player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(won).alias("victories"),
        F.max(F.when(won, F.col("clan"))).alias("win_clan"),
        F.sum(F.when(won, F.col("delta"))).alias("win_delta"),
    )


def _totals(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    out = pairs.groupBy(*by, "deck").agg(
        F.sum("victories").alias("victories"),
        F.sum("games").alias("games"),
        F.count(F.lit(1)).alias("players"),
        F.greatest(F.lit(0).cast("bigint"), F.coalesce(F.max("win_clan"), F.lit(0).cast("bigint"))).alias("clan_max"),
        F.coalesce(F.sum("win_delta"), F.lit(0.0)).alias("_win_delta"),
    )
    return out.select(
        *by,
        "deck", "victories", "games", "players", "clan_max",
        (F.col("_win_delta") / F.col("games")).alias("strength"),
        F.when(F.col("victories") > 0, F.col("_win_delta") / F.col("victories")).alias("strength_per_win"),
    )


def deck_stats_from_participations(parts: DataFrame, by: Sequence[str] = (),
                                   with_strength_per_win: bool = False) -> DataFrame:
    cols = [*by, *STATS_COLUMNS]
    if with_strength_per_win:
        cols.append("strength_per_win")
    return _totals(_per_player(parts, by), by).select(*cols)


def deck_stats(matches: DataFrame) -> DataFrame:
    """All-time statistics per deck from clean match records."""
    return deck_stats_from_participations(deck_participations(matches, keep=()))


def player_uses(matches: DataFrame) -> DataFrame:
    """One row per deck and player with games, victories, best winning trophies and gaps won."""
    return _per_player(deck_participations(matches, keep=()), ())


def stats_of_player_uses(uses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per deck, and per column of ``by``, from the rows of ``player_uses``."""
    return _totals(uses, by).select(*by, *STATS_COLUMNS)


def deck_games(parts: DataFrame) -> DataFrame:
    return parts.groupBy("deck").agg(F.count(F.lit(1)).alias("games"))


def deck_victories(parts: DataFrame) -> DataFrame:
    return parts.groupBy("deck").agg(F.count_if("won").alias("victories"))


def deck_players(parts: DataFrame) -> DataFrame:
    return (parts.select("deck", "player").distinct()
            .groupBy("deck").agg(F.count(F.lit(1)).alias("players")))


def deck_player_set(parts: DataFrame) -> DataFrame:
    """Sorted distinct player ids per deck, as the statistics store keeps them.

    The ids are de-duplicated per (deck, player) first; only then is one array
    built per deck, whose size is the deck's number of distinct players.
    """
    return (parts.select("deck", "player").distinct()
            .groupBy("deck").agg(F.array_sort(F.collect_list("player")).alias("player_ids")))


def deck_clan_max(parts: DataFrame) -> DataFrame:
    return parts.groupBy("deck").agg(
        F.greatest(F.lit(0).cast("bigint"),
                   F.coalesce(F.max(F.when(F.col("won"), F.col("clan"))), F.lit(0).cast("bigint")))
        .alias("clan_max"))


def deck_strength(parts: DataFrame) -> DataFrame:
    return parts.groupBy("deck").agg(
        (F.coalesce(F.sum(F.when(F.col("won"), F.col("delta"))), F.lit(0.0))
         / F.count(F.lit(1))).alias("strength"))


def deck_strength_per_win(parts: DataFrame) -> DataFrame:
    return parts.groupBy("deck").agg(
        F.avg(F.when(F.col("won"), F.col("delta"))).alias("strength_per_win"))


def deck_win_ratio(stats: DataFrame) -> DataFrame:
    return stats.select("deck", (F.col("victories").cast("double") / F.col("games")).alias("ratio"))


def eligible_decks(stats: DataFrame, min_games: int = 10) -> DataFrame:
    return stats.filter(F.col("games") >= min_games)


# -- periods ---------------------------------------------------------------

GRANULARITIES = ("week", "month", "all")


def with_periods(parts: DataFrame, granularities: Sequence[str] = GRANULARITIES) -> DataFrame:
    """One row per participation and granularity it counts toward.

    ``week`` periods are Mondays and ``month`` periods first days, in UTC; the
    ``all`` period is NULL. Matches whose date string has no time count only
    toward ``all``.
    """
    day = D.utc_day(D.match_time(F.col("date")))
    options: list[Column] = []
    for g in granularities:
        period = {"week": D.week_start(day), "month": D.month_start(day),
                  "all": F.lit(None).cast("date")}[g]
        options.append(F.struct(F.lit(g).alias("granularity"), period.alias("period")))
    keyed = parts.withColumn("_periods", F.array(*options))
    keyed = keyed.withColumn(
        "_periods",
        F.filter("_periods", lambda p: (p["granularity"] == "all") | p["period"].isNotNull()),
    )
    return keyed.select(*[c for c in parts.columns], F.inline("_periods"))


def deck_stats_by_period(matches: DataFrame, granularities: Sequence[str] = GRANULARITIES) -> DataFrame:
    """Statistics per (granularity, period, deck) from one scan of the matches.

    Periods are independent: distinct players are counted within the period,
    never summed from finer periods (weeks straddle months anyway).
    """
    parts = with_periods(deck_participations(matches, keep=("date",)), granularities)
    return deck_stats_from_participations(parts, by=("granularity", "period"), with_strength_per_win=True)


def period_player_uses(matches: DataFrame) -> DataFrame:
    """The rows of ``player_uses`` per granularity and period."""
    return _per_player(with_periods(deck_participations(matches, keep=("date",))), ("granularity", "period"))


def period_stats_of_player_uses(uses: DataFrame) -> DataFrame:
    """What ``deck_stats_by_period`` gives, from the rows of ``period_player_uses``."""
    return _totals(uses, ("granularity", "period"))


def deck_stats_in(matches: DataFrame, granularity: str) -> DataFrame:
    """Statistics per (period, deck) for one granularity; untimed matches left out."""
    return (deck_stats_by_period(matches, (granularity,))
            .drop("granularity", "strength_per_win"))


# -- merging stored statistics ----------------------------------------------

def merge_deck_stats(old: DataFrame, old_players: DataFrame, new: DataFrame, new_players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold two statistics tables into one, exactly; the players of each are rows of (deck, player), and so is their union.

    Counts add, ``players`` counts the rows of the union, ``clan_max`` is the greater,
    and ``strength`` is the games-weighted mean, which equals all winning gaps over all
    games. A deck in only one of the tables keeps its values.
    """
    players = old_players.select("deck", "player").union(new_players.select("deck", "player")).distinct()
    gaps = (F.col("strength") * F.col("games")).alias("gaps")
    both = old.select(*STATS_COLUMNS, gaps).union(new.select(*STATS_COLUMNS, gaps))
    merged = both.groupBy("deck").agg(
        F.sum("victories").alias("victories"), F.sum("games").alias("games"), F.max("clan_max").alias("clan_max"),
        F.when(F.count("*") == 1, F.first("strength")).otherwise(F.sum("gaps") / F.sum("games")).alias("strength"))
    counts = players.groupBy("deck").agg(F.count("*").alias("players"))
    return merged.join(counts, "deck", "left").fillna(0, ["players"]).select(*STATS_COLUMNS), players


def with_player_ids(stats: DataFrame, players: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``stats`` with each row's players as one sorted array, for readers that need it so; nothing is stored that way."""
    keys = [*by, "deck"]
    ids = players.groupBy(*keys).agg(F.array_sort(F.collect_list("player")).alias("player_ids"))
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    return stats.alias("s").join(ids.alias("p"), same, "left").select("s.*", F.coalesce("player_ids", F.array().cast("array<string>")).alias("player_ids"))
