"""Reports over the matches: matchups, trends, audits of the raw feed, exports.

Each report is one declarative plan over the stored archive, the raw lines or
the clean matches of the raw lines; aggregations are partial before every
shuffle, and comparisons between weeks are equi-joins on (deck, week), never
windows spanning a whole deck's history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckstats.functions import dates as D
from deckstats.functions.scoring import is_draw
from deckstats.operators import stats as S
from deckstats.operators.matches import deck_participations
from deckstats.operators.matches import match_outcomes as outcomes_of
from deckstats.operators.validate import validate_matches
from deckstats.plans.cleaning import stored_clean_matches, table
from deckstats.plans.statistics import archive_matches, deck_stats_weekly
from deckstats.sources.exports import export_matches_text as write_match_text
from deckstats.sources.lines import read_battle_lines
from deckstats.sources.workspace import new_table_path


def _archive_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deck_participations(archive_matches(spark, tables_dir), keep=("date",),
                               with_opponent=True, with_crowns=True)


def deck_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-to-head games and wins of every deck against every deck it met."""
    uses = _archive_uses(spark, tables_dir)
    out = uses.groupBy("deck", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("victories"))
    return out.withColumn("ratio", F.col("victories") / F.col("games"))


def deck_mirror_draw_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deck: uses, mirror matches, uses in draws, and drawn uses on side 2 (scored wins)."""
    uses = _archive_uses(spark, tables_dir)
    draw = is_draw(F.col("crown1"), F.col("crown2"))
    return uses.groupBy("deck").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if((F.col("deck") == F.col("opponent")) & (F.col("side") == 1)).alias("mirrors"),
        F.count_if(draw).alias("draws"),
        F.count_if(draw & (F.col("side") == 2)).alias("draw_wins"),
    )


def player_deck_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: uses, distinct decks, the most used deck and its share of the uses.

    Two aggregation levels, per (player, deck) and then per player, so a player
    in a third of all matches is absorbed by partial aggregation in every task
    before the shuffle. Ties for the most used deck go to the greater deck
    string, as in the rankings.
    """
    uses = _archive_uses(spark, tables_dir)
    pairs = uses.groupBy("player", "deck").agg(F.count(F.lit(1)).alias("games"))
    out = pairs.groupBy("player").agg(
        F.sum("games").alias("games"), F.count(F.lit(1)).alias("decks"),
        F.max(F.struct("games", "deck")).alias("_top"))
    return out.select("player", "games", "decks", F.col("_top.deck").alias("top_deck"),
                      F.col("_top.games").alias("top_deck_games"),
                      (F.col("_top.games") / F.col("games")).alias("top_share"))


def win_rate_by_strength_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of uses by whole-number strength gap to the opponent (floor)."""
    uses = _archive_uses(spark, tables_dir)
    out = uses.groupBy(F.floor("delta").cast("bigint").alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_if("won").alias("wins"),
        F.count_if(is_draw(F.col("crown1"), F.col("crown2"))).alias("draws"),
    )
    return out.select("gap_bucket", "uses", "wins",
                      (F.col("wins") / F.col("uses")).alias("win_rate"), "draws")


def deck_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deck's weekly win ratio against its ratio in the calendar week before."""
    weekly = deck_stats_weekly(spark, tables_dir).select(
        "period", "deck", "games", (F.col("victories") / F.col("games")).alias("ratio"))
    before = weekly.select(F.date_add("period", 7).alias("period"), "deck",
                           F.col("ratio").alias("prev_ratio"))
    return weekly.join(before, ["period", "deck"], "left").select(
        "period", "deck", "games", "ratio", "prev_ratio",
        (F.col("ratio") - F.col("prev_ratio")).alias("ratio_change"))


def weekly_popularity_ranks(weekly: DataFrame, k: int = 100, min_games: int = 10) -> DataFrame:
    w = Window.partitionBy("period").orderBy(F.col("games").desc(), F.col("deck").desc())
    return (weekly.filter(F.col("games") >= min_games)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("period", "rank", "deck", "games"))


def deck_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly top-100 by uses, with each deck's rank in the week before."""
    ranks = weekly_popularity_ranks(deck_stats_weekly(spark, tables_dir))
    before = ranks.select(F.date_add("period", 7).alias("period"), "deck",
                          F.col("rank").alias("prev_rank"))
    return ranks.join(before, ["period", "deck"], "left").select(
        "period", "rank", "deck", "games", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("movement"))


# -- audits of the raw feed ------------------------------------------------------

def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: lines, valid lines, lines over a day late, greatest lateness."""
    checked = validate_matches(read_battle_lines(spark, table(tables_dir, "battle_lines")))
    valid = F.col("reason").isNull()
    t = D.match_time(F.col("date"))
    late_hours = F.when(valid & t.isNotNull(), D.hours_between(F.col("received_at"), t))
    with_late = checked.select(D.utc_day(F.col("received_at")).alias("day"), valid.alias("_valid"),
                               late_hours.alias("_late"))
    return with_late.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_valid").alias("valid_lines"),
        F.count_if(F.col("_late") > 24.0).alias("late_lines"),
        F.max("_late").alias("max_late_hours"),
    )


def date_form_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date forms of the valid lines: lines, distinct strings, lines at exactly midnight."""
    checked = validate_matches(read_battle_lines(spark, table(tables_dir, "battle_lines")))
    valid = checked.filter(F.col("reason").isNull()).select("date")
    t = D.match_time(F.col("date"))
    per_string = valid.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    forms = per_string.select(
        D.date_form(F.col("date")).alias("form"), "n",
        F.coalesce(D.is_utc_midnight(t), F.lit(False)).alias("_midnight"))
    return forms.groupBy("form").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_dates"),
        F.coalesce(F.sum(F.when(F.col("_midnight"), F.col("n"))), F.lit(0)).alias("midnight_lines"),
    )


# -- over the clean matches of the raw lines --------------------------------------

def _timed_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = stored_clean_matches(spark, tables_dir)
    uses = deck_participations(matches, keep=("date",))
    t = D.match_time(F.col("date"))
    return (uses.withColumn("ts", t).filter(F.col("ts").isNotNull())
            .withColumn("period", D.week_start(D.utc_day(F.col("ts")))))


def deck_meta_share_weekly(spark: SparkSession, tables_dir: str, min_share: float = 0.01
                           ) -> DataFrame:
    """Decks holding at least ``min_share`` of a week's uses, with their wins."""
    per_deck = _timed_uses(spark, tables_dir).groupBy("period", "deck").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("victories"))
    per_week = per_deck.groupBy("period").agg(F.sum("games").alias("_week_uses"))
    shared = per_deck.join(per_week, "period").withColumn(
        "share", F.col("games") / F.col("_week_uses"))
    return shared.filter(F.col("share") >= min_share).select(
        "period", "deck", "games", "share", "victories",
        (F.col("victories") / F.col("games")).alias("ratio"))


def deck_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last match time of every deck, its active weeks and its uses."""
    per_week = _timed_uses(spark, tables_dir).groupBy("deck", "period").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    return per_week.groupBy("deck").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.count(F.lit(1)).alias("active_weeks"), F.sum("n").alias("games"))


def match_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes_of(stored_clean_matches(spark, tables_dir))


def clean_deck_participations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deck_participations(stored_clean_matches(spark, tables_dir)).select(
        "line_id", "side", "date", "deck", "player", "clan", "delta", "won")


def export_matches_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean matches as readable text lines to a new folder."""
    return write_match_text(stored_clean_matches(spark, tables_dir),
                            new_table_path(spark, "matches-text"))


# -- estimates for dashboards at scale ----------------------------------------------

def _estimated_players(uses: DataFrame, by: Sequence[str], rsd: float) -> DataFrame:
    """Exact uses and estimated distinct players per group, with a relative standard deviation of at most ``rsd``.

    HyperLogLog sketches that grow with the players they hold keep the many decks of few players small.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return uses.groupBy(*by).agg(
        F.count(F.lit(1)).alias("games"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player", bits)).alias("players_estimate"))


def approx_deck_players(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact uses and a HyperLogLog estimate of distinct players per deck."""
    return _estimated_players(_archive_uses(spark, tables_dir), ("deck",), rsd)


def approx_heavy_decks(spark: SparkSession, tables_dir: str, min_share: float = 0.01
                       ) -> DataFrame:
    """Decks with at least ``min_share`` of all uses.

    Per-deck use counts are exact here: with partial aggregation a count per
    deck costs one small shuffle whatever the data size, so a sketch would
    only add error.
    """
    uses = _archive_uses(spark, tables_dir)
    per_deck = uses.groupBy("deck").agg(F.count(F.lit(1)).alias("games_estimate"))
    total = per_deck.select(F.sum("games_estimate")).scalar()
    return per_deck.filter(F.col("games_estimate") >= F.lit(min_share) * total)


def approx_deck_players_by_period(spark: SparkSession, tables_dir: str, rsd: float = 0.02
                                  ) -> DataFrame:
    """Exact uses and estimated distinct players per (granularity, period, deck)."""
    uses = S.with_periods(deck_participations(stored_clean_matches(spark, tables_dir),
                                              keep=("date",)))
    return _estimated_players(uses, ("granularity", "period", "deck"), rsd)


# -- reference SQL (DuckDB, over the tables registered as views by name) -------------

def _uses_sql() -> str:
    from deckstats.plans.statistics import ARCHIVE_USES_SQL
    return ARCHIVE_USES_SQL


DECK_MATCHUPS_SQL = f"""
SELECT deck, opponent, count(*) AS games, count(*) FILTER (WHERE won) AS victories,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS ratio
FROM ({_uses_sql()}) GROUP BY deck, opponent
"""

DECK_MIRROR_DRAW_COUNTS_SQL = f"""
SELECT deck, count(*) AS games,
       count(*) FILTER (WHERE deck = opponent AND side = 1) AS mirrors,
       count(*) FILTER (WHERE crown1 = crown2) AS draws,
       count(*) FILTER (WHERE crown1 = crown2 AND side = 2) AS draw_wins
FROM ({_uses_sql()}) GROUP BY deck
"""

PLAYER_DECK_LOYALTY_SQL = f"""
WITH pairs AS (SELECT player, deck, count(*) AS g FROM ({_uses_sql()}) GROUP BY player, deck),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player ORDER BY g DESC, deck DESC) AS rn,
         sum(g) OVER (PARTITION BY player) AS total, count(*) OVER (PARTITION BY player) AS n
  FROM pairs)
SELECT player, CAST(total AS BIGINT) AS games, n AS decks, deck AS top_deck, g AS top_deck_games,
       CAST(g AS DOUBLE) / total AS top_share
FROM ranked WHERE rn = 1
"""

WIN_RATE_BY_STRENGTH_GAP_SQL = f"""
SELECT CAST(floor(delta) AS BIGINT) AS gap_bucket, count(*) AS uses,
       count(*) FILTER (WHERE won) AS wins,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_rate,
       count(*) FILTER (WHERE crown1 = crown2) AS draws
FROM ({_uses_sql()}) GROUP BY 1
"""


def _weekly_sql() -> str:
    from deckstats.plans.statistics import DECK_STATS_WEEKLY_SQL
    return DECK_STATS_WEEKLY_SQL


DECK_WEEKLY_TREND_SQL = f"""
WITH w AS (SELECT period, deck, games, CAST(victories AS DOUBLE) / games AS ratio FROM ({_weekly_sql()}))
SELECT a.period, a.deck, a.games, a.ratio, b.ratio AS prev_ratio, a.ratio - b.ratio AS ratio_change
FROM w a LEFT JOIN w b ON b.deck = a.deck AND b.period = a.period - INTERVAL 7 DAY
"""

DECK_RANK_MOVEMENT_SQL = f"""
WITH r AS (
  SELECT * FROM (
    SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY games DESC, deck DESC) AS INTEGER) AS rank,
           deck, games
    FROM ({_weekly_sql()}) WHERE games >= 10) WHERE rank <= 100)
SELECT a.period, a.rank, a.deck, a.games, b.rank AS prev_rank, b.rank - a.rank AS movement
FROM r a LEFT JOIN r b ON b.deck = a.deck AND b.period = a.period - INTERVAL 7 DAY
"""


def _clean_sql():
    from deckstats.plans.cleaning import CLEAN_BATTLE_LINES_SQL, LINE_REASON_SQL
    from deckstats.plans.statistics import CLEAN_USES_SQL, MATCH_TIME_SQL
    return CLEAN_BATTLE_LINES_SQL, CLEAN_USES_SQL, LINE_REASON_SQL, MATCH_TIME_SQL


_CLEAN, _CLEAN_USES, _REASONS, _TIME = _clean_sql()

MATCH_OUTCOMES_SQL = f"""
SELECT line_id,
       CASE WHEN crown1 > crown2 THEN player1.id ELSE player2.id END AS winner_id,
       CASE WHEN crown1 > crown2 THEN player2.id ELSE player1.id END AS loser_id,
       CASE WHEN crown1 > crown2 THEN player1.deck.cards ELSE player2.deck.cards END AS winner_cards,
       CASE WHEN crown1 > crown2 THEN player2.deck.cards ELSE player1.deck.cards END AS loser_cards,
       crown1 = crown2 AS is_draw
FROM ({_CLEAN})
"""

DECK_PARTICIPATIONS_SQL = f"""
SELECT line_id, side, date, deck, player, clan, delta, won FROM ({_CLEAN_USES})
"""

LATE_LINE_REPORT_SQL = f"""
WITH l AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, reason IS NULL AS valid,
         CASE WHEN reason IS NULL
              THEN (epoch_us(received_at) - epoch_us(timezone('UTC', {_TIME}))) / 3600000000.0 END AS late
  FROM ({_REASONS}))
SELECT day, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE late > 24.0) AS late_lines, max(late) AS max_late_hours
FROM l GROUP BY day
"""

DATE_FORM_AUDIT_SQL = f"""
WITH v AS (
  SELECT date, {_TIME} AS t FROM ({_REASONS}) WHERE reason IS NULL),
f AS (
  SELECT date, t,
    CASE WHEN t IS NULL THEN 'none'
         WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?Z?') THEN 'iso'
         WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?Z?') THEN 'space'
         ELSE 'compact' END AS form
  FROM v)
SELECT form, count(*) AS lines, count(DISTINCT date) AS distinct_dates,
       count(*) FILTER (WHERE t IS NOT NULL AND epoch_us(t) % 86400000000 = 0) AS midnight_lines
FROM f GROUP BY form
"""

_TIMED_USES_SQL = f"""
SELECT *, {_TIME} AS t, CAST(date_trunc('week', {_TIME}) AS DATE) AS period
FROM ({_CLEAN_USES}) WHERE {_TIME} IS NOT NULL
"""

DECK_META_SHARE_WEEKLY_SQL = f"""
WITH d AS (SELECT period, deck, count(*) AS games, count(*) FILTER (WHERE won) AS victories
           FROM ({_TIMED_USES_SQL}) GROUP BY period, deck),
w AS (SELECT period, sum(games) AS total FROM d GROUP BY period)
SELECT period, deck, games, games / total AS share, victories,
       CAST(victories AS DOUBLE) / games AS ratio
FROM d JOIN w USING (period) WHERE games / total >= 0.01
"""

DECK_ACTIVITY_SPAN_SQL = f"""
SELECT deck, timezone('UTC', min(t)) AS first_seen, timezone('UTC', max(t)) AS last_seen,
       count(DISTINCT period) AS active_weeks, count(*) AS games
FROM ({_TIMED_USES_SQL}) GROUP BY deck
"""
