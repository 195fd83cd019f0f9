"""The statistics job and its single measures, over stored or freshly cleaned matches.

Beside the statistics lies one row per deck and player, so later runs can merge
new matches exactly (distinct players do not add up otherwise) and no deck's
players are gathered in one value.
Period statistics are stored partitioned by granularity, so a dashboard that
reads only weeks reads only the week folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.operators import stats as S
from deckstats.operators.matches import archive_as_matches, deck_participations
from deckstats.plans.cleaning import (merge_lines_into_matches, stored_clean_matches, table)
from deckstats.schemas import PERIOD_PLAYERS_SCHEMA, PERIOD_STATS_SCHEMA, STATS_COLUMNS
from deckstats.sources.lines import read_archive, read_battle_lines, read_season_stats
from deckstats.sources.store import path_exists, read_matches, read_table, replace_table, write_matches, write_new_table
from deckstats.sources.workspace import new_table_path


def archive_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_as_matches(read_archive(spark, table(tables_dir, "battle_archive")))


def archive_participations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deck_participations(archive_matches(spark, tables_dir), keep=("date",))


def deck_stats_job(matches: DataFrame, path: str) -> DataFrame:
    """The statistics job: per-deck statistics at ``path``, and each deck's players as sorted rows beside them."""
    spark = matches.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    players = replace_table(S.player_uses(matches).sortWithinPartitions("deck", "player"), f"{path}._players")
    write_new_table(S.stats_of_player_uses(read_table(spark, players)), path)
    return read_table(spark, path)


def merge_into_stats_store(matches: DataFrame, path: str) -> DataFrame:
    """Merge new matches into the statistics at ``path``, as ``deck_stats_job`` left them; returns the new version.

    The statistics come last, so a merge that was stopped can run again.
    """
    spark = matches.sparkSession
    uses = read_table(spark, write_new_table(S.player_uses(matches), new_table_path(spark, "player-uses")))
    stats, players = S.merge_deck_stats(read_table(spark, path), read_table(spark, f"{path}._players"), S.stats_of_player_uses(uses), uses)
    stats = read_table(spark, write_new_table(stats, new_table_path(spark, "merged-stats")))  # both are made from the old version
    replace_table(players, f"{path}._players")
    replace_table(stats, path)
    return read_table(spark, path)


def archive_deck_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = deck_stats_job(archive_matches(spark, tables_dir), new_table_path(spark, "deck-stats"))
    return stored.select(*STATS_COLUMNS)


def battle_deck_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning, then statistics; the clean matches are stored between the stages."""
    matches = stored_clean_matches(spark, tables_dir)
    stored = deck_stats_job(matches, new_table_path(spark, "deck-stats"))
    return stored.select(*STATS_COLUMNS)


# -- single measures over the archive ---------------------------------------

def deck_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_games(archive_participations(spark, tables_dir))


def deck_victories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_victories(archive_participations(spark, tables_dir))


def deck_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_players(archive_participations(spark, tables_dir))


def deck_player_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets = S.deck_player_set(archive_participations(spark, tables_dir))
    return sets.withColumn("player_list", F.array_join("player_ids", ","))


def deck_clan_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_clan_max(archive_participations(spark, tables_dir))


def deck_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_strength(archive_participations(spark, tables_dir))


def deck_strength_per_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_strength_per_win(archive_participations(spark, tables_dir))


def season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_season_stats(spark, table(tables_dir, "season_deck_stats"))


def deck_win_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_win_ratio(season_stats(spark, tables_dir))


def eligible_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.eligible_decks(season_stats(spark, tables_dir)).select(*STATS_COLUMNS)


# -- periods -------------------------------------------------------------------

def deck_stats_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_stats_in(archive_matches(spark, tables_dir), "week")


def deck_stats_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deck_stats_in(archive_matches(spark, tables_dir), "month")


def store_period_stats(stats: DataFrame, path: str) -> DataFrame:
    """Write period statistics partitioned by granularity; read back with the schema."""
    cols = PERIOD_STATS_SCHEMA.fieldNames()
    write_new_table(stats.select(*cols), path, partition_by=("granularity",))
    return read_table(stats.sparkSession, path, PERIOD_STATS_SCHEMA).select(*cols)


def archive_deck_stats_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = S.deck_stats_by_period(archive_matches(spark, tables_dir))
    return store_period_stats(stats, new_table_path(spark, "period-stats"))


def deck_stats_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = S.deck_stats_by_period(stored_clean_matches(spark, tables_dir))
    return store_period_stats(stats, new_table_path(spark, "period-stats"))


def store_deck_stats_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period statistics and their players, stored partitioned and read back unchanged.

    Players are stored as rows; the arrays are put together for the reader.
    """
    path = new_table_path(spark, "period-stats")
    players = write_new_table(S.period_player_uses(archive_matches(spark, tables_dir)), f"{path}._players", partition_by=("granularity",))
    uses = read_table(spark, players, PERIOD_PLAYERS_SCHEMA)
    stored = store_period_stats(S.period_stats_of_player_uses(uses), path)
    return S.with_player_ids(stored.drop("strength_per_win"), uses, ("granularity", "period"))


# -- merging -------------------------------------------------------------------

def merge_deck_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the archive's statistics into the season statistics, as the new version of a store that began with them."""
    season = season_stats(spark, tables_dir)
    path = new_table_path(spark, "season-stats")
    write_new_table(season.select("deck", F.explode("player_ids").alias("player")), f"{path}._players")
    write_new_table(season.select(*STATS_COLUMNS), path)
    merged = merge_into_stats_store(archive_matches(spark, tables_dir), path)
    return S.with_player_ids(merged, read_table(spark, f"{path}._players"))


def combined_deck_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics over the archive plus the new lines merged into it."""
    lines = read_battle_lines(spark, table(tables_dir, "battle_lines"))
    merged, _ = merge_lines_into_matches(spark, lines, archive_matches(spark, tables_dir))
    path = write_matches(merged, new_table_path(spark, "merged-matches"))
    return S.deck_stats(read_matches(spark, path))


# -- reference SQL (DuckDB, over the tables registered as views by name) -------------

# The two uses of every stored match.
ARCHIVE_USES_SQL = """
SELECT date, player1_cards AS deck, player1_id AS player, player1_clan_trophies AS clan,
       player1_strength - player2_strength AS delta, crown1 > crown2 AS won,
       player2_cards AS opponent, 1 AS side, crown1, crown2
FROM battle_archive
UNION ALL
SELECT date, player2_cards, player2_id, player2_clan_trophies,
       player2_strength - player1_strength, NOT (crown1 > crown2),
       player1_cards, 2, crown1, crown2
FROM battle_archive
"""

# UTC match time of a date string in one of the three accepted forms, else NULL.
MATCH_TIME_SQL = """
CASE
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?')
    THEN try_cast(replace(rtrim(date, 'Z'), 'T', ' ') AS TIMESTAMP)
  WHEN regexp_full_match(date, '[0-9]{8}T[0-9]{6}[.][0-9]{3}Z')
    THEN try_strptime(substr(date, 1, 15), '%Y%m%dT%H%M%S')
         + CAST(substr(date, 17, 3) AS INTEGER) * INTERVAL 1 MILLISECOND
END
"""

DECK_GAMES_SQL = f"SELECT deck, count(*) AS games FROM ({ARCHIVE_USES_SQL}) GROUP BY deck"

DECK_VICTORIES_SQL = f"SELECT deck, count(*) FILTER (WHERE won) AS victories FROM ({ARCHIVE_USES_SQL}) GROUP BY deck"

DECK_PLAYERS_SQL = f"SELECT deck, count(DISTINCT player) AS players FROM ({ARCHIVE_USES_SQL}) GROUP BY deck"

DECK_PLAYER_SET_SQL = f"""
SELECT deck, list_sort(list(DISTINCT player)) AS player_ids,
       array_to_string(list_sort(list(DISTINCT player)), ',') AS player_list
FROM ({ARCHIVE_USES_SQL}) GROUP BY deck
"""

DECK_CLAN_MAX_SQL = f"""
SELECT deck, greatest(0, coalesce(max(clan) FILTER (WHERE won), 0)) AS clan_max
FROM ({ARCHIVE_USES_SQL}) GROUP BY deck
"""

DECK_STRENGTH_SQL = f"""
SELECT deck, coalesce(sum(delta) FILTER (WHERE won), 0.0) / count(*) AS strength
FROM ({ARCHIVE_USES_SQL}) GROUP BY deck
"""

DECK_STRENGTH_PER_WIN_SQL = f"""
SELECT deck, avg(delta) FILTER (WHERE won) AS strength_per_win
FROM ({ARCHIVE_USES_SQL}) GROUP BY deck
"""

ARCHIVE_DECK_STATS_SQL = f"""
SELECT deck, count(*) FILTER (WHERE won) AS victories, count(*) AS games,
       count(DISTINCT player) AS players,
       greatest(0, coalesce(max(clan) FILTER (WHERE won), 0)) AS clan_max,
       coalesce(sum(delta) FILTER (WHERE won), 0.0) / count(*) AS strength
FROM ({ARCHIVE_USES_SQL}) GROUP BY deck
"""

_PERIOD_USES_SQL = f"""
SELECT *, CAST(date_trunc('week', {MATCH_TIME_SQL}) AS DATE) AS week,
          CAST(date_trunc('month', {MATCH_TIME_SQL}) AS DATE) AS month
FROM ({ARCHIVE_USES_SQL})
"""

_PERIOD_MEASURES_SQL = """
count(*) FILTER (WHERE won) AS victories, count(*) AS games, count(DISTINCT player) AS players,
greatest(0, coalesce(max(clan) FILTER (WHERE won), 0)) AS clan_max,
coalesce(sum(delta) FILTER (WHERE won), 0.0) / count(*) AS strength
"""

DECK_STATS_WEEKLY_SQL = f"""
SELECT week AS period, deck, {_PERIOD_MEASURES_SQL}
FROM ({_PERIOD_USES_SQL}) WHERE week IS NOT NULL GROUP BY week, deck
"""

DECK_STATS_MONTHLY_SQL = f"""
SELECT month AS period, deck, {_PERIOD_MEASURES_SQL}
FROM ({_PERIOD_USES_SQL}) WHERE month IS NOT NULL GROUP BY month, deck
"""

ARCHIVE_DECK_STATS_BY_PERIOD_SQL = f"""
WITH u AS ({_PERIOD_USES_SQL})
SELECT 'week' AS granularity, week AS period, deck, {_PERIOD_MEASURES_SQL},
       avg(delta) FILTER (WHERE won) AS strength_per_win
FROM u WHERE week IS NOT NULL GROUP BY week, deck
UNION ALL
SELECT 'month', month, deck, {_PERIOD_MEASURES_SQL}, avg(delta) FILTER (WHERE won)
FROM u WHERE month IS NOT NULL GROUP BY month, deck
UNION ALL
SELECT 'all', NULL, deck, {_PERIOD_MEASURES_SQL}, avg(delta) FILTER (WHERE won)
FROM u GROUP BY deck
"""

DECK_WIN_RATIO_SQL = "SELECT deck, CAST(victories AS DOUBLE) / games AS ratio FROM season_deck_stats"

ELIGIBLE_DECKS_SQL = """
SELECT deck, victories, games, players, clan_max, strength FROM season_deck_stats WHERE games >= 10
"""


def uses_sql(flat_sql: str) -> str:
    """Two uses per match of a flat match query (line_id, date, p1, c1, s1, t1, p2, ..., crowns)."""
    return f"""
SELECT line_id, 1 AS side, date, c1 AS deck, p1 AS player, t1 AS clan, s1 - s2 AS delta,
       crown1 > crown2 AS won, c2 AS opponent, crown1, crown2 FROM ({flat_sql})
UNION ALL
SELECT line_id, 2, date, c2, p2, t2, s2 - s1, NOT (crown1 > crown2), c1, crown1, crown2 FROM ({flat_sql})
"""


def deck_stats_sql(uses: str) -> str:
    return f"SELECT deck, {_PERIOD_MEASURES_SQL} FROM ({uses}) GROUP BY deck"


def period_stats_sql(uses: str, with_players: bool = False) -> str:
    """Statistics per week, month and all time of a uses query, with strength per win."""
    timed = f"""
SELECT *, CAST(date_trunc('week', {MATCH_TIME_SQL}) AS DATE) AS week,
          CAST(date_trunc('month', {MATCH_TIME_SQL}) AS DATE) AS month FROM ({uses})"""
    extra = ", avg(delta) FILTER (WHERE won) AS strength_per_win"
    if with_players:
        extra = ", list_sort(list(DISTINCT player)) AS player_ids"
    return f"""
WITH u AS ({timed})
SELECT 'week' AS granularity, week AS period, deck, {_PERIOD_MEASURES_SQL}{extra}
FROM u WHERE week IS NOT NULL GROUP BY week, deck
UNION ALL
SELECT 'month', month, deck, {_PERIOD_MEASURES_SQL}{extra}
FROM u WHERE month IS NOT NULL GROUP BY month, deck
UNION ALL
SELECT 'all', NULL, deck, {_PERIOD_MEASURES_SQL}{extra} FROM u GROUP BY deck
"""


def _clean_flat_sql() -> str:
    from deckstats.plans.cleaning import _KEPT_LINES_SQL
    return _KEPT_LINES_SQL


def _merged_flat_sql() -> str:
    from deckstats.plans.cleaning import MERGE_LINES_INTO_ARCHIVE_SQL
    return f"""
SELECT line_id, date, player1.id AS p1, player1.deck.cards AS c1, player1.deck.strength AS s1,
       player1.clan_trophies AS t1, player2.id AS p2, player2.deck.cards AS c2,
       player2.deck.strength AS s2, player2.clan_trophies AS t2, crown1, crown2
FROM ({MERGE_LINES_INTO_ARCHIVE_SQL})
"""


CLEAN_USES_SQL = uses_sql(_clean_flat_sql())

BATTLE_DECK_STATS_SQL = deck_stats_sql(CLEAN_USES_SQL)

DECK_STATS_BY_PERIOD_SQL = period_stats_sql(CLEAN_USES_SQL)

COMBINED_DECK_STATS_SQL = deck_stats_sql(uses_sql(_merged_flat_sql()))

STORE_DECK_STATS_ROUNDTRIP_SQL = period_stats_sql(ARCHIVE_USES_SQL, with_players=True)

MERGE_DECK_STATS_SQL = f"""
WITH new AS (SELECT deck, {_PERIOD_MEASURES_SQL}, list(DISTINCT player) AS player_ids
             FROM ({ARCHIVE_USES_SQL}) GROUP BY deck),
old AS (SELECT * FROM season_deck_stats),
ids AS (SELECT deck, list_sort(list(DISTINCT p)) AS player_ids FROM (
          SELECT deck, unnest(player_ids) AS p FROM old
          UNION ALL SELECT deck, unnest(player_ids) FROM new) GROUP BY deck)
SELECT coalesce(o.deck, n.deck) AS deck,
       CAST(coalesce(o.victories, 0) + coalesce(n.victories, 0) AS BIGINT) AS victories,
       CAST(coalesce(o.games, 0) + coalesce(n.games, 0) AS BIGINT) AS games,
       CAST(len(i.player_ids) AS BIGINT) AS players,
       greatest(coalesce(o.clan_max, 0), coalesce(n.clan_max, 0)) AS clan_max,
       CASE WHEN o.deck IS NULL THEN n.strength WHEN n.deck IS NULL THEN o.strength
            ELSE (o.strength * o.games + n.strength * n.games) / (o.games + n.games) END AS strength,
       i.player_ids
FROM old o FULL OUTER JOIN new n ON o.deck = n.deck
JOIN ids i ON i.deck = coalesce(o.deck, n.deck)
"""
