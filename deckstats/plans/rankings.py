"""The ranking job: top-K decks by a criterion, and its publication.

The ranking job reads stored statistics, keeps decks with at least ten games
and publishes the top K (default 100) as key/value leaderboard cells. An
unknown criterion is refused before any data is read or any table touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.functions.scoring import CRITERIA, DEFAULT_K, MIN_GAMES, check_criterion
from deckstats.operators import ranking as R
from deckstats.operators import stats as S
from deckstats.plans.cleaning import clean_lines_to_table, merge_lines_into_archive, table
from deckstats.plans.statistics import (archive_matches, deck_stats_job, season_stats,
                                        store_period_stats)
from deckstats.schemas import CELL_SCHEMA
from deckstats.sources.exports import export_stats_json as write_stats_json
from deckstats.sources.exports import leaderboard_cells as cells_of
from deckstats.sources.exports import publish_leaderboard
from deckstats.sources.boards import BOARD, publish_boards, read_boards
from deckstats.sources.lines import read_battle_lines, scan_match_lines
from deckstats.sources.store import read_matches, read_table
from deckstats.sources.workspace import new_table_path


def _top(criterion: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return R.top_decks(season_stats(spark, tables_dir), criterion)
    run.__name__ = f"top_decks_{criterion}"
    run.__doc__ = f"Top {DEFAULT_K} stored decks by {criterion}, at least {MIN_GAMES} games."
    return run


top_decks_ratio = _top("ratio")
top_decks_victories = _top("victories")
top_decks_games = _top("games")
top_decks_players = _top("players")
top_decks_clan_max = _top("clanMax")
top_decks_strength = _top("strength")


def top_decks_all_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_decks_all_criteria(season_stats(spark, tables_dir))


def leaderboard_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells_of(R.top_decks(season_stats(spark, tables_dir), "ratio"))


def export_stats_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored statistics as JSON lines to a new folder; returns (deck, json)."""
    path = new_table_path(spark, "stats-json")
    write_stats_json(season_stats(spark, tables_dir), path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.deck").alias("deck"),
                        F.col("value").alias("json"))


def publish_ranking(spark: SparkSession, stats: DataFrame, target: str,
                    criterion: str = "ratio", k: int = DEFAULT_K,
                    min_games: int = MIN_GAMES) -> DataFrame:
    """Rank ``stats`` and replace the leaderboard table at ``target``; returns its new content."""
    check_criterion(criterion)
    publish_leaderboard(R.top_decks(stats, criterion, k, min_games), target)
    return read_table(spark, target, CELL_SCHEMA)


def publish_season_leaderboard(spark: SparkSession, tables_dir: str, target: str,
                               criterion: str = "ratio", k: int = DEFAULT_K) -> DataFrame:
    """The ranking job over the stored season statistics."""
    check_criterion(criterion)
    return publish_ranking(spark, season_stats(spark, tables_dir), target, criterion, k)


def lines_to_leaderboard(spark: SparkSession, lines_path: str, target: str,
                         criterion: str = "ratio", k: int = DEFAULT_K, text: bool = False) -> DataFrame:
    """Raw lines to the published ranking in one job; returns the ranked rows.

    Cleaning writes the match table and the statistics are stored on the way.
    ``lines_path`` is the ingest table, or a text file or folder if ``text`` is true.
    """
    check_criterion(criterion)
    lines = scan_match_lines(spark, lines_path) if text else read_battle_lines(spark, lines_path)
    matches_path, _ = clean_lines_to_table(spark, lines, new_table_path(spark, "matches"), by_arrival=not text)
    stats = deck_stats_job(read_matches(spark, matches_path), new_table_path(spark, "deck-stats"))
    ranked = R.top_decks(stats, criterion, k)
    publish_leaderboard(ranked, target)
    return read_table(spark, target, CELL_SCHEMA).transform(ranking_from_cells)


def ranking_from_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ranked rows back from leaderboard cells, per board if ``by`` names its columns."""
    wide = cells.groupBy(*by, "row_key").pivot(
        "qualifier", ["id", "victories", "games", "players", "clanMax", "strength"]
    ).agg(F.first("value"))
    return wide.select(
        *by,
        F.col("row_key").cast("int").alias("rank"),
        F.col("id").alias("deck"),
        F.col("victories").cast("bigint").alias("victories"),
        F.col("games").cast("bigint").alias("games"),
        F.col("players").cast("bigint").alias("players"),
        F.col("clanMax").cast("bigint").alias("clan_max"),
        F.col("strength").cast("double").alias("strength"),
    )


def top_decks_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 per criterion within every week, month and all time, from the raw lines."""
    from deckstats.plans.statistics import deck_stats_by_period
    return R.top_decks_by_period(deck_stats_by_period(spark, tables_dir), CRITERIA)


def archive_top_decks_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = store_period_stats(S.deck_stats_by_period(archive_matches(spark, tables_dir)),
                               new_table_path(spark, "period-stats"))
    return R.top_decks_by_period(stats, CRITERIA)


def publish_period_board(spark: SparkSession, stats: DataFrame, target: str, criterion: str, granularity: str,
                         period: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Publish the top ``k`` of one week or month (by its first day) or of all time; returns that board."""
    check_criterion(criterion)
    if granularity not in S.GRANULARITIES:
        raise ValueError(f"unknown granularity: {granularity}")
    day = F.lit(period).cast("date")
    chosen = stats.where((F.col("granularity") == granularity) & F.col("period").eqNullSafe(day))
    board = spark.range(1).select(F.lit(criterion).alias("criterion"), F.lit(granularity).alias("granularity"), day.alias("period"))
    publish_boards(R.top_decks_by_period(chosen, (criterion,), k), board, target)
    cells = read_boards(spark, target).where(
        (F.col("criterion") == criterion) & (F.col("granularity") == granularity) & F.col("period").eqNullSafe(day))
    return ranking_from_cells(cells, BOARD)


def publish_period_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the new lines into the stored matches, then publish the top 100 of every criterion and period."""
    stats = store_period_stats(S.deck_stats_by_period(merge_lines_into_archive(spark, tables_dir)),
                               new_table_path(spark, "period-stats"))
    boards = stats.select("granularity", "period").distinct().withColumn("criterion", F.explode(F.array(*map(F.lit, CRITERIA))))
    target = new_table_path(spark, "period-boards")
    publish_boards(R.top_decks_by_period(stats, CRITERIA), boards, target)
    return ranking_from_cells(read_boards(spark, target), BOARD)


def lines_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lines_to_leaderboard`` over the ingest table, published to a fresh target."""
    return lines_to_leaderboard(spark, table(tables_dir, "battle_lines"),
                                new_table_path(spark, "leaderboard"))


# -- reference SQL (DuckDB, over the tables registered as views by name) -------------

# Sort key of each criterion, best first; ties always go to the greater deck string.
CRITERION_ORDER_SQL = {
    "ratio": "CAST(victories AS DOUBLE) / games DESC",
    "victories": "victories DESC",
    "games": "games DESC",
    "players": "players DESC",
    "clanMax": "clan_max DESC",
    "strength": "strength ASC",
}


def top_decks_sql(criterion: str, source: str = "season_deck_stats", k: int = DEFAULT_K) -> str:
    """Reference SQL of one stored-deck ranking."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {CRITERION_ORDER_SQL[criterion]}, deck DESC) AS INTEGER) AS rank,
       deck, victories, games, players, clan_max, strength
FROM {source} WHERE games >= {MIN_GAMES}
ORDER BY rank LIMIT {k}
"""


TOP_DECKS_RATIO_SQL = top_decks_sql("ratio")
TOP_DECKS_VICTORIES_SQL = top_decks_sql("victories")
TOP_DECKS_GAMES_SQL = top_decks_sql("games")
TOP_DECKS_PLAYERS_SQL = top_decks_sql("players")
TOP_DECKS_CLAN_MAX_SQL = top_decks_sql("clanMax")
TOP_DECKS_STRENGTH_SQL = top_decks_sql("strength")

TOP_DECKS_ALL_CRITERIA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS criterion, * FROM ({top_decks_sql(c)})" for c in CRITERIA)


def archive_top_decks_by_period_sql() -> str:
    from deckstats.plans.statistics import ARCHIVE_DECK_STATS_BY_PERIOD_SQL
    blocks = []
    for c in CRITERIA:
        blocks.append(f"""
SELECT * FROM (
  SELECT '{c}' AS criterion, granularity, period,
         CAST(row_number() OVER (PARTITION BY granularity, period
                                 ORDER BY {CRITERION_ORDER_SQL[c]}, deck DESC) AS INTEGER) AS rank,
         deck, victories, games, players, clan_max, strength
  FROM stats WHERE games >= {MIN_GAMES}) WHERE rank <= {DEFAULT_K}""")
    return f"WITH stats AS ({ARCHIVE_DECK_STATS_BY_PERIOD_SQL})" + "\nUNION ALL\n".join(blocks)


ARCHIVE_TOP_DECKS_BY_PERIOD_SQL = archive_top_decks_by_period_sql()


def _period_sql() -> str:
    from deckstats.plans.statistics import DECK_STATS_BY_PERIOD_SQL
    return DECK_STATS_BY_PERIOD_SQL


def top_decks_by_period_sql(stats_sql: str, criteria=CRITERIA) -> str:
    """Reference SQL: top K per criterion within every (granularity, period) of ``stats_sql``."""
    blocks = [f"""
SELECT * FROM (
  SELECT '{c}' AS criterion, granularity, period,
         CAST(row_number() OVER (PARTITION BY granularity, period
                                 ORDER BY {CRITERION_ORDER_SQL[c]}, deck DESC) AS INTEGER) AS rank,
         deck, victories, games, players, clan_max, strength
  FROM stats WHERE games >= {MIN_GAMES}) WHERE rank <= {DEFAULT_K}""" for c in criteria]
    return f"WITH stats AS ({stats_sql})" + "\nUNION ALL\n".join(blocks)


TOP_DECKS_BY_PERIOD_SQL = top_decks_by_period_sql(_period_sql())


def _lines_leaderboard_sql() -> str:
    from deckstats.plans.statistics import BATTLE_DECK_STATS_SQL
    return f"WITH battle_stats AS ({BATTLE_DECK_STATS_SQL})" + top_decks_sql("ratio", "battle_stats")


LINES_TO_LEADERBOARD_SQL = _lines_leaderboard_sql()
