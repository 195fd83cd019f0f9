"""Streaming jobs over raw lines landing as files, in arrival order.

Each job processes every file that has landed (oldest first, a few files per
micro-batch) and stops; running it again with the same ``root`` resumes from
its checkpoint. Weeks are published once they are final. Pass ``input_complete``
only when the landing folder holds the whole input: it publishes the open weeks too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.operators.validate import validate_matches
from deckstats.streaming.cleaner import (StreamTables, close_open_weeks, read_latest,
                                         read_lines_stream, run_cleaning_stream, stream_deck_stats,
                                         stream_late_week_drops as late_drops,
                                         stream_matches, stream_weekly_stats, stream_weekly_top)


def stream_clean_battle_lines(spark: SparkSession, source_dir: str, root: str,
                              files_per_batch: int = 1) -> DataFrame:
    """The match table kept by the streaming cleaner."""
    return stream_matches(spark, run_cleaning_stream(spark, source_dir, root, files_per_batch))


def stream_all_time_deck_stats(spark: SparkSession, source_dir: str, root: str,
                               files_per_batch: int = 1) -> DataFrame:
    """All-time per-deck statistics, updated after every batch."""
    return stream_deck_stats(spark, run_cleaning_stream(spark, source_dir, root, files_per_batch))


def _weekly_tables(spark: SparkSession, source_dir: str, root: str, files_per_batch: int,
                   input_complete: bool, late_days: int) -> StreamTables:
    tables = run_cleaning_stream(spark, source_dir, root, files_per_batch, late_days)
    if input_complete:
        close_open_weeks(spark, tables, late_days)
    return tables


def stream_weekly_deck_stats(spark: SparkSession, source_dir: str, root: str,
                             files_per_batch: int = 1, input_complete: bool = False,
                             late_days: int = 35) -> DataFrame:
    """Weekly statistics of final weeks; matches up to ``late_days`` late still count."""
    tables = _weekly_tables(spark, source_dir, root, files_per_batch, input_complete, late_days)
    return stream_weekly_stats(spark, tables)


def stream_top_decks_weekly(spark: SparkSession, source_dir: str, root: str,
                            files_per_batch: int = 1, input_complete: bool = False,
                            late_days: int = 35) -> DataFrame:
    """Weekly top 100 by win ratio, written when each week becomes final."""
    tables = _weekly_tables(spark, source_dir, root, files_per_batch, input_complete, late_days)
    return stream_weekly_top(spark, tables)


def stream_late_week_drops(spark: SparkSession, source_dir: str, root: str,
                           files_per_batch: int = 1, input_complete: bool = False,
                           late_days: int = 35) -> DataFrame:
    """Per week, matches kept by the cleaner but too late for the week's final statistics."""
    tables = _weekly_tables(spark, source_dir, root, files_per_batch, input_complete, late_days)
    return late_drops(spark, tables)


def stream_reject_counts(spark: SparkSession, source_dir: str, root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Running reject counts per reason, kept by a stateful streaming aggregation.

    The counts live in the stream's state store; after each batch the complete
    counts are written as a new version, so a replayed batch rewrites its own
    version and no line is counted twice.
    """
    tables = StreamTables(root)
    target = tables.path("running_reject_counts")
    counts = (validate_matches(read_lines_stream(spark, source_dir, files_per_batch))
              .filter(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{target}/version={bid}"))
             .option("checkpointLocation", tables.path("_checkpoint_rejects"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    latest = read_latest(spark, target)
    if latest is None:
        return spark.createDataFrame([], "reason string, n bigint")
    return latest.select("reason", "n")


# -- reference SQL (DuckDB): once the whole input has streamed through, each table
# equals its batch counterpart over the same lines ------------------------------------

def _batch_sql():
    from deckstats.plans.cleaning import CLEAN_BATTLE_LINES_SQL, REJECT_COUNTS_SQL
    from deckstats.plans.rankings import TOP_DECKS_BY_PERIOD_SQL
    from deckstats.plans.statistics import BATTLE_DECK_STATS_SQL, DECK_STATS_BY_PERIOD_SQL
    return (CLEAN_BATTLE_LINES_SQL, REJECT_COUNTS_SQL, TOP_DECKS_BY_PERIOD_SQL,
            BATTLE_DECK_STATS_SQL, DECK_STATS_BY_PERIOD_SQL)


(STREAM_CLEAN_BATTLE_LINES_SQL, STREAM_REJECT_COUNTS_SQL, _TOP_BY_PERIOD_SQL,
 STREAM_DECK_STATS_SQL, _BY_PERIOD_SQL) = _batch_sql()

STREAM_WEEKLY_DECK_STATS_SQL = f"""
SELECT period, deck, victories, games, players, clan_max, strength
FROM ({_BY_PERIOD_SQL}) WHERE granularity = 'week'
"""

STREAM_TOP_DECKS_WEEKLY_SQL = f"""
SELECT period, rank, deck, victories, games, players, clan_max, strength
FROM ({_TOP_BY_PERIOD_SQL}) WHERE criterion = 'ratio' AND granularity = 'week'
"""
