"""Streaming cleaning: raw lines, as they arrive, into the match table and its statistics.

Lines are read as a file stream in arrival order. Each micro-batch:

1. validates its lines and adds its reject counts to the running counts;
2. drops lines whose players are already claimed on their date string by
   matches kept in earlier batches (a late line never displaces a kept match),
   then walks the rest greedily in (received_at, line_id) order, and appends
   the kept matches to the match table. The match table is partitioned by a
   bucket of the match day, so finding earlier claims reads only the buckets
   of the days this batch touches, not the whole history;
3. adds up what each player did with each deck in each week of the kept matches
   and writes these sums once. All-time and weekly statistics add up the sums of
   all batches, so a batch's work grows with the batch, not with what was seen;
4. a week is final once a match time 35 days past the week's end has been seen,
   and its statistics and ranking are written then. Matches for an already final
   week are marked as too late in the sums and count only toward all time.

Everything a batch writes lives under a folder named by its batch id (or, for
running totals, a version numbered by it) and is overwritten when the batch is
replayed after a stop, and every read looks only at earlier batches. A restart
therefore neither loses nor repeats a match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckstats.functions import dates as D
from deckstats.functions.scoring import DEFAULT_K, MIN_GAMES
from deckstats.operators.dedup import claimed_players, greedy_keep, number_matches
from deckstats.operators.matches import deck_participations, nest_matches
from deckstats.operators.ranking import top_decks_by_period
from deckstats.operators.stats import stats_of_player_uses
from deckstats.operators.validate import reject_counts, valid_only, validate_matches
from deckstats.schemas import LINE_SCHEMA, MATCH_TABLE_SCHEMA, STATS_COLUMNS
from deckstats.sources.store import _fs_path, path_exists

MICROS_PER_DAY = D.MICROS_PER_DAY

# Buckets of the match day that partition the stream's match table. A batch
# touches at most this many, so their numbers can be listed for pruning.
DAY_BUCKETS = 1024


# The stream's match table as stored: matches, their day bucket and batch.
STORED_MATCHES = T.StructType(MATCH_TABLE_SCHEMA.fields + [
    T.StructField("day_bucket", T.IntegerType()), T.StructField("batch", T.IntegerType())])


def day_bucket(date: Column) -> Column:
    """Bucket of a date string's day; equal date strings share a bucket."""
    return F.pmod(F.xxhash64(D.day_prefix(date)), F.lit(DAY_BUCKETS)).cast("int")


@dataclass(frozen=True)
class StreamTables:
    """Folders of one cleaning stream under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _batch_path(tables: StreamTables, name: str, batch_id: int) -> str:
    return f"{tables.path(name)}/batch={batch_id}"


def _earlier(spark: SparkSession, tables: StreamTables, name: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` under ``name``, or None."""
    if not path_exists(spark, tables.path(name)):
        return None
    reader = spark.read.schema(STORED_MATCHES) if name == "matches" else spark.read
    df = reader.parquet(tables.path(name))
    return df.filter(F.col("batch") < batch_id).drop("batch")


def _versions(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_path(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            done = f"{path}/{name}/_SUCCESS"
            if path_exists(spark, done):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The newest complete version of a running table (optionally older than ``below``)."""
    versions = [v for v in _versions(spark, path) if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/version={versions[-1]}")


def _write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


# -- the batch step -------------------------------------------------------------

def _add_counts(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    return old.unionByName(new).groupBy("reason").agg(F.sum("n").alias("n"))


def _watermark(spark: SparkSession, tables: StreamTables, batch_id: int) -> int | None:
    seen = _earlier(spark, tables, "progress", batch_id)
    if seen is None:
        return None
    return seen.agg(F.max("max_micros")).first()[0]


def _final_by(wm_micros: int | None, late_days: int) -> Column:
    """Predicate: a week (Monday ``period``) is final once ``wm`` is ``late_days`` past its end."""
    if wm_micros is None:
        return F.lit(False)
    return F.col("period") <= F.date_from_unix_date(F.lit(wm_micros // MICROS_PER_DAY - 7 - late_days))


def _player_uses(kept: DataFrame, too_late: Column) -> DataFrame:
    """What each player did with each deck per week; matches without a time have no ``period``.

    ``matches`` counts each match once, and ``max_micros`` is the latest match time.
    """
    ts, won = D.match_time(F.col("date")), F.col("won")
    uses = deck_participations(kept.withColumn("ts", ts), keep=("ts",))
    return (uses.withColumn("period", D.week_start(D.utc_day(F.col("ts"))))
            .groupBy("period", "deck", "player").agg(
                F.count(F.lit(1)).alias("games"), F.count_if(won).alias("victories"),
                F.max(F.when(won, F.col("clan"))).alias("win_clan"),
                F.sum(F.when(won, F.col("delta"))).alias("win_delta"),
                F.count_if(F.col("side") == 1).alias("matches"),
                F.max(F.unix_micros("ts")).alias("max_micros"))
            .withColumn("too_late", F.coalesce(too_late, F.lit(False))))


def add_up_uses(uses: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Statistics per deck, and per column of ``by``, from the player sums of any number of batches."""
    pairs = uses.groupBy(*by, "deck", "player").agg(
        F.sum("games").alias("games"), F.sum("victories").alias("victories"),
        F.max("win_clan").alias("win_clan"), F.sum("win_delta").alias("win_delta"))
    return stats_of_player_uses(pairs, by)


def _publish_weeks(spark: SparkSession, tables: StreamTables, uses: DataFrame, chosen: Column,
                   k: int, min_games: int) -> None:
    """Write the statistics and ranking of the chosen weeks, replacing earlier output."""
    weeks = uses.filter(~F.col("too_late") & F.col("period").isNotNull() & chosen)
    if weeks.isEmpty():
        return

    def write(rows: DataFrame, name: str) -> None:
        (rows.hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(tables.path(name)))

    write(add_up_uses(weeks, ("period",)), "weekly_stats")
    stats = spark.read.parquet(tables.path("weekly_stats")).filter(chosen)
    write(top_decks_by_period(stats, ("ratio",), k, min_games, by=("period",)).drop("criterion"), "weekly_top")


def process_batch(spark: SparkSession, tables: StreamTables, batch: DataFrame, batch_id: int,
                  late_days: int = 35, k: int = DEFAULT_K, min_games: int = MIN_GAMES) -> None:
    checked = number_matches(nest_matches(validate_matches(batch, stored=True)))

    counts = _add_counts(read_latest(spark, tables.path("reject_counts"), below=batch_id),
                         reject_counts(checked))
    _write_version(counts, tables.path("reject_counts"), batch_id)

    valid = valid_only(checked)
    earlier = _earlier(spark, tables, "matches", batch_id)
    claimed = None
    if earlier is not None:
        # At most DAY_BUCKETS numbers: the partitions of earlier matches that can clash.
        touched = [r[0] for r in valid.select(day_bucket(F.col("date"))).distinct().collect()]
        claimed = claimed_players(earlier.filter(F.col("day_bucket").isin(touched)))
    kept = greedy_keep(valid, [F.col("received_at"), F.col("line_id")], claimed=claimed)
    # Each day goes to few tasks, so that a batch leaves few files.
    (kept.select(*MATCH_TABLE_SCHEMA.fieldNames(), day_bucket(F.col("date")).alias("day_bucket"))
     .hint("rebalance", "day_bucket").write.mode("overwrite").partitionBy("day_bucket")
     .parquet(_batch_path(tables, "matches", batch_id)))
    kept = spark.read.schema(STORED_MATCHES).parquet(_batch_path(tables, "matches", batch_id))

    wm_before = _watermark(spark, tables, batch_id)
    uses_path = _batch_path(tables, "player_uses", batch_id)
    _player_uses(kept, _final_by(wm_before, late_days)).write.mode("overwrite").parquet(uses_path)
    (spark.read.parquet(uses_path).agg(F.max("max_micros").alias("max_micros"))
     .write.mode("overwrite").parquet(_batch_path(tables, "progress", batch_id)))

    wm_after = _watermark(spark, tables, batch_id + 1)
    newly = _final_by(wm_after, late_days) & ~_final_by(wm_before, late_days)
    _publish_weeks(spark, tables, _earlier(spark, tables, "player_uses", batch_id + 1), newly, k, min_games)


def close_open_weeks(spark: SparkSession, tables: StreamTables, late_days: int = 35,
                     k: int = DEFAULT_K, min_games: int = MIN_GAMES) -> None:
    """At the end of the input, finalise every week that is still open."""
    uses = read_stream_table(spark, tables, "player_uses")
    if uses is None:
        return
    wm = spark.read.parquet(tables.path("progress")).agg(F.max("max_micros")).first()[0]
    _publish_weeks(spark, tables, uses, ~_final_by(wm, late_days), k, min_games)


STATS_DDL = "deck string, victories bigint, games bigint, players bigint, clan_max bigint, strength double"


# -- running the stream -----------------------------------------------------------

def read_lines_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw lines landing as Parquet files, taken oldest file first.

    One task reads a file of one row group, so the lines are dealt over all cores before they are parsed.
    """
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir)
            .repartition(spark.sparkContext.defaultParallelism))


def run_cleaning_stream(spark: SparkSession, source_dir: str, root: str,
                        files_per_batch: int = 1, late_days: int = 35) -> StreamTables:
    """Process every line that has landed so far, then stop; rerun to resume."""
    tables = StreamTables(root)
    query = (read_lines_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, tables, df, bid, late_days))
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return tables


def read_stream_table(spark: SparkSession, tables: StreamTables, name: str) -> DataFrame | None:
    if not path_exists(spark, tables.path(name)):
        return None
    reader = spark.read.schema(STORED_MATCHES) if name == "matches" else spark.read
    return reader.parquet(tables.path(name)).drop("batch")


def stream_matches(spark: SparkSession, tables: StreamTables) -> DataFrame:
    df = read_stream_table(spark, tables, "matches")
    if df is None:
        return spark.createDataFrame([], MATCH_TABLE_SCHEMA)
    return df.select(*MATCH_TABLE_SCHEMA.fieldNames())


def stream_deck_stats(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """All-time statistics: the player sums of every batch so far, added up per deck."""
    uses = read_stream_table(spark, tables, "player_uses")
    return spark.createDataFrame([], STATS_DDL) if uses is None else add_up_uses(uses)


def stream_weekly_stats(spark: SparkSession, tables: StreamTables) -> DataFrame:
    df = read_stream_table(spark, tables, "weekly_stats")
    if df is None:
        return spark.createDataFrame([], f"period date, {STATS_DDL}")
    return df.select("period", *STATS_COLUMNS)


def stream_weekly_top(spark: SparkSession, tables: StreamTables) -> DataFrame:
    df = read_stream_table(spark, tables, "weekly_top")
    if df is None:
        return spark.createDataFrame([], f"period date, rank int, {STATS_DDL}")
    return df.select("period", "rank", *STATS_COLUMNS)


def stream_late_week_drops(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Per week, the matches left out of its statistics for arriving after it was final."""
    uses = read_stream_table(spark, tables, "player_uses")
    if uses is None:
        return spark.createDataFrame([], "period date, dropped_matches bigint")
    # A match counts with its first side, which may stand in another row than its second.
    late = uses.filter(F.col("too_late") & (F.col("matches") > 0))
    return late.groupBy("period").agg(F.sum("matches").alias("dropped_matches"))
