"""Raw match lines and stored tables as DataFrames.

Raw lines are read with a fixed schema and nothing is dropped at read time, so
bad lines can still be counted and set aside. Two layouts are supported: the
ingest table (Parquet, one row per received line with its origin) and plain
JSON-lines text files as the collectors write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.schemas import ARCHIVE_SCHEMA, LINE_SCHEMA, STATS_WITH_PLAYERS_SCHEMA


def read_battle_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ingest table of raw lines: line_id, source_file, line_no, received_at, value."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def scan_match_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines text files as raw lines; ``source_file`` is the file each line came from.

    Text files carry no ingest id or arrival time, so ``line_id`` and
    ``received_at`` are NULL and ``line_no`` is NULL as well (a split file has no
    cheap global line number).
    """
    text = spark.read.text(path)
    return text.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.input_file_name().alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Clean matches stored by an earlier cleaning run, in their flat layout."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_season_stats(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-deck statistics with their sorted player sets."""
    return spark.read.schema(STATS_WITH_PLAYERS_SCHEMA).parquet(path)
