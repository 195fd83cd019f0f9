"""Published rankings of many boards in one store: one board per criterion, granularity and period.

Cells are appended under a new version, and only then is the version listed as
published, so readers see a board's old ranking until the new one is complete.
Nothing is overwritten; a board shows the cells of its latest version alone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.sources.exports import leaderboard_cells

BOARD = ("criterion", "granularity", "period")


def publish_boards(ranked: DataFrame, boards: DataFrame, target: str) -> None:
    """Publish the rows of ``ranked`` as the whole content of ``boards``; a board without rows becomes empty."""
    version = F.lit(time.time_ns()).alias("version")
    leaderboard_cells(ranked, BOARD).select("*", version).write.mode("append").parquet(f"{target}/cells")
    boards.select(*BOARD, version).write.mode("append").parquet(f"{target}/published")


def read_boards(spark: SparkSession, target: str) -> DataFrame:
    """The current cells of every board."""
    latest = spark.read.parquet(f"{target}/published").groupBy(*BOARD).agg(F.max("version").alias("version"))
    same = F.expr("c.version = p.version AND c.criterion = p.criterion AND c.granularity = p.granularity AND c.period <=> p.period")
    return spark.read.parquet(f"{target}/cells").alias("c").join(latest.alias("p"), same, "left_semi").drop("version")
