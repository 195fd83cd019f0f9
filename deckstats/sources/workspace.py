"""Where jobs put the tables they write and the lineage cuts they take.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it back after a loss. Only a
local session (tests, a laptop) without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="deckstats-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Queries run in this block delete their shuffle files when they end, not only when Spark's driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
