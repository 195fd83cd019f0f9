"""Typed stores between the stages: match table, statistics, exports.

Tables are Parquet, written once and read back with the schema they were
written with. A new table is first written to a staging folder beside its
target and then renamed into place, so a job stopped half-way leaves nothing
under the target and can simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deckstats.schemas import MATCH_TABLE_SCHEMA


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_new_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    fmt: str = "parquet") -> str:
    """Write ``df`` as a table that must not exist yet; it appears whole or not at all."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {path}")
    return path


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the whole content of a table with ``df``; no old row is left in it.

    ``df`` is written to a staging folder first, so the old table stays
    readable until the new one is complete. The old folder is then moved to
    ``<path>._previous-<id>`` and left there for its owner to delete.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    fs, dst = _fs_path(spark, path)
    _, src = _fs_path(spark, staging)
    if fs.exists(dst):
        previous = f"{path.rstrip('/')}._previous-{uuid.uuid4().hex[:12]}"
        _, old = _fs_path(spark, previous)
        if not fs.rename(dst, old):
            raise OSError(f"could not move {path} aside")
        if not fs.rename(src, dst):
            fs.rename(old, dst)
            raise OSError(f"could not move {staging} to {path}")
    elif not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {path}")
    return path


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_matches(matches: DataFrame, path: str) -> str:
    """Store clean matches as the match table (line_id, date, player1, player2, crowns)."""
    return write_new_table(matches.select(*MATCH_TABLE_SCHEMA.fieldNames()), path)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MATCH_TABLE_SCHEMA)
