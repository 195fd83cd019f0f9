"""Reading the corpus tables and naming what the operators share."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.sources.workspace import new_table_path, shuffle_files_released

#: A word is a longest run of characters other than these.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Keys that hold at least one in this many rows are dealt over several tasks; there are never more such keys.
SHARES, SEATS = 1000, 64
#: Where ``stored`` has put the tables that are still in use.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE[1:]:  # a split at one plain character needs no regular expression
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def row_key(*columns: str) -> Column:
    """One number for a row's identity; equal rows share it, null columns are allowed."""
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in columns))


def with_key(docs: DataFrame) -> DataFrame:
    """(doc, key): each row of ``docs`` whole, so that its columns clash with none that are added, and its ``row_key``."""
    return docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("key"))


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The ``columns`` of the documents in ``doc``, with another ``text``."""
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again: computed once, and safe when executors are lost."""
    path = new_table_path(df.sparkSession, name)
    with shuffle_files_released(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a large table that ``stored`` has written in this run and that nothing reads any more."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_counted(rows: DataFrame, counted: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with the stored table ``counted``: a row per key ``on``, with ``times``, how often ``rows`` has it.

    The rows of a key that very many rows have are dealt over several tasks.
    """
    total = counted.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    common = F.col("times") * SHARES >= total
    marked = rows.join(F.broadcast(counted.where(common).select(*on, F.lit(True).alias("common"))), on, "left")
    seat = F.when(F.col("common"), F.pmod(F.xxhash64(*rows.columns), F.lit(SEATS)).cast("int")).otherwise(0)
    seats = F.explode(F.when(common, F.sequence(F.lit(0), F.lit(SEATS - 1))).otherwise(F.array(F.lit(0))))
    return marked.withColumn("seat", seat).join(counted.select("*", seats.alias("seat")), [*on, "seat"]).drop("seat", "common")


def portions(batch: pd.DataFrame, characters: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The rows of ``batch`` in order, in portions of about so many characters of ``text``."""
    if len(batch):
        part = batch["text"].str.len().fillna(0).cumsum() // characters
        for _, rows in batch.groupby(part.to_numpy()):
            yield rows
