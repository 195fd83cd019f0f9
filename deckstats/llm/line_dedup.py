"""Removal of lines that many documents share.

Every text is cut into lines, and a line is known by a hash of its key: the line
without white space at its ends, A-Z in lower case. The documents that hold a key
are counted, lines whose key is found in enough documents go from all of them, and
the others are put together again by their position.

A line on a third of all pages must not end up in one task. Keys that hold at least
one in ``SHARES`` of all lines, of which there are never more than ``SHARES``, are
therefore sent to every task; only the others are joined by their hash.

Odd rows: a null text is one empty line, which has no key to lose; repeated rows
count as one document and get equal results; rows that share a doc_id but not a
text count as different documents; an empty table gives an empty table. Very long
texts are read whole. Extra columns keep their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import WHITE_SPACE, read, row_key, stored, with_text

SHARES = 1000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() changes nothing but A-Z where every character is one byte
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


def _hash(key: Column) -> Column:
    """128 bits, so that no two of a large corpus's lines are taken for one."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(document, position, line, chars) for every line of ``docs`` (document, text)."""
    keys = F.transform(_lines(), lambda x: _line_key(x))
    lines = F.transform(keys, lambda k: F.struct(_hash(k).alias("line"), F.length(k).alias("chars")))
    return docs.select("document", F.posexplode(lines).alias("position", "x")).select("document", "position", "x.*")


def count_documents(lines: DataFrame) -> DataFrame:
    """Per line: its characters, the documents that hold it and how often it occurs in all."""
    return (lines.groupBy("line", "document").agg(F.first("chars").alias("chars"), F.count("*").alias("times"))
            .groupBy("line").agg(F.first("chars").alias("chars"), F.count("*").alias("documents"), F.sum("times").alias("times")))


def dropped_lines(lines: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """(document, dropped) for documents that lose lines; ``dropped`` says it for each of their lines in order."""
    counted = stored(count_documents(lines), "line-counts").withColumn(
        "dropped", (F.col("documents") >= min_docs) & (F.col("chars") >= min_chars))
    total = counted.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    common = F.col("times") * SHARES >= total
    here = lines.join(F.broadcast(counted.where(common).select("line", F.col("dropped").alias("common"))), "line", "left")
    elsewhere = here.where("common IS NULL").join(counted.where(~common & F.col("dropped")).select("line", "dropped"), "line", "left")
    marked = here.where("common IS NOT NULL").select("document", "position", F.col("common").alias("dropped")).union(
        elsewhere.select("document", "position", F.coalesce("dropped", F.lit(False))))
    return (marked.groupBy("document").agg(F.sort_array(F.collect_set(F.struct("position", "dropped"))).alias("x"), F.max("dropped").alias("any"))
            .where("any").select("document", F.col("x.dropped").alias("dropped")))


def split_and_drop(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``text`` (what is left of it), ``n_lines`` and ``n_dropped``."""
    rows = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("document"), "text")
    lines = stored(hashed_lines(rows), "lines")
    joined = rows.join(dropped_lines(lines, min_docs, min_chars), "document", "left")
    kept = F.filter(F.arrays_zip(_lines().alias("line"), F.col("dropped")), lambda x: ~x["dropped"])
    return joined.select(
        "doc",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept["line"], "\n")).alias("text"),
        F.size(_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("dropped", lambda x: x)), F.lit(0)).cast("long").alias("n_dropped"))


def without_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with the same columns and rows, their texts without the lines that many documents share."""
    return with_text(split_and_drop(docs, min_docs, min_chars), docs.columns, F.col("text"))


#: States what ``shared_lines`` returns, line by line.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM shared)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (key NOT IN (FROM shared)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to lines found in ten documents or more, and a digest of the text that is left."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return split_and_drop(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("kept_sha256"))
