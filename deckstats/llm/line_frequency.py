"""Quality rules with cross-document line frequency, in DataFrame functions only.

Lines that many different documents of one host carry (menus, licence lines,
notices) are boilerplate. Each document's normalised lines are hashed, the
different documents per host and line are counted, lines above the limit are
removed, and a document that loses most of its characters that way is rejected.
The limit is a share of the host's different texts, so a host's size does not
change what counts as boilerplate; on small hosts a fixed count is the least.

Copies of one text must not turn the text itself into boilerplate. Equal texts
count once. Near copies are told from pages of one template by what is left of
them without their frequent lines: each document has a fingerprint, the smallest
hash of the 3-word windows of its other lines, which near copies mostly share and
different pages do not. A line counts as often as it has different fingerprints,
less an allowance for near copies whose one change hit the smallest window.

Odd rows: a null text counts as empty and fails the base rules; null doc_ids and
hosts are ordinary values; repeated rows each get the same verdict and count as
one document; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import read, row_key, stored, with_key, with_text, words

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
#: Frequent lines are dealt over this many parts of their key, so one line on a third of all pages is no single task.
SALTS = 16
#: Up to this many frequent lines are sent to all executors; beyond, both sides of the join are shuffled.
BROADCAST_ROWS = 20_000
#: Fingerprints that near copies may add of themselves, per text that shares the fingerprint of another.
STRAY = 0.5

#: The smallest hash of three words in a row, for each line of an array of lines.
LINE_PRINTS = """
    transform(transform(split(lower(text), '\n'), x -> split(trim(x), ' ')),
              w -> array_min(transform(sequence(1, greatest(size(w) - 2, 1)), i -> xxhash64(slice(w, i, 3)))))"""

#: Words that lie in windows found at least twice. Sorting by hash brings equal windows together; the positions
#: found that way, sorted again, are added up without counting a word twice.
REPEAT_WORDS = f"""
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
      aggregate(
        sort_array(flatten(transform(
          array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))),
          s -> transform(
            filter(sequence(0, size(s) - 1),
                   k -> (k > 0 AND s[k].h = s[greatest(k - 1, 0)].h)
                        OR (k < size(s) - 1 AND s[k].h = s[least(k + 1, size(s) - 1)].h)),
            k -> s[k].i)))),
        struct(0L AS n, -{WINDOW} AS last),
        (a, i) -> struct(a.n + least({WINDOW}, i - a.last) AS n, i AS last),
        a -> a.n) END"""


def _with_windows(docs: DataFrame) -> DataFrame:
    """Adds ``windows``, a hash per window of 8 words, by doubling: words, pairs, fours, eights."""
    docs = docs.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):
        docs = docs.withColumn("windows", F.expr(
            f"CASE WHEN size(windows) <= {width} THEN cast(array() AS array<bigint>) ELSE "
            f"zip_with(slice(windows, 1, size(windows) - {width}), slice(windows, {width + 1}, size(windows)), "
            "(a, b) -> xxhash64(a, b)) END"))
    return docs


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(F.lower(text), "\n"), lambda x: F.xxhash64(F.trim(x)))


def base_rules(docs: DataFrame) -> DataFrame:
    """Adds the per-document measures to ``docs``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        _with_windows(docs.withColumn("words", words(F.col("text"))))
        .withColumn("lines", lines)
        .select(
            *docs.columns,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(REPEAT_WORDS).alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )


def measure(docs: DataFrame, host: str) -> DataFrame:
    """One pass over the texts: measures, and each distinct line as a hash with its characters. No text is kept."""
    lengths = F.transform(F.split("text", "\n"), lambda x: F.length(F.trim(x)))
    lines = F.arrays_zip(_line_hashes(F.col("text")).alias("line"), lengths.alias("chars"), F.expr(LINE_PRINTS).alias("print"))
    lines = F.array_distinct(F.filter(lines, lambda x: x["chars"] > 0))
    measured = base_rules(docs.select("doc_id", "text", F.col(host).alias("host"), row_key("doc_id", "text").alias("key")))
    return measured.withColumns({"lines": lines, "chars": F.length("text"), "content": F.xxhash64("text")}).drop("text")


def _join_lines(lines: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``lines`` (alias l) joined with the host and line of the stored table ``found`` (alias f)."""
    salted = found.select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    if found.count() <= BROADCAST_ROWS:
        salted = F.broadcast(salted)
    return (lines.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).alias("l")
            .join(salted.alias("f"), F.expr("l.host <=> f.host AND l.line = f.line AND l.salt = f.salt"), how))


def with_frequent_lines(measured: DataFrame, max_docs: int) -> DataFrame:
    """Per document that holds lines of more than ``max_docs`` documents: those lines, and a fingerprint of the others."""
    lines = measured.select("key", "host", "content", F.inline("lines"))
    frequent = stored(lines.groupBy("host", "line").count().where(F.col("count") > max_docs).select("host", "line"), "frequent-lines")
    is_frequent = F.col("f.line").isNotNull()
    return (
        _join_lines(lines, frequent, "left").groupBy("l.key", "l.host", "l.content")
        .agg(F.min(F.when(~is_frequent, F.col("l.print"))).alias("fingerprint"),
             F.collect_set(F.when(is_frequent, F.struct("l.line", "l.chars"))).alias("frequent"))
        .where(F.size("frequent") > 0)
        .withColumn("fingerprint", F.coalesce("fingerprint", "content"))
    )


def boilerplate_lines(lines: DataFrame, measured: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """(host, line) found on more different documents than the host's limit."""
    hosts = measured.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("host_texts"))
    by_line = (
        lines.select("host", "line", "fingerprint", "content").distinct()
        .groupBy("host", "line", "fingerprint").agg(F.count("*").alias("texts"))
        .groupBy("host", "line").agg(F.sum("texts").alias("texts"), F.count("*").alias("different"))
    )
    limit = F.greatest(F.lit(max_docs), max_share * F.col("host_texts"))
    return (
        by_line.alias("l").join(hosts.alias("h"), F.expr("l.host <=> h.host"))
        .where(F.col("different") - STRAY * (F.col("texts") - F.col("different")) > limit)
        .select("l.host", "line")
    )


def removed_lines(measured: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """Per document key that loses lines: the hashes of those lines and the characters they held."""
    marked = stored(with_frequent_lines(measured, max_docs), "documents-with-frequent-lines")
    lines = marked.select("key", "host", "content", "fingerprint", F.inline("frequent"))
    boilerplate = stored(boilerplate_lines(lines, measured, max_docs, max_share), "boilerplate-lines")
    return (_join_lines(lines, boilerplate, "left_semi")
            .groupBy("key").agg(F.collect_set("line").alias("removed"), F.sum("chars").alias("chars_removed")))


def judge(docs: DataFrame, host: str = "source", max_docs: int = 20, max_share: float = 0.04,
          min_left: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: doc_id, key, the measures, ``removed`` line hashes and ``kept``.

    A line is boilerplate on more than ``max_share`` of its host's different texts,
    and on more than ``max_docs``. ``kept`` is false where the base rules fail or
    where less than ``min_left`` of the characters are left once boilerplate is gone.
    """
    measured = stored(measure(docs, host), "document-measures")
    lost = removed_lines(measured, max_docs, max_share)
    left = F.col("chars") - F.coalesce("chars_removed", F.lit(0))
    return (
        measured.drop("lines", "content").join(lost, "key", "left")
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("chars")))
    )


def clean(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents without their boilerplate lines, with all columns of ``docs``."""
    verdicts = judge(docs, **limits).where("kept").select("key", "removed").dropDuplicates(["key"])
    lines = F.arrays_zip(F.split("doc.text", "\n").alias("line"), _line_hashes(F.col("doc.text")).alias("hash"))
    kept = F.filter(lines, lambda x: ~F.array_contains("removed", x["hash"]))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    return with_text(with_key(docs).join(verdicts, "key"), docs.columns, text)


def line_frequency_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document: the measures, whether the base rules fail, and whether it is kept."""
    return judge(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("chars_removed", F.lit(0)).alias("chars_removed"))
