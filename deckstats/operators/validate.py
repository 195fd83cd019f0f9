"""Parsing and validation of raw match lines.

Every line gets a ``reason``: the first check it fails, or NULL when it is a
valid match. The checks, in order:

1. ``not-an-object``  valid JSON that is neither an object nor null
2. ``date-error``     not valid JSON (blank, BOM-prefixed, truncated), JSON
                      null, or one of the five string keys holds a non-null
                      non-string
3. ``double-error``   a strength (``deck``/``deck2``) missing, null or not a number
4. ``Player-error``   clan trophies (``clanTr``/``clanTr2``) missing, null or
                      not an integer literal
5. ``crown-error``    a crown count missing, null or not an integer literal
6. ``missing-field``  one of the five string keys missing or null

Content is never checked: empty strings, odd dates and huge trophies are valid.
The reason names keep the spelling of the counters they replace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstats.functions import json_fields as J

REASONS = ("not-an-object", "date-error", "double-error", "Player-error", "crown-error", "missing-field")

_INTERNAL = ("_valid_json", "_json_null", "_bad_string")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _parse(lines: DataFrame, stored: bool = False) -> DataFrame:
    """All input columns but ``value``, the eleven typed fields and three internal flags.

    The typed fields come out of a one-row generator over the parsed document.
    Filters on them (valid or rejected lines) therefore stay above it and
    cannot be rewritten into repeated parses of the raw text: every line is
    parsed exactly once. A result that is ``stored`` before anything filters it
    does without the generator, which takes a quarter of the time.
    """
    keep = [c for c in lines.columns if c != "value"]
    read = lines.select(*keep, F.col("value").alias("_line"), J.read_objects(F.col("value")).alias("_objects"))
    found, one = F.get("_objects", F.lit(0)), J.is_one_object(F.col("_objects"))
    doc = [F.when(one, found).alias("_doc"),
           F.when(one, F.lit("OBJECT")).otherwise(J.other_type(F.col("_line"))).alias("_type")]
    types = lambda of: [F.schema_of_variant(of[k]).alias(f"_t_{k}") for k in J.MATCH_KEYS]
    if stored:
        typed = read.select(*keep, *doc).select("*", *types(F.col("_doc")))
    else:
        typed = read.select(*keep, F.inline(F.array(F.struct(*doc, *types(F.when(one, found))))))
    t = {k: F.col(f"_t_{k}") for k in J.MATCH_KEYS}
    bad_string = _any([t[k].isNotNull() & ~t[k].isin("STRING", "VOID") for k in J.STRING_KEYS])
    return typed.select(
        *keep,
        F.col("_doc").isNotNull().alias("is_object"),
        *[J.typed_field(F.col("_doc")[k], k, t[k]).alias(k) for k in J.MATCH_KEYS],
        F.col("_type").isNotNull().alias("_valid_json"),
        F.coalesce(F.col("_type") == "VOID", F.lit(False)).alias("_json_null"),
        F.coalesce(bad_string, F.lit(False)).alias("_bad_string"),
    )


def parse_matches(lines: DataFrame) -> DataFrame:
    """The eleven match fields with strict types; other columns but ``value`` pass through."""
    return _parse(lines).drop(*_INTERNAL)


def _reason() -> Column:
    c = F.col
    strings_missing = _any([c(k).isNull() for k in J.STRING_KEYS])
    return (
        F.when(c("_valid_json") & ~c("is_object") & ~c("_json_null"), F.lit("not-an-object"))
        .when(~c("_valid_json") | c("_json_null") | c("_bad_string"), F.lit("date-error"))
        .when(c("deck").isNull() | c("deck2").isNull(), F.lit("double-error"))
        .when(c("clanTr").isNull() | c("clanTr2").isNull(), F.lit("Player-error"))
        .when(c("crown").isNull() | c("crown2").isNull(), F.lit("crown-error"))
        .when(strings_missing, F.lit("missing-field"))
    )


def validate_matches(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Parsed lines plus ``reason``, NULL for valid matches. Nothing is dropped.

    Say ``stored`` if the result is written or checkpointed before it is filtered: that is faster.
    """
    return _parse(lines, stored).withColumn("reason", _reason()).drop(*_INTERNAL)


def line_reasons(lines: DataFrame) -> DataFrame:
    """The input columns (``value`` included) plus ``reason``; for quarantine and audits."""
    parsed = _parse(lines.withColumn("_value", F.col("value")))
    return parsed.select(
        *[c for c in lines.columns if c != "value"],
        F.col("_value").alias("value"),
        _reason().alias("reason"),
    )


def valid_only(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).drop("reason")


def rejected_only(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())


def reject_counts(checked: DataFrame) -> DataFrame:
    """``(reason, n)`` for every reason that occurs; valid lines are not listed."""
    return (
        rejected_only(checked)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reject_counts_by_file(checked: DataFrame) -> DataFrame:
    """``(source_file, reason, n)`` with ``valid`` standing for the file's valid lines."""
    return (
        checked.select("source_file", F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
