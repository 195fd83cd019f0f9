"""Readable exports and the key/value leaderboard.

* match lines:  ``date: <d>, player: <id>, deck: { cards: <c>, strength: <s> },
  clanTr: <n>, player: <id>, deck: { cards: <c>, strength: <s> }, clanTr: <n>,
  crown: <n>, crown2: <n>``
* statistics as JSON: ``{"deck":..,"victories":..,"games":..,"players":..,
  "clanMax":..,"strength":..}``, players given as a count
* leaderboard cells: six text cells per rank, family ``deck``, under a row key
  of at least three digits (``001``), so keys sort in rank order

Doubles are written as Spark writes them (``12.0``, ``1.0E-4``): text that
parses back to the same double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstats.schemas import CELL_SCHEMA
from deckstats.sources.store import path_exists, replace_table

# The six leaderboard qualifiers and the statistic each one holds.
CELL_QUALIFIERS = (
    ("id", "deck"),
    ("victories", "victories"),
    ("games", "games"),
    ("players", "players"),
    ("clanMax", "clan_max"),
    ("strength", "strength"),
)


def _text(c: Column) -> Column:
    return c.cast("string")


def _side_text(side: str) -> Column:
    p = F.col(side)
    return F.concat(
        F.lit("player: "), p["id"],
        F.lit(", deck: { cards: "), p["deck"]["cards"],
        F.lit(", strength: "), _text(p["deck"]["strength"]),
        F.lit(" }, clanTr: "), _text(p["clan_trophies"]),
    )


def match_line(matches: DataFrame) -> Column:
    return F.concat(
        F.lit("date: "), F.col("date"), F.lit(", "),
        _side_text("player1"), F.lit(", "), _side_text("player2"),
        F.lit(", crown: "), _text(F.col("crown1")),
        F.lit(", crown2: "), _text(F.col("crown2")),
    )


def match_lines(matches: DataFrame) -> DataFrame:
    """``line_id`` and the readable text line of every match."""
    return matches.select("line_id", match_line(matches).alias("line"))


def _write_text_folder(lines: DataFrame, column: str, path: str) -> None:
    if path_exists(lines.sparkSession, path):
        raise FileExistsError(f"export target already exists: {path}")
    lines.select(column).write.mode("errorifexists").text(path)


def export_matches_text(matches: DataFrame, path: str) -> DataFrame:
    """Write one text line per match to a new folder; returns (line_id, line)."""
    out = match_lines(matches)
    _write_text_folder(out, "line", path)
    return out


def stats_json(stats: DataFrame) -> DataFrame:
    """``deck`` and one JSON object per deck; keys in a fixed order, strings escaped."""
    obj = F.to_json(F.struct(
        F.col("deck").alias("deck"),
        F.col("victories").alias("victories"),
        F.col("games").alias("games"),
        F.col("players").alias("players"),
        F.col("clan_max").alias("clanMax"),
        F.col("strength").alias("strength"),
    ))
    return stats.select("deck", obj.alias("json"))


def export_stats_json(stats: DataFrame, path: str) -> DataFrame:
    out = stats_json(stats)
    _write_text_folder(out, "json", path)
    return out


def row_key(rank: Column) -> Column:
    """Rank as at least three digits (``001``, ``100``, ``1000``)."""
    return F.format_string("%03d", rank)


def leaderboard_cells(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Six ``(row_key, family, qualifier, value)`` cells per rank, after the columns ``by``."""
    cells = F.array(*[
        F.struct(F.lit(q).alias("qualifier"), _text(F.col(c)).alias("value"))
        for q, c in CELL_QUALIFIERS
    ])
    return ranked.select(
        *by,
        row_key(F.col("rank")).alias("row_key"),
        F.lit("deck").alias("family"),
        F.inline(cells),
    ).select(*by, *CELL_SCHEMA.fieldNames())


def publish_leaderboard(ranked: DataFrame, target: str) -> str:
    """Replace the leaderboard table at ``target`` with the cells of ``ranked``.

    The ranking is computed completely (into the staging folder) before the old
    table is touched, and no old cell survives.
    """
    return replace_table(leaderboard_cells(ranked), target)
