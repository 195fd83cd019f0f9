"""Fixed schemas of every dataset the jobs read or write.

Nothing is inferred: raw lines are read with ``LINE_SCHEMA`` and every stored
table is read back with the schema it was written with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One raw match report as the collectors deliver it.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

DECK = T.StructType(
    [
        T.StructField("cards", T.StringType()),
        T.StructField("strength", T.DoubleType()),
    ]
)

PLAYER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deck", DECK),
        T.StructField("clan_trophies", T.LongType()),
    ]
)

# A clean match: two sides, each a player with a deck, plus the score.
MATCH_FIELDS = [
    T.StructField("date", T.StringType()),
    T.StructField("player1", PLAYER),
    T.StructField("player2", PLAYER),
    T.StructField("crown1", T.LongType()),
    T.StructField("crown2", T.LongType()),
]
MATCH_SCHEMA = T.StructType(MATCH_FIELDS)

# The stored match table: a clean match plus the raw line it came from
# (NULL for matches that were stored before raw lines were kept).
MATCH_TABLE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType())] + MATCH_FIELDS)

# The flat match layout of the archive of earlier cleaning runs.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("player1_id", T.StringType()),
        T.StructField("player1_cards", T.StringType()),
        T.StructField("player1_strength", T.DoubleType()),
        T.StructField("player1_clan_trophies", T.LongType()),
        T.StructField("player2_id", T.StringType()),
        T.StructField("player2_cards", T.StringType()),
        T.StructField("player2_strength", T.DoubleType()),
        T.StructField("player2_clan_trophies", T.LongType()),
        T.StructField("crown1", T.LongType()),
        T.StructField("crown2", T.LongType()),
    ]
)

STATS_COLUMNS = ["deck", "victories", "games", "players", "clan_max", "strength"]

STATS_SCHEMA = T.StructType(
    [
        T.StructField("deck", T.StringType()),
        T.StructField("victories", T.LongType()),
        T.StructField("games", T.LongType()),
        T.StructField("players", T.LongType()),
        T.StructField("clan_max", T.LongType()),
        T.StructField("strength", T.DoubleType()),
    ]
)

PERIOD_STATS_SCHEMA = T.StructType(
    [
        T.StructField("granularity", T.StringType()),
        T.StructField("period", T.DateType()),
    ]
    + STATS_SCHEMA.fields
    + [T.StructField("strength_per_win", T.DoubleType())]
)

# Season statistics as earlier runs stored them, players in one array per deck.
STATS_WITH_PLAYERS_SCHEMA = T.StructType(
    STATS_SCHEMA.fields + [T.StructField("player_ids", T.ArrayType(T.StringType()))]
)

# What each player did with each deck in a period: the rows that the period's statistics add up.
PERIOD_PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("granularity", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("deck", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("games", T.LongType()),
        T.StructField("victories", T.LongType()),
        T.StructField("win_clan", T.LongType()),
        T.StructField("win_delta", T.DoubleType()),
    ]
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
