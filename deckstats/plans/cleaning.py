"""The cleaning job and its reports: raw lines to the stored match table.

Raw lines are validated, nested into match records and deduplicated per exact
date string in arrival order (``received_at``, then ``line_id``). Rejected
lines are counted per reason as a side output of the same pass, and can be
set aside whole for inspection and replay.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.functions import dates as D
from deckstats.operators.dedup import claimed_players, dedup_matches, greedy_keep, number_matches, record_order
from deckstats.operators.matches import archive_as_matches, matches_as_archive, nest_matches
from deckstats.operators.validate import line_reasons, valid_only, validate_matches
from deckstats.schemas import MATCH_TABLE_SCHEMA
from deckstats.sources.lines import read_archive, read_battle_lines, scan_match_lines
from deckstats.sources.exports import export_matches_text
from deckstats.sources.store import path_exists, read_matches, replace_table, write_matches, write_new_table
from deckstats.sources.workspace import new_table_path

ARRIVAL_ORDER = ("received_at", "line_id")


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def valid_matches(lines: DataFrame) -> DataFrame:
    """Nested match records of the valid lines, copies included, origin passed through."""
    return nest_matches(valid_only(validate_matches(lines)))


def clean_and_count(lines: DataFrame, claimed: DataFrame | None = None, by_arrival: bool = True
                    ) -> tuple[DataFrame, DataFrame]:
    """Clean matches and reject counts per reason, from a single parse of the lines.

    The parsed lines are numbered and checkpointed once; reject counts and the greedy
    walk read them there. Redeliveries (rows equal in ``line_id``) count as rejects each;
    of valid copies the walk keeps one, since they share their players.

    Lines from text files have no ids or arrival times. With ``by_arrival`` false
    the walk takes the matches of a date in the order of their whole records.
    """
    numbered = number_matches(nest_matches(validate_matches(lines)).drop("source_file", "line_no"))
    rejects = (numbered.filter(F.col("reason").isNotNull())
               .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))
    valid = numbered.filter(F.col("reason").isNull()).drop("reason")
    order = [F.col(c) for c in ARRIVAL_ORDER] if by_arrival else record_order(valid)
    kept = greedy_keep(valid, order, claimed=claimed)
    return kept.select(*MATCH_TABLE_SCHEMA.fieldNames()), rejects


def clean_lines_to_table(spark: SparkSession, lines: DataFrame, target: str, by_arrival: bool = True) -> tuple[str, str]:
    """Run the cleaning job: write the reject counts, then the match table they lie beside.

    The match table comes last, so a job that was stopped can run again to the same target.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"table already exists: {target}")
    kept, rejects = clean_and_count(lines, by_arrival=by_arrival)
    rejects_path = replace_table(rejects, f"{target}._rejects")
    return write_matches(kept, target), rejects_path


def clean_battle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cleaning job over the ingest table; returns the stored match table."""
    lines = read_battle_lines(spark, table(tables_dir, "battle_lines"))
    target, _ = clean_lines_to_table(spark, lines, new_table_path(spark, "matches"))
    return read_matches(spark, target)


def clean_match_files(spark: SparkSession, text_path: str, target: str) -> DataFrame:
    """Cleaning job over plain text files, one match report per line; also writes the matches as text beside the table."""
    clean_lines_to_table(spark, scan_match_lines(spark, text_path), target, by_arrival=False)
    matches = read_matches(spark, target)
    export_matches_text(matches, f"{target}._text")
    return matches_as_archive(matches)


def stored_clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean matches of the raw lines, stored once so later stages read them back."""
    return clean_battle_lines(spark, tables_dir)


# -- the steps one by one ----------------------------------------------------

def parse_battle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from deckstats.operators.validate import parse_matches
    return parse_matches(read_battle_lines(spark, table(tables_dir, "battle_lines")))


def validate_battle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = validate_matches(read_battle_lines(spark, table(tables_dir, "battle_lines")))
    return checked.select("line_id", "source_file", "line_no", "reason")


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from deckstats.operators.validate import reject_counts as counts
    return counts(validate_matches(read_battle_lines(spark, table(tables_dir, "battle_lines"))))


def reject_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    from deckstats.operators.validate import reject_counts_by_file as counts
    return counts(validate_matches(read_battle_lines(spark, table(tables_dir, "battle_lines"))))


def nest_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_matches(read_battle_lines(spark, table(tables_dir, "battle_lines")))
    return valid.select("line_id", "received_at", "date", "player1", "player2", "crown1", "crown2")


def dedup_valid_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy deduplication of the valid records in whole-record order."""
    valid = valid_matches(read_battle_lines(spark, table(tables_dir, "battle_lines")))
    return dedup_matches(valid.select("date", "player1", "player2", "crown1", "crown2"))


def clean_with_quarantine(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Run the cleaning job to ``target`` and keep every rejected line whole, with reason and origin, beside its match table.

    Returns the quarantined lines. They are written first, so a job that was stopped can run again to the same target.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"table already exists: {target}")
    rejected = line_reasons(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "received_at", "reason", "value")
    quarantine = replace_table(rejected, f"{target}._quarantine")
    clean_lines_to_table(spark, lines, target)
    return spark.read.parquet(quarantine)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines and return those set aside."""
    lines = read_battle_lines(spark, table(tables_dir, "battle_lines"))
    return clean_with_quarantine(spark, lines, new_table_path(spark, "matches"))


def dedup_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match day prefix: valid rows, kept rows, dropped rows and the largest date group."""
    lines = read_battle_lines(spark, table(tables_dir, "battle_lines"))
    valid = valid_matches(lines).select("date")
    groups = valid.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    per_day = groups.groupBy(D.day_prefix(F.col("date")).alias("day")).agg(
        F.sum("n").alias("valid_rows"), F.max("n").alias("largest_group"))
    kept = (clean_battle_lines(spark, tables_dir)
            .groupBy(D.day_prefix(F.col("date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("kept_rows")))
    out = per_day.join(kept, "day", "left").fillna(0, ["kept_rows"])
    return out.select("day", "valid_rows", "kept_rows",
                      (F.col("valid_rows") - F.col("kept_rows")).alias("dropped_rows"),
                      "largest_group")


# -- merging new lines into the archive ---------------------------------------

def merge_lines_into_matches(spark: SparkSession, lines: DataFrame, stored: DataFrame
                             ) -> tuple[DataFrame, DataFrame]:
    """Stored matches unchanged plus the new lines that fit beside them.

    Stored matches claim their players first on every date string; then new
    lines are walked in arrival order and one is added only if both its
    players are still free on that date.
    """
    added, rejects = clean_and_count(lines, claimed=claimed_players(stored))
    return stored.select(*MATCH_TABLE_SCHEMA.fieldNames()).unionByName(added), rejects


def update_match_table(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Merge new lines into the match table at ``path``; lines that were merged before change nothing."""
    merged, rejects = merge_lines_into_matches(spark, lines, read_matches(spark, path))
    replace_table(rejects, f"{path}._rejects")
    replace_table(merged, path)
    return read_matches(spark, path)


def merge_lines_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_battle_lines(spark, table(tables_dir, "battle_lines"))
    archive = archive_as_matches(read_archive(spark, table(tables_dir, "battle_archive")))
    merged, rejects = merge_lines_into_matches(spark, lines, archive)
    target = new_table_path(spark, "merged-matches")
    write_new_table(rejects, f"{target}._rejects")
    write_matches(merged, target)
    return read_matches(spark, target)


def lines_already_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day prefix: clean matches, and those sharing date string and a player with the archive."""
    clean = clean_battle_lines(spark, tables_dir)
    archive = archive_as_matches(read_archive(spark, table(tables_dir, "battle_archive")))
    taken = claimed_players(archive)
    sides = clean.select("line_id", "date", F.explode(
        F.array_distinct(F.array("player1.id", "player2.id"))).alias("player"))
    hit = sides.join(taken, ["date", "player"], "left_semi").select("line_id").distinct()
    marked = clean.join(hit.withColumn("_hit", F.lit(True)), "line_id", "left")
    return marked.groupBy(D.day_prefix(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("clean_matches"),
        F.count_if(F.col("_hit").isNotNull()).alias("already_archived"),
    )


# -- reference SQL (DuckDB, over the tables registered as views by name) -------------

_JSON_KEYS = ("date", "player", "player2", "cards", "cards2", "deck", "deck2",
              "clanTr", "clanTr2", "crown", "crown2")

# JSON type of the document and of each match key; NULL types for invalid JSON.
_LINE_TYPES_SQL = (
    "SELECT line_id, source_file, line_no, received_at, value, coalesce(json_valid(value), false) AS ok, "
    "CASE WHEN json_valid(value) THEN value END AS doc, "
    "CASE WHEN json_valid(value) THEN json_type(value) END AS top, "
    + ", ".join(f"CASE WHEN json_valid(value) THEN json_type(value, '$.{k}') END AS t_{k}"
                for k in _JSON_KEYS)
    + " FROM battle_lines"
)


def _wrong_string_sql(k: str) -> str:
    return f"(t_{k} IS NOT NULL AND t_{k} NOT IN ('VARCHAR', 'NULL'))"


def _not_number_sql(k: str) -> str:
    return f"coalesce(t_{k} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)"


def _not_integer_sql(k: str) -> str:
    """Not a 64-bit integer literal (DuckDB types non-negative integers as UBIGINT)."""
    return (f"NOT coalesce(t_{k} IN ('BIGINT', 'UBIGINT') "
            f"AND try_cast(json_extract_string(doc, '$.{k}') AS BIGINT) IS NOT NULL, false)")


# The eleven match fields, typed strictly: NULL where absent or of another JSON type.
_TYPED_FIELDS_SQL = ", ".join(
    [f"CASE WHEN t_{k} = 'VARCHAR' THEN json_extract_string(doc, '$.{k}') END AS {k}"
     for k in _JSON_KEYS[:5]]
    + [f"CASE WHEN t_{k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
       f"THEN CAST(json_extract(doc, '$.{k}') AS DOUBLE) END AS {k}" for k in _JSON_KEYS[5:7]]
    + [f"CASE WHEN NOT {_not_integer_sql(k)} "
       f"THEN CAST(json_extract_string(doc, '$.{k}') AS BIGINT) END AS {k}" for k in _JSON_KEYS[7:]]
)


LINE_REASON_SQL = f"""
SELECT line_id, source_file, line_no, received_at, value, top,
  CASE
    WHEN ok AND top NOT IN ('OBJECT', 'NULL') THEN 'not-an-object'
    WHEN NOT ok OR top = 'NULL' OR {' OR '.join(_wrong_string_sql(k) for k in _JSON_KEYS[:5])}
      THEN 'date-error'
    WHEN {_not_number_sql('deck')} OR {_not_number_sql('deck2')} THEN 'double-error'
    WHEN {_not_integer_sql('clanTr')} OR {_not_integer_sql('clanTr2')} THEN 'Player-error'
    WHEN {_not_integer_sql('crown')} OR {_not_integer_sql('crown2')} THEN 'crown-error'
    WHEN {' OR '.join(f"coalesce(t_{k}, 'NULL') = 'NULL'" for k in _JSON_KEYS[:5])} THEN 'missing-field'
  END AS reason,
  {_TYPED_FIELDS_SQL}
FROM ({_LINE_TYPES_SQL})
"""

VALIDATE_BATTLE_LINES_SQL = f"SELECT line_id, source_file, line_no, reason FROM ({LINE_REASON_SQL})"

REJECT_COUNTS_SQL = f"""
SELECT reason, count(*) AS n FROM ({LINE_REASON_SQL}) WHERE reason IS NOT NULL GROUP BY reason
"""

REJECT_COUNTS_BY_FILE_SQL = f"""
SELECT source_file, coalesce(reason, 'valid') AS reason, count(*) AS n
FROM ({LINE_REASON_SQL}) GROUP BY 1, 2
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
SELECT line_id, source_file, line_no, received_at, reason, value
FROM ({LINE_REASON_SQL}) WHERE reason IS NOT NULL
"""

PARSE_BATTLE_LINES_SQL = f"""
SELECT line_id, source_file, line_no, received_at, coalesce(top = 'OBJECT', false) AS is_object,
       {', '.join(_JSON_KEYS)}
FROM ({LINE_REASON_SQL})
"""

# Valid lines with their flat match fields; redeliveries (equal line_id) collapsed.
VALID_MATCHES_SQL = f"""
SELECT DISTINCT line_id, received_at, date, player AS p1, cards AS c1, deck AS s1, clanTr AS t1,
       player2 AS p2, cards2 AS c2, deck2 AS s2, clanTr2 AS t2, crown AS crown1, crown2
FROM ({LINE_REASON_SQL}) WHERE reason IS NULL
"""

_NESTED_SQL = ("{'id': p1, 'deck': {'cards': c1, 'strength': s1}, 'clan_trophies': t1} AS player1, "
               "{'id': p2, 'deck': {'cards': c2, 'strength': s2}, 'clan_trophies': t2} AS player2")


def greedy_walk_sql(rows_sql: str, order_by: str, seed_sql: str | None = None) -> str:
    """Reference SQL of the greedy walk: rows of ``rows_sql`` (with date, p1, p2) kept per date.

    A recursive query steps through each date's rows in ``order_by`` order,
    carrying the list of claimed players; ``seed_sql`` gives ``(date, seen)``
    players claimed before the walk starts.
    """
    seed = seed_sql or "SELECT NULL::VARCHAR AS date, []::VARCHAR[] AS seen WHERE false"
    return f"""
WITH RECURSIVE o AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY {order_by}) AS rn FROM ({rows_sql})
), seeds AS ({seed}),
walk(date, rn, seen, kept) AS (
  SELECT d.date, 0, coalesce(s.seen, []::VARCHAR[]), false
  FROM (SELECT DISTINCT date FROM o) d LEFT JOIN seeds s ON s.date = d.date
  UNION ALL
  SELECT o.date, o.rn,
         CASE WHEN list_contains(w.seen, o.p1) OR list_contains(w.seen, o.p2) THEN w.seen
              ELSE list_concat(w.seen, [o.p1, o.p2]) END,
         NOT (list_contains(w.seen, o.p1) OR list_contains(w.seen, o.p2))
  FROM walk w JOIN o ON o.date = w.date AND o.rn = w.rn + 1
)
SELECT o.* FROM o JOIN walk w ON w.date = o.date AND w.rn = o.rn WHERE w.kept
"""


_KEPT_LINES_SQL = greedy_walk_sql(VALID_MATCHES_SQL, "received_at, line_id")

CLEAN_BATTLE_LINES_SQL = f"""
SELECT line_id, date, {_NESTED_SQL}, crown1, crown2 FROM ({_KEPT_LINES_SQL})
"""

NEST_MATCHES_SQL = f"""
SELECT line_id, received_at, date, {_NESTED_SQL}, crown AS crown1, crown2
FROM (SELECT *, player AS p1, cards AS c1, deck AS s1, clanTr AS t1,
             player2 AS p2, cards2 AS c2, deck2 AS s2, clanTr2 AS t2
      FROM ({LINE_REASON_SQL}) WHERE reason IS NULL)
"""

DEDUP_MATCHES_SQL = f"""
SELECT date, {_NESTED_SQL}, crown1, crown2
FROM ({greedy_walk_sql(
    "SELECT DISTINCT date, p1, c1, s1, t1, p2, c2, s2, t2, crown1, crown2 FROM (" + VALID_MATCHES_SQL + ")",
    "p1, c1, s1, t1, p2, c2, s2, t2, crown1, crown2")})
"""

# Players of the stored matches, per date string, claimed before any new line.
ARCHIVE_CLAIMS_SQL = """
SELECT date, list(DISTINCT p) AS seen FROM (
  SELECT date, player1_id AS p FROM battle_archive UNION ALL SELECT date, player2_id FROM battle_archive)
GROUP BY date
"""

MERGE_LINES_INTO_ARCHIVE_SQL = f"""
SELECT NULL::BIGINT AS line_id, date,
       {{'id': player1_id, 'deck': {{'cards': player1_cards, 'strength': player1_strength}},
         'clan_trophies': player1_clan_trophies}} AS player1,
       {{'id': player2_id, 'deck': {{'cards': player2_cards, 'strength': player2_strength}},
         'clan_trophies': player2_clan_trophies}} AS player2, crown1, crown2
FROM battle_archive
UNION ALL
SELECT line_id, date, {_NESTED_SQL}, crown1, crown2
FROM ({greedy_walk_sql(VALID_MATCHES_SQL, "received_at, line_id", ARCHIVE_CLAIMS_SQL)})
"""

DEDUP_DROP_COUNTS_SQL = f"""
WITH valid AS (SELECT date FROM ({LINE_REASON_SQL}) WHERE reason IS NULL),
groups AS (SELECT date, count(*) AS n FROM valid GROUP BY date),
per_day AS (SELECT substr(date, 1, 10) AS day, sum(n) AS valid_rows, max(n) AS largest_group
            FROM groups GROUP BY 1),
kept AS (SELECT substr(date, 1, 10) AS day, count(*) AS kept_rows FROM ({_KEPT_LINES_SQL}) GROUP BY 1)
SELECT day, CAST(valid_rows AS BIGINT) AS valid_rows, coalesce(kept_rows, 0) AS kept_rows,
       CAST(valid_rows - coalesce(kept_rows, 0) AS BIGINT) AS dropped_rows, largest_group
FROM per_day LEFT JOIN kept USING (day)
"""

LINES_ALREADY_ARCHIVED_SQL = f"""
WITH clean AS ({_KEPT_LINES_SQL}),
hit AS (SELECT DISTINCT c.line_id FROM clean c JOIN battle_archive a ON a.date = c.date
        AND (c.p1 IN (a.player1_id, a.player2_id) OR c.p2 IN (a.player1_id, a.player2_id)))
SELECT substr(date, 1, 10) AS day, count(*) AS clean_matches,
       count(*) FILTER (WHERE line_id IN (SELECT line_id FROM hit)) AS already_archived
FROM clean GROUP BY 1
"""
