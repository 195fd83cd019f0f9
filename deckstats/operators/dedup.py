"""Greedy per-date deduplication of matches.

Within one exact ``date`` string, matches are walked in a given order and a
match is kept only if neither of its players is a player of a match already
kept; a dropped match claims nobody. So for ``a-b``, ``b-c``, ``c-d`` in that
order, ``a-b`` and ``c-d`` stay. This removes exact copies, side-swapped copies
and any later match of a player on the same date string.

Most matches share no player with any other match of their date and are kept at
once. To find them, only hashes of date and player and the matches' numbers are
shuffled; two players with equal hashes merely send their matches on to the rest.

The walk of the rest is sequential, but its result can be computed in rounds of
ordinary distributed aggregations, with no group ever gathered in one place:

* every still-undecided match that is the earliest undecided match of each of
  its players is kept: all earlier matches sharing a player were dropped, so
  the sequential walk keeps it too;
* every undecided match sharing a player with a match kept in this round is
  dropped: that kept match is earlier, so the walk drops it too.

Each round decides at least the earliest undecided match of every date, and in
practice almost every match is decided in the first round, because conflicts
are mostly between copies of one match. A date string holding a third of all
rows (a clock falling back to midnight) is spread over all tasks, because work
is grouped by (date, player) and by match, never by date alone. A player in
many matches of one date (a bot) is handled by partial aggregation and adaptive
skew-join splitting. Each round's undecided set is checkpointed to the shared
checkpoint folder, which cuts the lineage and survives executor loss.

Which matches are kept is told by one bit each, 64 to a row. That table is small
enough for every task, so whole matches aren't shuffled to pick them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstats.sources.workspace import shared_dir

MATCH_ID = "_mid"
_MID = MATCH_ID

#: Rows of bits, 64 matches each, that may be sent to every task (about 100 MB); more are joined by a shuffle.
MOST_BITS = 4_000_000

def _block() -> Column:
    return F.shiftright(F.col(_MID), 6)


def _place() -> Column:
    return (F.col(_MID) % 64).cast("int")


def _bit() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _place())


def _players(p1: Column, p2: Column) -> Column:
    return F.array_distinct(F.array(p1, p2))


def number_matches(matches: DataFrame) -> DataFrame:
    """Give every row an id and fix it by checkpointing, with the payload."""
    shared_dir(matches.sparkSession)
    return matches.withColumn(_MID, F.monotonically_increasing_id()).checkpoint(eager=True)


def _bits(ids: DataFrame) -> DataFrame:
    """The ids as bits: one row per 64 neighbouring ids."""
    return ids.groupBy(_block().alias("_block")).agg(F.bit_or(_bit()).alias("_bits"))


def _where_bit(rows: DataFrame, bits: DataFrame, is_set: bool = True) -> DataFrame:
    """The rows whose id has its bit set, or not set, in the checkpointed table ``bits``."""
    few = F.broadcast(bits) if bits.count() <= MOST_BITS else bits
    found = F.coalesce(F.getbit("_bits", _place()), F.lit(0)) == int(is_set)
    return rows.withColumn("_block", _block()).join(few, "_block", "left").filter(found).select(*rows.columns)


def _alone(skinny: DataFrame) -> DataFrame:
    """Bits of the matches whose players are in no other match of their group."""
    side = lambda n, k: F.struct(F.xxhash64("_g", F.get("_p", F.lit(n))).alias("_key"), F.lit(k).alias("_side"))
    sides = F.when(F.size("_p") == 1, F.array(side(0, 3))).otherwise(F.array(side(0, 1), side(1, 2)))
    once = (skinny.select(_MID, F.inline(sides)).groupBy("_key")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias(_MID), F.min("_side").alias("_side"))
            .filter("_n = 1"))
    first, second = (F.bit_or(F.when(F.col("_side").bitwiseAND(k) > 0, _bit())) for k in (1, 2))
    return once.groupBy(_block().alias("_block")).agg(first.bitwiseAND(second).alias("_bits"))


def _claimed(sides: DataFrame, claims: DataFrame) -> DataFrame:
    """The ids of ``sides`` (group, id, player) whose player is claimed in their group, for each such side.

    A hash leads the join's keys. Sorting by dates first would compare whole strings, since dates start alike.
    """
    key = F.xxhash64("_g", "player").alias("_key")
    return sides.select("*", key).join(claims.select("_g", "player", key), ["_key", "_g", "player"], "left_semi").select(_MID)


def greedy_keep(
    matches: DataFrame,
    order: Sequence[Column],
    group: str = "date",
    player1: Column | None = None,
    player2: Column | None = None,
    claimed: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``matches`` that the greedy walk keeps, columns unchanged.

    ``order`` must order the matches of one group totally. ``claimed``, when
    given, is a ``(group, player)`` DataFrame of players already taken by
    matches kept before these ones (an existing table, an earlier batch): a
    match involving such a player is dropped up front.

    Input that already carries a unique ``MATCH_ID`` column must come straight
    from a checkpoint (or table), so that the ids are fixed; otherwise ids are
    assigned and the input is checkpointed here.
    """
    p1 = player1 if player1 is not None else F.col("player1.id")
    p2 = player2 if player2 is not None else F.col("player2.id")

    shared_dir(matches.sparkSession)
    numbered = matches if _MID in matches.columns else number_matches(matches)
    skinny = numbered.select(
        F.col(group).alias("_g"),
        F.col(_MID),
        F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.col(_MID)).alias("_o"),
        _players(p1, p2).alias("_p"),
    )

    if claimed is not None:
        taken = claimed.select(F.col(claimed.columns[0]).alias("_g"),
                               F.col(claimed.columns[1]).alias("player"))
        touched = _claimed(skinny.select("_g", _MID, F.explode("_p").alias("player")), taken)
        skinny = _where_bit(skinny, _bits(touched).checkpoint(eager=True), is_set=False)

    alone = _alone(skinny).checkpoint(eager=True)
    undecided = _where_bit(skinny, alone, is_set=False).checkpoint(eager=True)
    kept_rounds: list[DataFrame] = []
    while not undecided.isEmpty():
        parts = undecided.select("_g", F.struct("_o", F.size("_p").alias("_size")).alias("_m"), F.explode("_p").alias("player"))
        firsts = parts.groupBy("_g", "player").agg(F.min("_m").alias("_m"), F.count(F.lit(1)).alias("_n"))
        kept = (
            firsts.groupBy(F.col(f"_m._o.{_MID}").alias(_MID), F.col("_m._size").alias("_size"))
            .agg(F.count(F.lit(1)).alias("_votes"), F.max(F.col("_n") > 1).alias("_shares"))
            .filter(F.col("_votes") == F.col("_size"))
            .select(_MID, "_shares")
            .checkpoint(eager=True)
        )
        kept_rounds.append(kept.select(_MID))
        # Only kept matches that share a player can drop others, so the rest of them, most matches, end here.
        open_ = undecided.join(kept, _MID, "left").filter("_shares IS NULL OR _shares").checkpoint(eager=True)
        claims = open_.filter("_shares").select("_g", F.explode("_p").alias("player"))
        rest = open_.filter("_shares IS NULL").drop("_shares")
        decided = _claimed(rest.select("_g", _MID, F.explode("_p").alias("player")), claims)
        undecided = rest.join(decided, _MID, "left_anti").checkpoint(eager=True)

    kept_bits = alone
    for more in kept_rounds:
        kept_bits = kept_bits.unionByName(_bits(more))
    kept_bits = kept_bits.groupBy("_block").agg(F.bit_or("_bits").alias("_bits")).checkpoint(eager=True)
    return _where_bit(numbered, kept_bits).drop(_MID)


def record_order(matches: DataFrame) -> list[Column]:
    """The whole match record, field by field: player 1, player 2, then crowns."""
    cols: list[Column] = []
    for side in ("player1", "player2"):
        cols += [F.col(f"{side}.id"), F.col(f"{side}.deck.cards"),
                 F.col(f"{side}.deck.strength"), F.col(f"{side}.clan_trophies")]
    return cols + [F.col("crown1"), F.col("crown2")]


def dedup_matches(matches: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Greedy deduplication of match records per exact date string.

    Matches of a date are taken in ``order_by`` order when given, then by the
    whole record. Exact copies are collapsed first: a copy can never be kept
    next to its original, so this changes nothing but the work.
    """
    order = [F.col(c) for c in (order_by or ())] + record_order(matches)
    if order_by:
        distinct = matches
    else:
        distinct = matches.dropDuplicates()
    return greedy_keep(distinct, order)


def claimed_players(matches: DataFrame) -> DataFrame:
    """``(date, player)`` of every side of the given matches; a pair may come more than once."""
    return matches.select(
        "date", F.explode(_players(F.col("player1.id"), F.col("player2.id"))).alias("player"))
