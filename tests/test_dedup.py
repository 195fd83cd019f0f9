"""Greedy per-date deduplication: hand-made chains, laws, and the row-by-row model."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from deckstats.operators.dedup import _claimed, dedup_matches, greedy_keep
from deckstats.plans import cleaning

MATCH = ("seq bigint, date string, player1 struct<id:string,deck:struct<cards:string,strength:double>,"
         "clan_trophies:bigint>, player2 struct<id:string,deck:struct<cards:string,strength:double>,"
         "clan_trophies:bigint>, crown1 bigint, crown2 bigint")


def _m(seq, date, a, b):
    return (seq, date, (a, ("X", 12.5), 1000), (b, ("Y", 12.0), 2000), 3, 1)


CHAIN = [
    _m(1, "2024-01-01T10:00:00Z", "a", "b"),
    _m(2, "2024-01-01T10:00:00Z", "b", "a"),
    _m(3, "2024-01-01T10:00:00Z", "b", "c"),
    _m(4, "2024-01-01T10:00:00Z", "c", "d"),
    _m(5, "2024-01-01T10:00:00Z", "e", "e"),
    _m(6, "2024-01-01T10:00:00Z", "e", "f"),
    _m(7, "2024-01-01T10:00:01Z", "a", "b"),
    _m(8, "2024-01-01T10:00:00.000Z", "a", "b"),
]


def test_chain_keeps_what_the_walk_keeps(spark):
    df = spark.createDataFrame(CHAIN, MATCH)
    kept = sorted(r.seq for r in greedy_keep(df, [F.col("seq")]).collect())
    assert kept == [1, 4, 5, 7, 8]


def test_long_chain_needs_many_rounds(spark):
    # a-b, b-c, c-d, ... in order: every other match survives
    rows = [_m(i, "d", f"p{i}", f"p{i + 1}") for i in range(40)]
    kept = sorted(r.seq for r in greedy_keep(spark.createDataFrame(rows, MATCH), [F.col("seq")]).collect())
    assert kept == list(range(0, 40, 2))


def test_reverse_order_chain(spark):
    rows = [_m(40 - i, "d", f"p{i}", f"p{i + 1}") for i in range(40)]
    df = spark.createDataFrame(rows, MATCH)
    got = sorted(r.seq for r in greedy_keep(df, [F.col("seq")]).collect())
    want = sorted(r["seq"] for r in model.greedy(
        [{"seq": s, "date": d, "p1": p1[0], "p2": p2[0]} for s, d, p1, p2, _, _ in rows],
        key=lambda r: r["seq"]))
    assert got == want


def test_claimed_players_are_respected(spark):
    df = spark.createDataFrame(CHAIN, MATCH)
    claimed = spark.createDataFrame([("2024-01-01T10:00:00Z", "a")], "date string, player string")
    kept = sorted(r.seq for r in greedy_keep(df, [F.col("seq")], claimed=claimed).collect())
    assert kept == [3, 5, 7, 8]


def test_exact_copies_collapse_and_rerun_changes_nothing(spark):
    df = spark.createDataFrame(CHAIN + [CHAIN[0]], MATCH).drop("seq")
    once = dedup_matches(df)
    twice = dedup_matches(once)
    assert once.count() == twice.count() == 5
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_clean_matches_equal_the_model(spark, data_dir, sf):
    path = f"{data_dir}/{sf}"
    lines = pq.read_table(f"{path}/battle_lines.parquet").to_pylist()
    want = sorted(m["line_id"] for m in model.clean(lines))
    got = cleaning.clean_battle_lines(spark, path)
    assert sorted(r.line_id for r in got.select("line_id").collect()) == want
    sides = got.select("date", F.explode(F.array_distinct(F.array("player1.id", "player2.id"))).alias("p"))
    assert sides.groupBy("date", "p").count().filter("count > 1").count() == 0


def test_merge_into_archive_keeps_archive_and_rule(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    merged = cleaning.merge_lines_into_archive(spark, path)
    archive = spark.read.parquet(f"{path}/battle_archive.parquet")
    assert merged.filter("line_id is null").count() == archive.count()
    sides = merged.select("date", F.explode(F.array_distinct(F.array("player1.id", "player2.id"))).alias("p"))
    assert sides.groupBy("date", "p").count().filter("count > 1").count() == 0
    lines = pq.read_table(f"{path}/battle_lines.parquet").to_pylist()
    claimed = {}
    for r in archive.collect():
        claimed.setdefault(r.date, set()).update({r.player1_id, r.player2_id})
    want = sorted(m["line_id"] for m in model.clean(lines, claimed))
    assert sorted(r.line_id for r in merged.filter("line_id is not null").collect()) == want


def test_whole_matches_are_not_shuffled_to_pick_the_kept(spark):
    kept = greedy_keep(spark.createDataFrame(CHAIN, MATCH), [F.col("seq")])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_many_matches_without_shared_players_lie_beside_chains(spark):
    # over 64 matches, so that the kept ones fill several rows of bits
    alone = [_m(100 + i, "d", f"a{i}", f"b{i}") for i in range(200)]
    chain = [_m(i, "d", f"p{i}", f"p{i + 1}") for i in range(10)]
    df = spark.createDataFrame(alone[:90] + chain + alone[90:], MATCH).repartition(3)
    claimed = spark.createDataFrame([("d", "a7"), ("d", "a7"), ("d", "p0")], "date string, player string")
    kept = sorted(r.seq for r in greedy_keep(df, [F.col("seq")], claimed=claimed).collect())
    assert kept == [1, 3, 5, 7, 9] + [100 + i for i in range(200) if i != 7]


def test_claims_are_joined_by_hash_first(spark):
    """Dates start alike, so sorting by them first compares whole strings."""
    sides = spark.createDataFrame([("d", 1, "a"), ("d", 2, "b"), ("e", 3, "a")], "_g string, _mid bigint, player string")
    claims = spark.createDataFrame([("d", "a"), ("d", "a"), ("e", "b")], "_g string, player string")
    found = _claimed(sides, claims.hint("merge"))
    assert [r[0] for r in found.collect()] == [1]
    assert "SortMergeJoin [_key" in found._jdf.queryExecution().sparkPlan().toString()
