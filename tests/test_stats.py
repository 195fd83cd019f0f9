"""Per-deck statistics, periods and rankings on hand-made matches and on the tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from deckstats.operators import ranking as R
from deckstats.operators import stats as S
from deckstats.operators.matches import deck_participations, match_outcomes
from deckstats.plans import cleaning, statistics
from deckstats.sources import store

MATCH = ("line_id bigint, date string, player1 struct<id:string,deck:struct<cards:string,strength:double>,"
         "clan_trophies:bigint>, player2 struct<id:string,deck:struct<cards:string,strength:double>,"
         "clan_trophies:bigint>, crown1 bigint, crown2 bigint")

F3 = [
    (1, "2024-12-29T10:00:00Z", ("a", ("X", 12.0), 1000), ("b", ("Y", 11.0), 4000), 3, 1),
    (2, "2024-12-30T10:00:00Z", ("a", ("X", 12.0), 1000), ("c", ("Y", 14.0), 2000), 1, 1),
    (3, "2024-12-31T10:00:00Z", ("d", ("X", 10.0), 3000), ("a", ("X", 13.0), 1000), 2, 0),
    (4, "2025-01-01T10:00:00Z", ("e", ("Z", 9.0), 5000), ("b", ("Y", 10.0), 1500), 0, 2),
]

F3_EXPECTED = {
    ("all", None, "X"): (2, 4, 2, 3000, -0.5, -1.0),
    ("all", None, "Y"): (2, 3, 2, 2000, 1.0, 1.5),
    ("all", None, "Z"): (0, 1, 1, 0, 0.0, None),
    ("month", dt.date(2024, 12, 1), "X"): (2, 4, 2, 3000, -0.5, -1.0),
    ("month", dt.date(2024, 12, 1), "Y"): (1, 2, 2, 2000, 1.0, 2.0),
    ("month", dt.date(2025, 1, 1), "Y"): (1, 1, 1, 1500, 1.0, 1.0),
    ("month", dt.date(2025, 1, 1), "Z"): (0, 1, 1, 0, 0.0, None),
    ("week", dt.date(2024, 12, 23), "X"): (1, 1, 1, 1000, 1.0, 1.0),
    ("week", dt.date(2024, 12, 23), "Y"): (0, 1, 1, 0, 0.0, None),
    ("week", dt.date(2024, 12, 30), "X"): (1, 3, 2, 3000, -1.0, -3.0),
    ("week", dt.date(2024, 12, 30), "Y"): (2, 2, 2, 2000, 1.5, 1.5),
    ("week", dt.date(2024, 12, 30), "Z"): (0, 1, 1, 0, 0.0, None),
}


@pytest.fixture
def f3(spark):
    return spark.createDataFrame(F3, MATCH)


def test_period_statistics(f3):
    got = {(r.granularity, r.period, r.deck): (r.victories, r.games, r.players, r.clan_max,
                                                r.strength, r.strength_per_win)
           for r in S.deck_stats_by_period(f3).collect()}
    assert got == F3_EXPECTED


def test_player_sets_and_outcomes(f3):
    sets = {r.deck: r.player_ids for r in S.deck_player_set(deck_participations(f3)).collect()}
    assert sets == {"X": ["a", "d"], "Y": ["b", "c"], "Z": ["e"]}
    draw = [r for r in match_outcomes(f3).collect() if r.line_id == 2][0]
    assert draw.winner_id == "c" and draw.is_draw
    parts = deck_participations(f3)
    assert parts.count() == 8
    assert parts.groupBy("line_id").agg(F.count_if("won").alias("w")).filter("w != 1").count() == 0


F4 = [("A", 9, 9, 9, 9000, -9.0), ("B", 5, 10, 4, 3000, 0.5), ("C", 10, 20, 4, 1000, -0.25),
      ("D", 8, 10, 7, 3000, 0.0), ("E", 6, 30, 2, 2000, 1.5)]
F4_ORDER = {"ratio": ["D", "C", "B"], "victories": ["C", "D", "E"], "games": ["E", "C", "D"],
            "players": ["D", "C", "B"], "clanMax": ["D", "B", "E"], "strength": ["C", "D", "B"]}
STATS = "deck string, victories bigint, games bigint, players bigint, clan_max bigint, strength double"


@pytest.mark.parametrize("criterion", list(F4_ORDER))
def test_rankings_with_ties(spark, criterion):
    stats = spark.createDataFrame(F4, STATS)
    top = R.top_decks(stats, criterion, k=3).orderBy("rank").collect()
    assert [r.deck for r in top] == F4_ORDER[criterion]
    assert [r.rank for r in top] == [1, 2, 3]
    per = R.top_decks_by_period(stats.withColumn("granularity", F.lit("all"))
                                .withColumn("period", F.lit(None).cast("date")),
                                (criterion,), k=3).orderBy("rank").collect()
    assert [r.deck for r in per] == F4_ORDER[criterion]


def test_unknown_criterion_is_refused(spark):
    stats = spark.createDataFrame(F4, STATS)
    with pytest.raises(ValueError):
        R.top_decks(stats, "elixir")
    with pytest.raises(ValueError):
        R.top_decks_all_criteria(stats, ("ratio", "elixir"))


def test_merge_with_empty_changes_nothing(spark, data_dir):
    old = statistics.season_stats(spark, f"{data_dir}/sf0.001")
    players = old.selectExpr("deck", "explode(player_ids) AS player")
    merged = S.with_player_ids(*S.merge_deck_stats(old, players, old.limit(0), players.limit(0)))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, old.collect()))


def test_merging_matches_in_parts_equals_one_run(spark, data_dir, scratch):
    """Three parts merged one after the other, the last one after a stop between the two tables of the store."""
    matches = statistics.archive_matches(spark, f"{data_dir}/sf0.001")
    part = lambda k: matches.where(f"pmod(xxhash64(date), 3) = {k}")
    statistics.deck_stats_job(part(0), f"{scratch}/stats")
    statistics.merge_into_stats_store(part(1), f"{scratch}/stats")
    late = spark.read.parquet(f"{scratch}/stats._players").select("deck", "player").union(S.player_uses(part(2)).select("deck", "player")).distinct()
    store.replace_table(late, f"{scratch}/stats._players")
    merged = {r.deck: r for r in statistics.merge_into_stats_store(part(2), f"{scratch}/stats").collect()}
    whole = {r.deck: r for r in S.deck_stats(matches).collect()}
    assert merged.keys() == whole.keys()
    for deck, r in whole.items():
        assert merged[deck][:5] == r[:5] and merged[deck].strength == pytest.approx(r.strength, abs=1e-9)


def test_battle_deck_stats_equal_the_model(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    lines = pq.read_table(f"{path}/battle_lines.parquet").to_pylist()
    want = model.deck_stats(model.clean(lines))
    got = {r.deck: r for r in statistics.battle_deck_stats(spark, path).collect()}
    assert set(got) == set(want)
    for deck, w in want.items():
        g = got[deck]
        assert (g.victories, g.games, g.players, g.clan_max) == (w["victories"], w["games"],
                                                               w["players"], w["clan_max"])
        assert g.strength == pytest.approx(w["strength"], abs=1e-9)


def test_period_laws(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    stats = statistics.archive_deck_stats_by_period(spark, path)
    matches = spark.read.parquet(f"{path}/battle_archive.parquet").count()
    games = {r.granularity: r.g for r in stats.groupBy("granularity").agg(F.sum("games").alias("g")).collect()}
    assert games["all"] == 2 * matches
    assert games["week"] == games["month"] <= games["all"]
    all_time = statistics.archive_deck_stats(spark, path)
    a = sorted(map(tuple, stats.filter("granularity = 'all'").select(*all_time.columns).collect()))
    assert a == sorted(map(tuple, all_time.collect()))


def test_player_deck_loyalty_ties_and_self_matches(spark, scratch):
    # Made-up matches for the test: p uses X twice and Y twice (a tie), and
    # plays one match against themselves with X against Z.
    from deckstats.plans import reports
    from deckstats.schemas import ARCHIVE_SCHEMA
    rows = [
        ("d1", "p", "X", 1.0, 10, "q", "Y", 1.0, 10, 1, 0),
        ("d2", "q", "Z", 1.0, 10, "p", "Y", 1.0, 10, 2, 2),
        ("d3", "p", "Y", 1.0, 10, "r", "Z", 1.0, 10, 0, 3),
        ("d4", "p", "X", 1.0, 10, "p", "Z", 1.0, 10, 1, 1),
    ]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(f"{scratch}/battle_archive.parquet")
    got = {r.player: r for r in reports.player_deck_loyalty(spark, scratch).collect()}
    assert (got["p"].games, got["p"].decks, got["p"].top_deck, got["p"].top_deck_games) == (5, 3, "Y", 2)
    assert got["p"].top_share == pytest.approx(0.4)
    assert (got["q"].games, got["q"].decks, got["q"].top_deck) == (2, 2, "Z")
    assert (got["r"].games, got["r"].decks, got["r"].top_share) == (1, 1, 1.0)


def test_rank_all_equals_a_sort(spark):
    # Made-up rows: many ties on the score, broken by a unique name, over many partitions.
    df = spark.range(5000).select(
        (F.col("id") % 37).alias("score"), F.format_string("n%05d", "id").alias("name")
    ).repartition(13)
    ranked = R.rank_all(df, [F.col("score").desc(), F.col("name").desc()]).collect()
    want = sorted(((r.score, r.name) for r in df.collect()), key=lambda t: (-t[0], [-ord(c) for c in t[1]]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [(r.score, r.name) for r in got] == want
