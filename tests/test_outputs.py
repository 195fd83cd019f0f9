"""Text and JSON exports, leaderboard cells, publishing, and stored round trips."""

import json

import pytest

from deckstats.operators import ranking as R
from deckstats.plans import statistics
from deckstats.schemas import CELL_SCHEMA
from deckstats.sources import exports, store

MATCH = ("line_id bigint, date string, player1 struct<id:string,deck:struct<cards:string,strength:double>,"
         "clan_trophies:bigint>, player2 struct<id:string,deck:struct<cards:string,strength:double>,"
         "clan_trophies:bigint>, crown1 bigint, crown2 bigint")
STATS = "deck string, victories bigint, games bigint, players bigint, clan_max bigint, strength double"


def test_match_text_line(spark, scratch):
    df = spark.createDataFrame([(1, "2024-01-01T10:00:00Z", ("a", ("X", 12.5), 1000),
                                 ("b", ("Y", 12.0), 2000), 3, 1)], MATCH)
    out = exports.export_matches_text(df, f"{scratch}/text").collect()
    assert out[0].line == ("date: 2024-01-01T10:00:00Z, player: a, deck: { cards: X, strength: 12.5 }, "
                           "clanTr: 1000, player: b, deck: { cards: Y, strength: 12.0 }, clanTr: 2000, "
                           "crown: 3, crown2: 1")
    assert [r.value for r in spark.read.text(f"{scratch}/text").collect()] == [out[0].line]
    with pytest.raises(FileExistsError):
        exports.export_matches_text(df, f"{scratch}/text")


def test_stats_json_and_cells(spark):
    stats = spark.createDataFrame([('D"q', 8, 10, 7, 3000, 0.0)], STATS)
    line = exports.stats_json(stats).first().json
    assert line == '{"deck":"D\\"q","victories":8,"games":10,"players":7,"clanMax":3000,"strength":0.0}'
    assert list(json.loads(line)) == ["deck", "victories", "games", "players", "clanMax", "strength"]
    cells = {(r.row_key, r.qualifier): r.value
             for r in exports.leaderboard_cells(R.top_decks(stats, "ratio")).collect()}
    assert cells == {("001", "id"): 'D"q', ("001", "victories"): "8", ("001", "games"): "10",
                     ("001", "players"): "7", ("001", "clanMax"): "3000", ("001", "strength"): "0.0"}


def test_publish_replaces_every_old_cell(spark, scratch, data_dir):
    target = f"{scratch}/board"
    old = spark.read.schema(CELL_SCHEMA).parquet(f"{data_dir}/sf0.001/board_cells.parquet")
    store.write_new_table(old, target)
    stats = statistics.season_stats(spark, f"{data_dir}/sf0.001")
    exports.publish_leaderboard(R.top_decks(stats, "ratio", k=5), target)
    now = spark.read.parquet(target)
    assert now.count() == 30
    assert {r.row_key for r in now.collect()} == {"001", "002", "003", "004", "005"}


def test_new_table_fails_if_it_exists(spark, scratch):
    df = spark.range(3)
    store.write_new_table(df, f"{scratch}/t")
    with pytest.raises(FileExistsError):
        store.write_new_table(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_period_store_round_trip(spark, data_dir):
    back = statistics.store_deck_stats_roundtrip(spark, f"{data_dir}/sf0.001")
    assert back.filter("granularity = 'all' and period is not null").count() == 0
    assert back.filter("size(player_ids) != players").count() == 0
