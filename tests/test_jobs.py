"""Whole jobs: cleaning from text files, running again after a stop, merging twice, and boards per period."""

import json

import pytest

from deckstats.plans import cleaning, rankings
from deckstats.schemas import LINE_SCHEMA
from deckstats.sources.boards import read_boards

STATS = "granularity string, period date, deck string, victories bigint, games bigint, players bigint, clan_max bigint, strength double"


def _line(date, one, two, crown=1):
    """A match report made up for these tests."""
    return json.dumps({"date": date, "player": one, "player2": two, "cards": "A", "cards2": "B", "deck": 2.0, "deck2": 1.0,
                       "clanTr": 10, "clanTr2": 20, "crown": crown, "crown2": 0})


def _players(matches):
    return sorted((r.date, r.player1_id, r.player2_id) for r in matches.collect())


def test_clean_text_files(spark, scratch):
    lines = [_line("d1", "c", "d"), _line("d1", "b", "c"), _line("d1", "a", "b"), _line("d2", "a", "b"), _line("d1", "a", "b"), "{bad", "{bad"]
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(3).write.text(f"{scratch}/text")
    matches = cleaning.clean_match_files(spark, f"{scratch}/text", f"{scratch}/clean")
    assert _players(matches) == [("d1", "a", "b"), ("d1", "c", "d"), ("d2", "a", "b")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/clean._rejects").collect()] == [("date-error", 2)]
    assert spark.read.text(f"{scratch}/clean._text").count() == 3
    with pytest.raises(FileExistsError):
        cleaning.clean_match_files(spark, f"{scratch}/text", f"{scratch}/clean")
    assert rankings.lines_to_leaderboard(spark, f"{scratch}/text", f"{scratch}/board", text=True).count() == 0


def test_cleaning_runs_again_after_a_stop_and_merges_once(spark, scratch, monkeypatch):
    rows = [(i, "f", i, None, x) for i, x in enumerate([_line("d1", "a", "b"), _line("d1", "b", "c"), "{bad"])]
    lines, target = spark.createDataFrame(rows, LINE_SCHEMA), f"{scratch}/matches"

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(cleaning, "write_matches", stopped)
        with pytest.raises(InterruptedError):
            cleaning.clean_lines_to_table(spark, lines, target)
    cleaning.clean_lines_to_table(spark, lines, target)
    assert spark.read.parquet(f"{target}._rejects").first().n == 1
    more = spark.createDataFrame([(9, "f", 9, None, _line("d1", "c", "d"))], LINE_SCHEMA)
    first = cleaning.update_match_table(spark, more, target).collect()
    assert len(first) == 2
    assert sorted(cleaning.update_match_table(spark, more, target).collect()) == sorted(first)


def test_boards_keep_apart(spark, scratch):
    rows = [(g, None, f"deck{k}", k, 10, 5, 0, 0.5) for g in ("all",) for k in range(5)]
    stats = spark.createDataFrame(rows, STATS)
    week = stats.selectExpr("'week' AS granularity", "date'2025-01-06' AS period", "deck", "victories", "games", "players", "clan_max", "strength")
    stats, target = stats.union(week), f"{scratch}/boards"
    assert rankings.publish_period_board(spark, stats, target, "ratio", "all").count() == 5
    assert rankings.publish_period_board(spark, stats, target, "ratio", "week", "2025-01-06", k=3).count() == 3
    best = rankings.publish_period_board(spark, stats, target, "ratio", "all", k=2).collect()
    assert sorted((r["rank"], r.deck, r.victories) for r in best) == [(1, "deck4", 4), (2, "deck3", 3)]
    assert read_boards(spark, target).count() == 6 * 5
    for criterion, granularity in (("best", "all"), ("ratio", "year")):
        with pytest.raises(ValueError):
            rankings.publish_period_board(spark, stats, target, criterion, granularity)
