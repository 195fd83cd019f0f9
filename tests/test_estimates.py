"""Estimates against exact counts, boards per period as published, and rejected lines beside the clean matches."""

import pytest
from pyspark.sql import functions as F

from deckstats.operators import ranking
from deckstats.plans import cleaning, rankings, reports, statistics
from deckstats.sources.lines import read_battle_lines
from deckstats.sources.store import read_matches


def check_players(found, exact):
    assert found.keys() == exact.keys() and len(exact) > 100
    off = [abs(found[k].players_estimate - x.players) for k, x in exact.items()]
    players = [x.players for x in exact.values()]
    assert all(found[k].games == x.games for k, x in exact.items())
    assert all(d <= max(2, 0.15 * n) for d, n in zip(off, players))
    assert sum(d <= max(1, 0.05 * n) for d, n in zip(off, players)) >= 0.95 * len(off)


def test_estimated_players_per_deck(spark, data_dir):
    exact = {x.deck: x for x in statistics.archive_deck_stats(spark, f"{data_dir}/sf0.01").collect()}
    check_players({x.deck: x for x in reports.approx_deck_players(spark, f"{data_dir}/sf0.01").collect()}, exact)


def test_estimated_players_per_period(spark, data_dir):
    rows = lambda df: {(x.granularity, x.period, x.deck): x for x in df.collect()}
    check_players(rows(reports.approx_deck_players_by_period(spark, f"{data_dir}/sf0.001")),
                  rows(statistics.deck_stats_by_period(spark, f"{data_dir}/sf0.001")))


def test_heavy_decks_hold_their_share(spark, data_dir):
    games = {x.deck: x.games for x in statistics.archive_deck_stats(spark, f"{data_dir}/sf0.01").collect()}
    found = {x.deck: x.games_estimate for x in reports.approx_heavy_decks(spark, f"{data_dir}/sf0.01").collect()}
    assert found == {deck: n for deck, n in games.items() if n >= 0.01 * sum(games.values())} and found


def test_quarantine_lies_beside_the_matches(spark, data_dir, scratch):
    lines = read_battle_lines(spark, f"{data_dir}/odd/battle_lines.parquet")
    target = f"{scratch}/matches"
    rejected = cleaning.clean_with_quarantine(spark, lines, target)
    reasons = {x.reason: x["count"] for x in spark.read.parquet(f"{target}._quarantine").groupBy("reason").count().collect()}
    assert reasons == {x.reason: x.n for x in spark.read.parquet(f"{target}._rejects").collect()} and sum(reasons.values()) == rejected.count()
    assert read_matches(spark, target).join(rejected, "line_id", "left_semi").isEmpty()
    with pytest.raises(FileExistsError):
        cleaning.clean_with_quarantine(spark, lines, target)


def test_published_period_boards_agree_with_the_standings(spark, data_dir):
    boards = rankings.publish_period_leaderboards(spark, f"{data_dir}/sf0.001")
    stats = statistics.S.deck_stats_by_period(cleaning.merge_lines_into_archive(spark, f"{data_dir}/sf0.001"))
    standings = ranking.standings(stats)
    places = standings.select("granularity", "period", "deck", F.explode(F.create_map(*(
        x for c in rankings.CRITERIA for x in (F.lit(c), F.col(f"{'clan_max' if c == 'clanMax' else c}_rank"))))).alias("criterion", "rank"))
    row = lambda df: {(x.criterion, x.granularity, x.period, x.rank, x.deck) for x in df.collect() if x.criterion != "strength"}
    assert row(boards) == row(places.where("rank <= 100")) and row(boards)


def test_sketches_of_few_players_are_small(spark, data_dir):
    # approx_count_distinct holds thousands of bytes for every deck, however few its players are
    plan = reports.approx_deck_players(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
