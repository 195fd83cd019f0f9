"""Streaming jobs end equal to their batch counterparts, also after a stop and resume."""

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from deckstats.operators.ranking import top_decks_by_period
from deckstats.plans import cleaning, statistics
from deckstats.schemas import LINE_SCHEMA
from deckstats.streaming import jobs
from deckstats.streaming.cleaner import read_lines_stream


def _land(spark, data_dir, folder, files=4):
    """Lay the raw lines out as arrival-ordered files with increasing modification times."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/battle_lines.parquet")
    staged = f"{folder}/staged"
    (lines.repartitionByRange(files, "received_at", "line_id")
     .sortWithinPartitions("received_at", "line_id").write.parquet(staged))
    parts = sorted(f for f in os.listdir(staged) if f.startswith("part-"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(staged, name), (1_700_000_000 + 60 * i,) * 2)
    return staged, parts


def _rows(df):
    return sorted(map(str, df.collect()))


def test_stream_equals_batch_after_resume(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    staged, parts = _land(spark, path, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    root = f"{scratch}/stream"
    # first run sees only half of the files, as if the stream had stopped there
    for name in parts[:2]:
        shutil.copy2(os.path.join(staged, name), landing)
    first = jobs.stream_clean_battle_lines(spark, landing, root).count()
    for name in parts[2:]:
        shutil.copy2(os.path.join(staged, name), landing)
    matches = jobs.stream_clean_battle_lines(spark, landing, root)
    batch = cleaning.clean_battle_lines(spark, path)
    assert 0 < first < matches.count()
    assert _rows(matches) == _rows(batch)

    stats = jobs.stream_all_time_deck_stats(spark, landing, root)
    want = statistics.battle_deck_stats(spark, path)
    got = {r.deck: r for r in stats.collect()}
    for r in want.collect():
        g = got[r.deck]
        assert (g.victories, g.games, g.players, g.clan_max) == (r.victories, r.games, r.players, r.clan_max)
        assert abs(g.strength - r.strength) < 1e-9
    assert len(got) == want.count()


def test_weekly_stream_and_rejects(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    staged, _ = _land(spark, path, scratch)
    weekly = jobs.stream_weekly_deck_stats(spark, staged, f"{scratch}/w", input_complete=True)
    want = statistics.deck_stats_by_period(spark, path).filter("granularity = 'week'").drop(
        "granularity", "strength_per_win")
    cols = ["period", "deck", "victories", "games", "players", "clan_max"]
    assert _rows(weekly.select(*cols)) == _rows(want.select(*cols))
    counts = jobs.stream_reject_counts(spark, staged, f"{scratch}/r")
    assert _rows(counts) == _rows(cleaning.reject_counts(spark, path))
    top = jobs.stream_top_decks_weekly(spark, staged, f"{scratch}/w", input_complete=True)
    ranks = top_decks_by_period(want, ("ratio",), by=("period",))
    cols = ["period", "rank", "deck", "victories", "games", "players", "clan_max"]
    assert _rows(top.select(*cols)) == _rows(ranks.select(*cols)) != []


def test_open_weeks_and_shared_root(spark, data_dir, scratch):
    """One landed file: no week is final yet, and both counts of rejects keep apart under one root."""
    path = f"{data_dir}/sf0.001"
    staged, parts = _land(spark, path, scratch)
    landing, root = f"{scratch}/landing", f"{scratch}/one-root"
    os.makedirs(landing)
    shutil.copy2(os.path.join(staged, parts[0]), landing)
    assert jobs.stream_weekly_deck_stats(spark, landing, root).count() == 0
    assert jobs.stream_top_decks_weekly(spark, landing, root).count() == 0
    for name in parts[1:]:
        shutil.copy2(os.path.join(staged, name), landing)
    assert _rows(jobs.stream_reject_counts(spark, landing, root)) == _rows(cleaning.reject_counts(spark, path))


def _match_line(date, p1, p2):
    return json.dumps({"date": date, "player": p1, "player2": p2, "cards": "A", "cards2": "B",
                       "deck": 2.0, "deck2": 1.0, "clanTr": 10, "clanTr2": 20, "crown": 1, "crown2": 0})


def test_late_week_drops(spark, scratch):
    # Made-up feed for the test: a week of 2024-01-01, then a match two months
    # later that makes the week final, then one more match of that old week.
    files = [
        [_match_line("2024-01-02T10:00:00Z", "a", "b"), _match_line("2024-01-03T10:00:00Z", "c", "d")],
        [_match_line("2024-03-01T10:00:00Z", "e", "f")],
        [_match_line("2024-01-04T10:00:00Z", "g", "h"), "{bad"],
    ]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    line_id = 0
    for i, values in enumerate(files):
        rows = []
        for v in values:
            line_id += 1
            arrived = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=line_id)
            rows.append({"line_id": line_id, "source_file": f"f{i}", "line_no": line_id,
                         "received_at": arrived, "value": v})
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("line_id", pa.int64()), ("source_file", pa.string()), ("line_no", pa.int64()),
            ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())]))
        name = os.path.join(landing, f"part-{i:05d}.parquet")
        pq.write_table(table, name)
        os.utime(name, (1_700_000_000 + 60 * i,) * 2)
    root = f"{scratch}/late"
    drops = jobs.stream_late_week_drops(spark, landing, root, input_complete=True)
    assert [(r.period, r.dropped_matches) for r in drops.collect()] == [(dt.date(2024, 1, 1), 1)]
    weekly = {(r.period, r.deck): r.games for r in jobs.stream_weekly_deck_stats(spark, landing, root, input_complete=True).collect()}
    assert weekly[(dt.date(2024, 1, 1), "A")] == 2
    assert jobs.stream_clean_battle_lines(spark, landing, root).count() == 4


def test_lines_of_one_file_are_dealt_over_all_cores(spark, scratch):
    spark.createDataFrame([], LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    plan = read_lines_stream(spark, f"{scratch}/landing")._jdf.queryExecution().logical().toString()
    assert f"Repartition {spark.sparkContext.defaultParallelism}, true" in plan


def test_a_batch_leaves_few_files(spark, scratch):
    # Made-up feed for the test: 40,000 matches over 20 days, landed as one file.
    n = F.col("id")
    record = F.struct(F.format_string("2024-01-%02dT10:00:00Z", n % 20 + 1).alias("date"),
                      F.concat(F.lit("a"), n).alias("player"), F.concat(F.lit("b"), n).alias("player2"),
                      F.lit("A").alias("cards"), F.lit("B").alias("cards2"), F.lit(2.5).alias("deck"), F.lit(1.5).alias("deck2"),
                      *(F.lit(1).alias(c) for c in ("clanTr", "clanTr2", "crown", "crown2")))
    lines = spark.range(40_000).select(n.alias("line_id"), F.lit("f").alias("source_file"), n.alias("line_no"),
                                       F.lit(dt.datetime(2024, 2, 1)).alias("received_at"), F.to_json(record).alias("value"))
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    matches = jobs.stream_clean_battle_lines(spark, f"{scratch}/landing", f"{scratch}/stream")
    assert matches.count() == 40_000
    assert len(matches.inputFiles()) <= 40
