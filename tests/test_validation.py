"""Validation reasons of single lines, and agreement with the row-by-row model."""

import json
import os

import pyarrow.parquet as pq
import pytest

import model
from deckstats.operators.validate import line_reasons, parse_matches, validate_matches
from deckstats.plans import cleaning

BASE = {"date": "2024-01-01T10:00:00Z", "player": "a", "player2": "b", "cards": "X",
        "cards2": "Y", "deck": 12.5, "deck2": 12, "clanTr": 1000, "clanTr2": 2000,
        "crown": 3, "crown2": 1}


def _set(**kw):
    d = dict(BASE)
    d.update(kw)
    return json.dumps(d)


def _drop(key):
    d = dict(BASE)
    d.pop(key)
    return json.dumps(d)


CASES = [
    (_set(), None),
    (_set(extra=[1]), None),
    (_set(date="junk", cards=""), None),
    (_set(clanTr=4294967297), None),
    ("{bad", "date-error"),
    ("null", "date-error"),
    ("", "date-error"),
    ("﻿" + _set(), "date-error"),
    (_set(date=20240101), "date-error"),
    (_set(player2=7), "date-error"),
    (_drop("deck2"), "double-error"),
    (_set(deck="12.5"), "double-error"),
    (_set(deck="NaN"), "double-error"),
    (_set(deck=None, crown=None), "double-error"),
    (_drop("clanTr"), "Player-error"),
    (_set(clanTr2=2000.0), "Player-error"),
    (_set(crown=1.5), "crown-error"),
    (_set(crown2="3"), "crown-error"),
    (_set(player=None, crown2=None), "crown-error"),
    (_drop("date"), "missing-field"),
    (_set(cards2=None), "missing-field"),
    ("[1]", "not-an-object"),
    ("42", "not-an-object"),
    ('"ok"', "not-an-object"),
    # made up for the tests: almost JSON, and numbers and marks of a kind that collectors never send
    (_set().replace('"', "'"), "date-error"),
    (_set(replay=float("nan")), "date-error"),
    (_set(deck=float("nan")), "date-error"),
    (_set(deck2=float("-inf")), "date-error"),
    ("NaN", "date-error"),
    (_set(replay=0).replace('"replay": 0', '"replay": ' + "9" * 2000), None),
    (_set(replay=0).replace('"replay": 0', '"replay": [0.' + "9" * 5000 + "]"), None),
    ("[" + "9" * 2000 + "]", "not-an-object"),
    (_set() + ',{"_end":2}]', "date-error"),
    (_set() + "]", "date-error"),
    ("1,2", "date-error"),
    ('"ok","end"]', "date-error"),
]


def _lines(spark, values):
    rows = [(i, "raw/c1/f.jsonl", i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, "
                                       "received_at timestamp, value string")


def test_reasons_of_single_lines(spark):
    got = {r.line_id: r.reason for r in validate_matches(_lines(spark, [c[0] for c in CASES])).collect()}
    for i, (value, want) in enumerate(CASES):
        assert got[i] == want, value
        assert model.reason(value) == want, value


def test_parsed_types_are_strict(spark):
    parsed = parse_matches(_lines(spark, [_set(), _set(clanTr=4294967297), "[1]"])).orderBy("line_id").collect()
    assert parsed[0].deck == 12.5 and parsed[0].deck2 == 12.0 and parsed[0].is_object
    assert parsed[1].clanTr == 4294967297
    assert not parsed[2].is_object and parsed[2].date is None


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_reasons_match_the_model(spark, data_dir, sf):
    path = f"{data_dir}/{sf}"
    lines = pq.read_table(f"{path}/battle_lines.parquet").to_pylist()
    want = {l["line_id"]: model.reason(l["value"]) for l in lines}
    got = {r.line_id: r.reason for r in cleaning.validate_battle_lines(spark, path).collect()}
    assert got == want


def test_reject_counts_law(spark, data_dir):
    path = f"{data_dir}/odd"
    total = spark.read.parquet(f"{path}/battle_lines.parquet").count()
    counts = cleaning.reject_counts(spark, path).collect()
    valid = cleaning.validate_battle_lines(spark, path).filter("reason is null").count()
    assert sum(r.n for r in counts) + valid == total
    by_file = cleaning.reject_counts_by_file(spark, path)
    assert by_file.groupBy().sum("n").first()[0] == total


def test_text_scan_keeps_every_line(spark, scratch):
    # Made-up lines for the test: the cases above written as one JSON-lines file.
    folder = f"{scratch}/text"
    os.makedirs(folder)
    with open(f"{folder}/part-0.jsonl", "w", encoding="utf-8") as out:
        out.write("".join(c[0] + "\n" for c in CASES))
    from deckstats.sources.lines import scan_match_lines
    scanned = scan_match_lines(spark, folder)
    rows = line_reasons(scanned).select("source_file", "line_id", "value", "reason").collect()
    assert sorted((r.value, r.reason or "") for r in rows) == sorted((v, w or "") for v, w in CASES)
    assert all(r.source_file.endswith("part-0.jsonl") and r.line_id is None for r in rows)


def test_text_after_the_object_and_large_ignored_keys(spark):
    """Made-up lines: joined or broken ones are refused, ignored keys never matter."""
    good = ('{"date":"d","player":"a","player2":"b","cards":"x","cards2":"y","deck":1.5,"deck2":2,'
            '"clanTr":1,"clanTr2":2,"crown":1,"crown2":0%s}')
    cases = {
        good % "": None, good % "" + " xyz": "date-error", good % "" + "}": "date-error", good % "" + "]": "date-error",
        (good % "") * 2: "date-error", good % "" + "," + good % "": "date-error", good % ',"mode":1,"mode":2': None,
        good % (',"replay":' + "[" * 1100 + "]" * 1100): None, "[1,2]": "not-an-object", "null": "date-error", "": "date-error",
        good % (',"replay":"' + "x" * 21_000_000 + '"'): None,
    }
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "line_id bigint, value string")
    got = {r.line_id: r.reason for r in validate_matches(lines).select("line_id", "reason").collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_a_date_that_ends_in_a_newline_has_no_time(spark):
    from deckstats.functions.dates import date_shape
    rows = spark.createDataFrame([("2024-12-09T08:15:02Z",), ("2024-12-09T08:15:02Z\n",)], "date string")
    assert [r[0] for r in rows.select(date_shape(rows.date)).collect()] == ["iso", "none"]


def test_lines_that_are_stored_at_once_need_no_generator(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "line_id bigint, value string")
    stored = validate_matches(lines, stored=True)
    assert "Generate" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, validate_matches(lines).collect()))
    assert [r.reason for r in stored.orderBy("line_id").collect()] == [reason for _, reason in CASES]
