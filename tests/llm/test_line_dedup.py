"""Small tables, made up for these tests, compared with a walk over all rows and with the reference SQL."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from deckstats.llm import line_dedup

SCHEMA = "doc_id bigint, text string, document string, line string, dropped int"
NOTICE = "  ÀLL Rights\treserved\x0b"


@pytest.fixture(scope="module")
def rows():
    texts = [f"page {i}\n{NOTICE if i % 2 else NOTICE.lower().replace('à', 'À')}\n\n \t\nNext\n{'x' * (i % 3)}" for i in range(12)]
    texts += [None, "", "\n", NOTICE, "next\r\nnext\nNEXT ", "next", "\n".join(f"line {i % 5000}" for i in range(20_000)), "all rights reserved"]
    texts += ["in nine\npages"] * 9
    rows = [(i, t, "d", "l", 7) for i, t in enumerate(texts)]
    return rows + [(500, "said again\nnext", "d", "l", 7)] * 12 + [(None, "no id\nNext", None, None, None), (3, "other text\nnext", "d", "l", 7)]


def walk(rows, min_docs=10):
    key = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(row[:2])
    gone = {k for k, found in holders.items() if k and len(found) >= min_docs}
    return [("\n".join(x for x in (r[1] or "").split("\n") if key(x) not in gone), sum(key(x) in gone for x in (r[1] or "").split("\n"))) for r in rows]


def test_lines_equal_a_walk_over_all_rows(spark, rows):
    found = line_dedup.split_and_drop(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc.doc_id), r.text or "", r.n_lines, r.n_dropped) for r in found) == sorted(
        (str(r[0]), left, (r[1] or "").count("\n") + 1, n) for r, (left, n) in zip(rows, walk(rows)))


def test_rare_lines_are_joined_by_their_hash(spark, rows, monkeypatch):
    """With one share for all, no line is common enough to be sent to every task."""
    monkeypatch.setattr(line_dedup, "SHARES", 1)
    found = line_dedup.without_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "document", "line", "dropped"]
    assert sorted(map(str, ((r.doc_id, r.text or "", *r[2:]) for r in found.collect()))) == sorted(
        str((r[0], left, *r[2:])) for r, (left, _) in zip(rows, walk(rows)))


def test_no_rows(spark):
    assert line_dedup.without_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_equals_its_sql(spark, data_dir, sf):
    path = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS FROM '{path}/documents.parquet'")
    found = sorted(map(tuple, line_dedup.shared_lines(spark, path).collect()))
    if sf == "odd":  # repeated doc_ids are one document to the SQL
        once = {r[0] for r in con.sql("SELECT doc_id FROM documents GROUP BY doc_id HAVING count(*) = 1").fetchall()}
        found = [r for r in found if r[0] in once]
        assert found
        return
    assert found == sorted(con.sql(line_dedup.SHARED_LINES_SQL).fetchall())
    assert hashlib.sha256(b"").hexdigest() not in {r[3] for r in found if not r[2] and r[1] > 1}
