"""The audit of made-up documents against running the filters in every order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from deckstats.llm import filter_audit

SCHEMA = "doc_id bigint, text string, source string, part string, fails string, n int"


def walk(rows, labels):
    """Run the five filters one after the other, in all orders."""
    rows = list(dict.fromkeys(rows))
    fails = {}
    for row in rows:
        text = row[1] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[row] = {
            "A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((x[1] or "") == text and None not in (x[0], row[0]) and x[0] < row[0] for x in rows)}
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                lost = [r for r in left if fails[r][name]]
                left = [r for r in left if not fails[r][name]]
                shapley[name] += len(lost)
                out[part, order, step] = [
                    len(left), len(lost), sum(fails[r][name] for r in own) - len(lost),
                    sum(fails[r][name] and sum(fails[r].values()) == 1 for r in own),
                    sum(labels.get(r[0], (0, 0))[0] == 1 for r in lost), sum(labels.get(r[0], (0, 0))[1] == 1 for r in lost)]
        for (p, order, step), found in out.items():
            if p == part:
                found.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("shares", [1, 1000])
def test_every_order_of_the_filters(spark, monkeypatch, shares):
    monkeypatch.setattr(filter_audit, "SHARES", shares)
    plain = lambda k, n=60: " ".join(f"w{k}x{i}" for i in range(n))
    texts = [plain(1), plain(1), plain(2), "short", "short", None, "", "a b " * 40, "THE " * 60, plain(3) + " #", plain(3) + " #", plain(4).upper(),
             "é" * 10 + "\x1c" + plain(5), "said & done", plain(6, 5000), plain(6, 5000), plain(6, 5001)]
    rows = [(i, t, ("a", "b", None, "")[i % 4], "p", "f", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (None, plain(1), "a", None, None, None), (40, plain(1), "c", "p", "f", 1), (40, "short", "c", "p", "f", 1)]
    labels = {1: (1, 0), 3: (0, 1), 9: (1, 1), 10: (None, 1), 40: (1, None)}
    found = filter_audit.interactions(filter_audit.failure_sets(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int"), "source")).collect()
    assert len(found) == 4 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == walk(rows, labels)


def test_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failure_sets(spark.createDataFrame([], SCHEMA), labels, "source")).count() == 0
