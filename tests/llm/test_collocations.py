"""Phrases of made-up texts against counting every phrase of every piece."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from deckstats.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def walk(rows, min_count, percent, k):
    """Count, cut, score, drop and rank with plain integers."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= percent * a for q, b in frequent.items() if inside(q)):
                continue
            score, cut = min((1000 * a * totals[lang] // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(7)
    words = ["the", "of", "The", "Éa", "éa", "a\x1cb", "x-y", *(f"w{i}" for i in range(30))]
    text = lambda n: "".join(r.choice(words[:r.choice((3, 8, 37))]) + r.choice([" ", " ", " ", "\t", ", ", "\n", " and so on ", "."]) for _ in range(n))
    rows = [(i, text(r.randrange(60)), r.choice(["en", "en", "de", None]), "x", 1) for i in range(300)]
    rows += [(i, t, "en", None, None) for i, t in enumerate((None, "", " ", "...", "one", text(20_000)))]
    return rows + [(7, "the same passage on very many pages of the site. ", "en", "x", 1)] * 200


@pytest.mark.parametrize("budget, percent", [(1 << 20, 100), (150, 100), (40, 60)])
def test_phrases_equal_a_count_of_every_phrase(spark, rows, budget, percent):
    """Small budgets divide frequent words, pairs and longer beginnings over many groups."""
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), 12, percent, 150, budget).collect()
    assert sorted(map(tuple, found)) == walk(rows, 12, percent, 150)


def test_products_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 7 * 10**12), ("en", "b", 1, 4 * 10**12)], "lang string, phrase string, size int, f long")
    totals = spark.createDataFrame([("en", 10**14 + 1)], "lang string, n long")
    assert collocations.score(counts, totals).first().score == 1000 * 3 * 10**12 * (10**14 + 1) // (28 * 10**24)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffixes_end_with_their_piece():
    block = collocations.Suffixes(np.array([1, 2, 0, 2, 1, 2, 0, 3], np.uint32), np.array([0, 10, 20, 30]))
    assert sorted(zip(block.ids.T.tolist(), block.times.tolist())) == [([10, 20, 0, 0, 0], 2), ([20, 10, 20, 0, 0], 1)]
