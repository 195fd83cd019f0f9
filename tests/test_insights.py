"""Double reports, card effects and deck suggestions against plain loops over made-up matches."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from deckstats.operators import card_effects
from deckstats.operators.double_reports import double_reports
from deckstats.operators.suggestions import deck_suggestions
from deckstats.schemas import MATCH_TABLE_SCHEMA

START = datetime(2025, 1, 1, 23, 59, 30)
FORMS = ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%Y%m%dT%H%M%S.000Z")


def side(player, deck="0102030405060708", strength=10.0, trophies=100):
    return player, (deck, strength), trophies


def test_double_reports_equal_links_between_all_pairs(spark):
    r = random.Random(2)
    matches = []
    for i in range(400):
        sides = [(side(r.choice("abc"), strength=r.choice((10.0, 10.5))), r.choice((0, 1))) for _ in range(2)]
        when = START + timedelta(seconds=r.randrange(4000))
        matches.append((i, when.strftime(r.choice(FORMS)), sides[0][0], sides[1][0], sides[0][1], sides[1][1], when))
    matches += [(1000 + k, (START + timedelta(seconds=60 * k)).strftime(FORMS[k % 3]), *(side(x) for x in ("x", "y")[::(-1) ** k]), *(3, 1)[::(-1) ** k],
                 START + timedelta(seconds=60 * k)) for k in range(6)]  # a chain much longer than a minute
    matches += [(2000 + k, "unknown", side("u"), side("v"), 1, 0, None) for k in range(2)]
    game = {m[0]: m[0] for m in matches}
    sides = {m[0]: sorted([(m[2], m[4]), (m[3], m[5])]) for m in matches}
    for a, b in combinations(matches, 2):
        if None not in (a[6], b[6]) and abs(a[6] - b[6]) <= timedelta(seconds=60) and sides[a[0]] == sides[b[0]] and game[a[0]] != game[b[0]]:
            low, high = sorted((game[a[0]], game[b[0]]))
            game = {k: low if g == high else g for k, g in game.items()}
    size = {g: list(game.values()).count(g) for g in game.values()}
    found = double_reports(spark.createDataFrame([m[:6] for m in matches], MATCH_TABLE_SCHEMA)).collect()
    assert {tuple(x) for x in found} == {(i, g, size[g]) for i, g in game.items() if size[g] > 1}
    assert len(found) == len({x.line_id for x in found}) and (1005, 1000, 6) in map(tuple, found)


def random_matches(n=600, seed=4):
    r = random.Random(seed)
    cards = [f"{k:02x}" for k in (0, 1, 2, 9, 16, 99, 128, 200, 254, 255)]
    decks = ["".join(r.sample(cards, 8)) for _ in range(8)] + ["ff" * 8]
    rows = [(None, "d", side(f"p{r.randrange(40)}", r.choice(decks), r.choice((9.5, 10.0, 12.25))), side(f"p{r.randrange(40)}", r.choice(decks)),
             r.randrange(4), r.randrange(4)) for _ in range(n)]
    odd = [side("p1", "not a deck"), side("p1", decks[0] + "\n"), side("p1", decks[0], float("nan")), side("p1", decks[0], float("-inf"))]
    return rows + [(None, "d", x, side("p2", decks[1]), 1, 0) for x in odd]


def codes(deck):
    return {int(deck[i:i + 2], 16) for i in range(0, 16, 2)}


def test_card_effects_solve_the_equations(spark):
    """At the minimum each parameter equals the summed errors of the predictions that it takes part in."""
    matches = random_matches()
    found = {x.card: x for x in card_effects.card_win_effects(spark.createDataFrame(matches, MATCH_TABLE_SCHEMA)).collect()}
    at = card_effects.fit(card_effects.card_differences(spark.createDataFrame(matches, MATCH_TABLE_SCHEMA)))
    slope, held = at.copy(), dict.fromkeys(found, 0)
    for _, _, (_, (d1, s1), _), (_, (d2, s2), _), c1, c2 in matches[:600]:
        x = np.zeros(258)
        for c in codes(d1) ^ codes(d2):
            x[c] = 1 if c in codes(d1) else -1
            held[f"{c:02x}"] += 1
        x[256], x[257] = s1 - s2, 1
        slope += x * (1 / (1 + np.exp(-x @ at)) - (c1 > c2))
    assert np.abs(slope).max() < 1e-8 and len(found) == 10
    assert all(x.matches == held[c] and x.odds_factor == pytest.approx(np.exp(at[int(c, 16)]), rel=1e-9) for c, x in found.items())


def test_a_card_on_both_sides_has_no_effect(spark):
    matches = [(None, "d", side("a", "01" * 8), side("b", "01" * 8), 1, 0)] * 3
    assert [tuple(x) for x in card_effects.card_win_effects(spark.createDataFrame(matches, MATCH_TABLE_SCHEMA)).collect()] == [("01", 1.0, 0)]
    assert card_effects.card_win_effects(spark.createDataFrame([], MATCH_TABLE_SCHEMA)).count() == 0


def test_suggestions_equal_a_look_at_every_deck(spark):
    r = random.Random(9)
    pool = [f"{k:02d}" for k in range(14)]
    decks = ["".join(r.sample(pool, 8)) for _ in range(60)]
    decks += [decks[0][8:] + decks[0][:8], "07" * 8, "0102" * 4, "no deck", decks[1] + "\n"]
    uses = [(r.choice(decks), f"p{r.randrange(50)}", r.random() < 0.5) for _ in range(900)]
    cards = {d: frozenset(d[i:i + 2] for i in range(0, 16, 2)) for d in decks if len(d) == 16 and d.isdigit()}
    ratio = {d: (n, sum(w for x, _, w in uses if x == d) / n) for d in cards if (n := sum(x == d for x, _, _ in uses)) >= 10}
    expected = set()
    for player in {p for _, p, _ in uses}:
        played = {cards[d] for d, p, _ in uses if p == player and d in cards}
        fit = sorted(((ratio[d][1], d) for d in ratio if cards[d] <= frozenset().union(*played) and cards[d] not in played), reverse=True)
        expected |= {(player, i, d, ratio[d][0], x) for i, (x, d) in enumerate(fit, 1)}
    found = deck_suggestions(spark.createDataFrame(uses, "deck string, player string, won boolean")).collect()
    assert {tuple(x) for x in found} == expected and len(found) == len(expected) > 100


def test_played_decks_stay_distributed(spark):
    """The decks of all players are never gathered in one place, however small the table looks."""
    uses = spark.createDataFrame([("0001020304050607", "p", True)] * 10 + [("0001020304050608", "q", True)], "deck string, player string, won boolean")
    plan = deck_suggestions(uses)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
