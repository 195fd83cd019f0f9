"""Form, standings, switches and card counters against plain loops over made-up matches."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from deckstats.operators import cards, form, ranking, switches
from deckstats.schemas import MATCH_TABLE_SCHEMA

USES = "player string, deck string, won boolean, date string"
START = datetime(2025, 2, 24, 20)


def random_uses(n=1500, hours=400):
    r = random.Random(6)
    when = lambda: (START + timedelta(hours=r.randrange(hours))).strftime(r.choice(("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S")))
    rows = [("busy" if r.random() < 0.4 else f"p{r.randrange(60)}", r.choice("ABCDE"), r.random() < 0.5, when()) for _ in range(n)]
    return rows + rows[:20] + [("p1", "A", True, "unknown"), ("once", "rare", True, "2025-04-01T00:00:00Z")]


def time_of(text):
    return None if text == "unknown" else datetime.fromisoformat(text.replace("Z", ""))


def test_form_counts_every_window_anew(spark):
    uses = random_uses()
    timed = [(p, d, w, time_of(t).date()) for p, d, w, t in uses if time_of(t)]
    expected = {}
    last = max(x[3] for x in timed)
    day = min(x[3] for x in timed)
    while day <= last:
        for deck in {x[1] for x in timed}:
            inside = [x for x in timed if x[1] == deck and timedelta(0) <= day - x[3] < timedelta(7)]
            if inside:
                expected[day, deck] = len(inside), sum(x[2] for x in inside), len({x[0] for x in inside})
        day += timedelta(1)
    daily = form.daily_figures(spark.createDataFrame(uses, USES)).cache()
    found = {(x.day, x.deck): x for x in form.deck_form(daily).collect()}
    assert found.keys() == expected.keys()
    for key, (games, victories, players) in expected.items():
        x = found[key]
        assert (x.games, x.victories, x.ratio) == (games, victories, victories / games) and abs(x.players_estimate - players) <= max(1, 0.05 * players)
    week = {x.deck: x.games for x in form.figures_between(daily, "2025-03-03", "2025-03-09").collect()}
    assert week == {deck: n for (day, deck), (n, _, _) in expected.items() if day == date(2025, 3, 9)}
    assert form.deck_form(daily.limit(0)).count() == 0


def test_switches_follow_each_player(spark):
    uses = random_uses()
    by_player = defaultdict(list)
    for player, deck, won, when in uses:
        if time_of(when):
            by_player[player].append((time_of(when), deck, won))
    moves, lost, players = Counter(), Counter(), defaultdict(set)
    for player, found in by_player.items():
        found.sort()
        for (_, deck, won), (_, following, _) in zip(found, found[1:]):
            moves[deck, following] += 1
            lost[deck, following] += not won
            players[deck, following].add(player)
    found = [tuple(x) for x in switches.deck_switches(spark.createDataFrame(uses, USES)).collect()]
    assert sorted(found) == sorted((*k, n, lost[k], len(players[k])) for k, n in moves.items())


def test_standings_equal_a_sort_per_group(spark):
    r = random.Random(8)
    rows = [(g, p, f"d{i}", r.randrange(9), r.randrange(5, 30), r.randrange(1, 6), r.randrange(4) * 100, r.randrange(-8, 8) / 4)
            for g, p in (("week", date(2025, 3, 3)), ("week", date(2025, 3, 10)), ("month", date(2025, 3, 1)), ("all", None)) for i in range(r.randrange(200, 400))]
    stats = spark.createDataFrame(rows, "granularity string, period date, deck string, victories bigint, games bigint, players bigint, clan_max bigint, strength double")
    values = {"ratio": lambda x: x[3] / x[4], "victories": lambda x: x[3], "games": lambda x: x[4], "players": lambda x: x[5],
              "clan_max": lambda x: x[6], "strength": lambda x: -x[7]}
    expected = {}
    for group in {x[:2] for x in rows}:
        inside = [x for x in rows if x[:2] == group and x[4] >= 10]
        places = {c: {x[2]: i for i, x in enumerate(sorted(inside, key=lambda x: (value(x), x[2]), reverse=True), 1)} for c, value in values.items()}
        expected |= {(*group, x[2]): (x[4], len(inside), *(places[c][x[2]] for c in values)) for x in inside}
    found = ranking.standings(stats)
    assert found.columns[3:] == ["games", "ranked", *(f"{c}_rank" for c in values)]
    assert {tuple(x[:3]): tuple(x[3:]) for x in found.collect()} == expected
    assert ranking.standings(stats.limit(0)).count() == 0


def test_card_counters_equal_a_loop_over_both_sides(spark):
    r = random.Random(3)
    codes = [f"{k:02x}" for k in range(0, 240, 20)]
    decks = ["".join(r.sample(codes, 8)) for _ in range(12)] + ["0a" * 8, "no deck", "AB" * 8]
    matches = [(i, "d", ("a", (r.choice(decks), 1.0), 1), ("b", (r.choice(decks), 1.0), 1), r.randrange(3), r.randrange(3)) for i in range(500)]
    games, wins, used, won = Counter(), Counter(), Counter(), Counter()
    for _, _, (_, (d1, _), _), (_, (d2, _), _), c1, c2 in matches:
        if {d1, d2} & {"no deck", "AB" * 8}:
            continue
        for mine, other, victory in ((d1, d2, c1 > c2), (d2, d1, c1 <= c2)):
            mine, other = ({d[k:k + 2] for k in range(0, 16, 2)} for d in (mine, other))
            for card in mine:
                used[card] += 1
                won[card] += victory
                for against in other:
                    games[card, against] += 1
                    wins[card, against] += victory
    found = [tuple(x) for x in cards.card_counters(spark.createDataFrame(matches, MATCH_TABLE_SCHEMA)).collect()]
    assert sorted(found) == sorted((*k, n, wins[k], wins[k] / n, won[k[0]] / used[k[0]]) for k, n in games.items())
