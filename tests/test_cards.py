"""Cards against a count by hand, combinations and swaps against plain loops over made-up decks."""

import random
from collections import defaultdict
from itertools import combinations

from deckstats.operators import cards

USES = "deck string, player string, won boolean"


def _split(deck):
    return sorted({deck[i:i + 2] for i in range(0, 16, 2)})


def _uses(seed=3):
    r = random.Random(seed)
    pool = ["01", "02", "03", "04", "05", "06", "07", "08", "40", "ff"]
    decks = ["".join(r.sample(pool, 8)) for _ in range(12)] + ["0101020304050607", "not a deck", "0102030405060708\n"]
    return [(r.choice(decks), "p", r.random() < 0.5) for _ in range(300)]


def test_card_usage_of_a_mirror_and_a_repeated_card(spark):
    mirror = "0102030405060708"
    rows = [(mirror, "a", True), (mirror, "b", False), ("0101010101010109", "c", True), ("short", "d", True)]
    found = {r.card: (r.uses, r.victories, r.win_rate) for r in cards.card_usage(spark.createDataFrame(rows, USES)).collect()}
    assert found == {"01": (3, 2, 2 / 3), "09": (1, 1, 1.0)} | {f"0{k}": (2, 1, 0.5) for k in range(2, 9)}


def test_top_combinations(spark):
    uses = _uses()
    games, wins, common = defaultdict(int), defaultdict(int), {}
    for deck, _, won in uses:
        if len(deck) == 16:
            held = _split(deck)
            for size in range(2, 8):
                for c in combinations(held, size):
                    games[c] += 1
                    wins[c] += won
                    common[c] = common.get(c, set(held)) & set(held)
    expected = set()
    for size in range(2, 8):
        best = sorted(((wins[c] / n, "".join(c)) for c, n in games.items() if len(c) == size and n >= 10 and len(common[c]) == size), reverse=True)
        expected |= {(size, rank, c, ratio) for rank, (ratio, c) in enumerate(best[:7], 1)}
    found = cards.top_combinations(spark.createDataFrame(uses, USES), k=7).collect()
    assert {(r["size"], r["rank"], r["combination"], r["ratio"]) for r in found} == expected and len(expected) > 20


def test_card_swaps(spark):
    stats = cards.deck_results(spark.createDataFrame(_uses(), USES))
    decks = {r.deck: set(_split(r.deck)) for r in stats.collect() if len(r.deck) == 16 and r.games >= 10}
    decks = {d: held for d, held in decks.items() if len(held) == 8}
    expected = {(a, b, *(x - y), *(y - x)) for a, x in decks.items() for b, y in decks.items() if len(x & y) == 7}
    found = [(r.deck, r.variant, r.card_out, r.card_in) for r in cards.card_swaps(stats).collect()]
    assert set(found) == expected != set() and len(found) == len(expected)


def test_combinations_read_each_deck_once(spark):
    """What is known of a deck is computed before it is split into its subsets; cards 00 and ff keep their places."""
    deck = "ff00000102030405"
    found = cards.top_combinations(spark.createDataFrame([(deck, "p", True)] * 10 + [("ff00" * 4, "p", False)] * 10, "deck string, player string, won boolean"))
    above_subsets = found._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]
    assert "aggregate(" not in above_subsets
    assert {(r["size"], r.combination, r.games, r.victories) for r in found.collect()} == {(2, "00ff", 20, 10), (7, "000102030405ff", 10, 10)}
