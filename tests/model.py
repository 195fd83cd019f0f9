"""A small row-by-row Python model of the cleaning and statistics rules.

It walks lines one at a time exactly as the rules are worded, so the
distributed jobs can be compared with it on small inputs.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

STRING_KEYS = ("date", "player", "player2", "cards", "cards2")
INT64 = 2**63


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -INT64 <= v < INT64


def _is_number(v) -> bool:
    return (isinstance(v, (int, float)) and not isinstance(v, bool)
            and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v))))


def _reject_constants(token):
    raise ValueError(token)


def parse(value: str | None):
    """The parsed document, or a marker for invalid JSON."""
    if value is None:
        return "invalid"
    try:
        return json.loads(value, parse_constant=_reject_constants)
    except ValueError:
        return "invalid"


def reason(value: str | None) -> str | None:
    doc = parse(value)
    if isinstance(doc, str) and doc == "invalid":
        return "date-error"
    if doc is None:
        return "date-error"
    if not isinstance(doc, dict):
        return "not-an-object"
    for k in STRING_KEYS:
        if k in doc and doc[k] is not None and not isinstance(doc[k], str):
            return "date-error"
    if not all(_is_number(doc.get(k)) for k in ("deck", "deck2")):
        return "double-error"
    if not all(_is_int(doc.get(k)) for k in ("clanTr", "clanTr2")):
        return "Player-error"
    if not all(_is_int(doc.get(k)) for k in ("crown", "crown2")):
        return "crown-error"
    if any(doc.get(k) is None for k in STRING_KEYS):
        return "missing-field"
    return None


def match(doc: dict) -> dict:
    return {
        "date": doc["date"],
        "p1": doc["player"], "c1": doc["cards"], "s1": float(doc["deck"]), "t1": doc["clanTr"],
        "p2": doc["player2"], "c2": doc["cards2"], "s2": float(doc["deck2"]), "t2": doc["clanTr2"],
        "crown1": doc["crown"], "crown2": doc["crown2"],
    }


def greedy(rows: list[dict], key) -> list[dict]:
    """Walk rows per date in ``key`` order; keep a row if both players are free."""
    taken: dict[str, set] = defaultdict(set)
    kept = []
    for r in sorted(rows, key=key):
        seen = taken[r["date"]]
        if r["p1"] in seen or r["p2"] in seen:
            continue
        seen.add(r["p1"])
        seen.add(r["p2"])
        kept.append(r)
    return kept


def clean(lines: list[dict], claimed: dict[str, set] | None = None) -> list[dict]:
    """Valid lines deduplicated per date in (received_at, line_id) order."""
    rows = []
    for line in lines:
        if reason(line["value"]) is None:
            m = match(parse(line["value"]))
            m["line_id"] = line["line_id"]
            m["received_at"] = line["received_at"]
            rows.append(m)
    taken: dict[str, set] = defaultdict(set)
    for d, ps in (claimed or {}).items():
        taken[d] |= set(ps)
    kept = []
    for r in sorted(rows, key=lambda r: (r["received_at"], r["line_id"])):
        seen = taken[r["date"]]
        if r["p1"] in seen or r["p2"] in seen:
            continue
        seen.add(r["p1"])
        seen.add(r["p2"])
        kept.append(r)
    return kept


def deck_stats(matches: list[dict]) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for m in matches:
        one_wins = m["crown1"] > m["crown2"]
        for me, other, won in (("1", "2", one_wins), ("2", "1", not one_wins)):
            d = out.setdefault(m["c" + me], {"victories": 0, "games": 0, "players": set(),
                                             "clan_max": 0, "gap": 0.0})
            d["games"] += 1
            d["players"].add(m["p" + me])
            if won:
                d["victories"] += 1
                d["clan_max"] = max(d["clan_max"], m["t" + me])
                d["gap"] += m["s" + me] - m["s" + other]
    for d in out.values():
        d["strength"] = d["gap"] / d["games"]
        d["players"] = len(d["players"])
    return out
