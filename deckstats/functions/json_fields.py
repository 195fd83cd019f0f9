"""Strictly typed extraction of match fields from a parsed JSON line.

A line is parsed once, into one VARIANT per key; other keys are skipped whatever
their size, depth or number. The line is read as the first element of an array
with an end mark after it, so text after the object cannot go unnoticed: the mark
is then missing or not the second element. The JSON type of each key is read with ``schema_of_variant`` before the value is taken, because
the casting getters coerce (``"12.5"`` to 12.5, ``1.5`` to 1, ``true`` to 1),
while the match format accepts only:

* strings for ``date``, ``player``, ``player2``, ``cards``, ``cards2``;
* any JSON number for the strengths ``deck``, ``deck2``;
* integer literals (no fraction, no exponent, 64-bit) for the trophies
  ``clanTr``, ``clanTr2`` and the crowns ``crown``, ``crown2``.

``schema_of_variant`` reports ``BIGINT`` for an integer literal that fits in 64
bits, ``DECIMAL(p,s)`` or ``DOUBLE`` for other numbers (``2000.0`` is a
decimal), ``STRING``, ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for
JSON null, and SQL NULL when the key is absent.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_KEYS = ("date", "player", "player2", "cards", "cards2")
NUMBER_KEYS = ("deck", "deck2")
TROPHY_KEYS = ("clanTr", "clanTr2")
CROWN_KEYS = ("crown", "crown2")
MATCH_KEYS = STRING_KEYS + NUMBER_KEYS + TROPHY_KEYS + CROWN_KEYS


#: The name of the end mark, which no line can hold by design or accident.
_END = f"_end_{uuid4().hex}"
_OBJECTS = f"array<struct<{', '.join(f'{k}: variant' for k in MATCH_KEYS)}, {_END}: variant>>"
#: Standard JSON only, but ignored keys may hold a replay of any length or depth and numbers of any size.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "maxNestingDepth": "1000000"}


def read_objects(value: Column) -> Column:
    """The line's object and the end mark, as an array; anything else unless the line is one JSON object."""
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":1}}]')), _OBJECTS, _STRICT)


def is_one_object(objects: Column) -> Column:
    return F.coalesce((F.size(objects) == 2) & F.get(objects, F.lit(0)).isNotNull()
                      & F.get(objects, F.lit(1))[_END].isNotNull(), F.lit(False))


def other_type(value: Column) -> Column:
    """SQL type name of a line that is not an object (``VOID`` for JSON null); NULL when it is not valid JSON."""
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')), "array<variant>", _STRICT)
    ended = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == _END)
    return F.when(ended, F.schema_of_variant(F.get(parts, F.lit(0))))


def is_number_type(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL")


def typed_field(found: Column, key: str, type_name: Column) -> Column:
    """The typed value of one of the eleven match keys, NULL when absent or mistyped."""
    if key in STRING_KEYS:
        return F.when(type_name == "STRING", F.variant_get(found, "$", "string"))
    if key in NUMBER_KEYS:
        return F.when(is_number_type(type_name), F.try_variant_get(found, "$", "double"))
    return F.when(type_name == "BIGINT", F.variant_get(found, "$", "bigint"))
