"""Cutting texts where byte-level BPE may cut them anyway, to encode each distinct piece once.

A piece is a run of other characters with one space before it, or white space.
The split pattern of byte-level BPE never joins across these cuts, so the ids of
a text are those of its pieces in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Unicode's White_Space property, as the tokenizers' patterns read it.
SPACES = "\t\n\x0b\f\r \x85\xa0  -     　"
PIECE = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Bytes of memory that each of the two generations of remembered pieces may take; an older piece is encoded anew.
REMEMBERED = 80_000_000
#: What a piece takes besides its characters and ids.
OVERHEAD = 200


class PieceIds(dict):
    """Piece to its ids as little-endian unsigned 32-bit integers, computed when first asked for."""

    def __init__(self, encode: Callable[[str], bytes], remembered: int | None = None):
        super().__init__()
        self.encode = encode
        self.remembered = remembered
        self.older: dict[str, bytes] = {}
        self.taken = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece)
        if len(piece) < 100:
            if self.taken >= (self.remembered or REMEMBERED):
                self.older = dict(self)
                self.clear()
                self.taken = 0
            self[piece] = ids
            self.taken += OVERHEAD + len(piece) + len(ids)
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECE.findall(text)))
