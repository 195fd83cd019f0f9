"""Byte-level BPE encoding and decoding by a table of ranks.

Two tiers. A minimal perfect hash over the vocabulary resolves every pre-token
that is itself a token. The others are merged: their bytes form a linked list, a
heap holds the pairs by rank, and the lowest rank is joined until none is left.

Odd rows: a null or empty text has no ids and decodes to no bytes; repeated rows
and null doc_ids pass through; an empty table gives an empty table. Lone
surrogates cannot occur in Spark strings.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.pieces import PieceIds
from deckstats.llm.tables import portions, read

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Merged pre-tokens that are remembered: the same word comes with and without punctuation.
MERGED = 50_000
#: Bytes of memory for each generation of remembered pieces; a worker keeps them while other jobs use its executor.
REMEMBERED = 50_000_000


class PerfectHash:
    """Minimal perfect hash by hash and displace: n keys in n slots, one displacement per bucket."""

    def __init__(self, keys: dict[bytes, bytes]):
        n = self.n = max(1, len(keys))
        self.slots: list[tuple[bytes, bytes] | None] = [None] * n
        self.displace = [0] * n
        buckets: dict[int, list[tuple[int, int, bytes]]] = {}
        for key in keys:
            bucket, a, b = self._hashes(key)
            buckets.setdefault(bucket, []).append((a, b, key))
        free = n - 1
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:  # what is left fits anywhere, so such a bucket names its slot
                while self.slots[free] is not None:
                    free -= 1
                self.displace[bucket], at = -free - 1, [free]
            else:
                d = 1
                while len(set(at := [(a + d * b) % n for a, b, _ in members])) < len(at) or any(self.slots[x] for x in at):
                    d += 1
                self.displace[bucket] = d
            for slot, (_, _, key) in zip(at, members):
                self.slots[slot] = (key, keys[key])

    def _hashes(self, key: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return (h & 0xFFFFFFFF) % self.n, (h >> 32 & 0xFFFFFFFF) % self.n, h >> 64 | 1

    def get(self, key: bytes) -> bytes | None:
        bucket, a, b = self._hashes(key)
        d = self.displace[bucket]
        found = self.slots[-d - 1 if d < 0 else (a + d * b) % self.n]
        return found[1] if found and found[0] == key else None


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}


class Decoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = dict(zip(ranks.values(), ranks))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Bpe(Decoder):
    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.ranks = ranks
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.whole = PerfectHash(self.ids)
        self.split = regex.compile(PATTERN).findall
        self.pieces = PieceIds(self._encode, REMEMBERED)
        self.merged = lru_cache(MERGED)(self.merge)

    def _encode(self, piece: str) -> bytes:
        # letters alone, with or without the space before them, are one pre-token
        tokens = (piece,) if piece[piece[0] == " ":].isalpha() else self.split(piece)
        return b"".join([self.whole.get(x) or (self.merged if len(x) < 100 else self.merge)(x) for x in map(str.encode, tokens)])

    def merge(self, token: bytes) -> bytes:
        """Join the pair of lowest rank, leftmost first, until no pair is in the vocabulary."""
        ranks, n = self.ranks, len(token)
        end = list(range(1, n + 1))  # of the part that starts here; 0 once it was joined to the one before
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(token[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(token[i:end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := ranks.get(token[left:stop])) is not None:
                heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ids[token[i:end[i]]])
            i = end[i]
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        return self.pieces.of(text)


_made: dict[tuple, Decoder] = {}


def _once(kind: type, ranks_file: bytes):
    """One encoder or decoder per Python worker and rank file."""
    key = kind, hash(ranks_file)
    if key not in _made:
        _made.clear()
        _made[key] = kind(read_ranks(ranks_file))
    return _made[key]


def _ranks(spark: SparkSession, tokenizer_dir: str | None, name: str):
    """The rank file, read where the job starts and sent to the executors; it is about one megabyte."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_dir: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken", check: bool = False) -> DataFrame:
    """doc_id, n_tokens and ``ids``, little-endian unsigned 32-bit integers.

    With ``check`` the ids are decoded again where they were made, and
    ``decoded_sha256`` is the digest of the bytes that they stand for.
    """
    ranks = _ranks(docs.sparkSession, tokenizer_dir, name)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _once(Bpe, ranks.value)
        for batch in batches:
            for rows in portions(batch):
                ids = [bpe.encode(text or "") for text in rows["text"]]
                out = pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array, "n_tokens": [len(x) // 4 for x in ids], "ids": ids})
                if check:
                    out["decoded_sha256"] = [sha256(bpe.decode(x)).hexdigest() for x in ids]
                yield out
        bpe.pieces.older.clear()

    return docs.select("doc_id", "text").mapInPandas(
        encoded, "doc_id bigint, n_tokens bigint, ids binary" + ", decoded_sha256 string" * check)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """The rows of ``encoded`` with ``bytes``, what their ids stand for."""
    ranks = _ranks(encoded.sparkSession, tokenizer_dir, name)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(_once(Decoder, ranks.value).decode)

    return encoded.withColumn("bytes", decoded("ids"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return encode(read(spark, tables_dir, "documents"), check=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")
