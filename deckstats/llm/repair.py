"""Token ids stored in shards compressed by Re-Pair grammars, with random access by document.

In each round the pairs of neighbouring ids that occur often in a shard are
replaced by new symbols, and each new symbol's rule (its two parts) is kept with
the number of ids it expands to, until no pair occurs often. Pairs never cross a document's end, so one
document can be decoded from its slice of the shard alone.

Shards are rows of a Parquet table in ascending order of documents: their rules,
expansion lengths, compressed ids and the documents' ends are binary columns.

Odd rows: a null or empty text holds the end id alone; rows with a null doc_id
come first; repeated rows are stored each; an empty table gives an empty table.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckstats.llm.pieces import PieceIds
from deckstats.llm.tables import read, stored

END_ID = 2
#: What stands for the end id inside shards, since texts may hold that id too. New symbols start above it.
MARK = 1 << 20
#: Ids per shard, at least: a shard closes at the first document that ends beyond them.
SHARD_IDS = 1 << 20
#: A pair gets a symbol if a shard holds it this often.
MIN_PAIRS = 16
#: Letters, with or without a space before them: the split pattern always ends a part where they end.
WORD = re.compile(r" ?[^\W\d_]+")
#: Byte-level vocabularies write a byte as its Latin-1 character, or from code point 256 on if that can't be seen.
SYMBOLS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b == 32 or not chr(b).isprintable())}
SPACE = chr(SYMBOLS[32])
SHARDS = ("part int, shard int, start bigint, n_ids bigint, doc_ids array<bigint>, first_symbol int, rules binary, "
          "lengths binary, ids binary, ends binary")


def _frequent(ids: np.ndarray, places: np.ndarray, separator: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(the pairs that start at ``places`` ``MIN_PAIRS`` times or more, where they start, which pair it is there)."""
    left, right = ids[places], ids[places + 1]
    keys = left << 32 | right
    bucket = (left * 0x9E3779B1 + right * 0x85EBCA6B) >> 8 & 0xFFFFF
    bucket[(left == separator) | (right == separator)] = 1 << 20
    often = np.bincount(bucket, minlength=(1 << 20) + 1) >= MIN_PAIRS  # a count by hash leaves few to sort
    often[1 << 20] = False
    at = np.flatnonzero(often[bucket])
    which, pairs = pd.factorize(keys[at], sort=True)  # by hash, so only the different pairs are sorted
    enough = (np.bincount(which, minlength=len(pairs)) >= MIN_PAIRS)[which]
    return pairs, places[at[enough]], which[enough]


def compress(ids: np.ndarray, separator: int = MARK) -> tuple[np.ndarray, int, list[np.ndarray], np.ndarray]:
    """(compressed ids, first new symbol, rules as pairs by round, expansion lengths).

    A round leaves no place of a frequent pair as it was, so each later round
    counts only the pairs that hold a symbol of the round before.
    """
    ids = ids.astype(np.int64)
    first = symbol = max(MARK, int(ids.max(initial=0))) + 1
    rules, lengths = [], np.ones(0, np.int64)
    places = np.arange(max(len(ids) - 1, 0))
    while True:
        pairs, chosen, which = _frequent(ids, places, separator)
        if not len(chosen):
            break
        # of pairs that overlap in a run, every second one is replaced
        starts = np.r_[True, np.diff(chosen) > 1]
        run = np.maximum.accumulate(np.where(starts, np.arange(len(chosen)), 0))
        second = (np.arange(len(chosen)) - run) % 2 == 0
        chosen = chosen[second]
        which = which[second]
        used = np.flatnonzero(np.bincount(which))
        name = np.zeros(used[-1] + 1, np.int64)
        name[used] = np.arange(len(used))
        rule = np.stack([pairs[used] >> 32, pairs[used] & 0xFFFFFFFF], axis=1)
        size = lambda part: np.where(part < first, 1, lengths[np.maximum(part - first, 0)]) if len(lengths) else np.ones(len(part), np.int64)
        lengths = np.r_[lengths, size(rule[:, 0]) + size(rule[:, 1])]
        rules.append(rule)
        ids[chosen] = symbol + name[which]
        ids = np.delete(ids, chosen + 1)
        new = ids >= symbol
        places = np.flatnonzero(new[:-1] | new[1:])
        symbol += len(used)
    return ids, first, rules, lengths


def expand(ids: np.ndarray, first: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that a slice of a shard stands for; ``lengths`` says where each expansion ends."""
    ids = ids.astype(np.int64)
    symbols = ids >= first
    sizes = np.ones(len(ids), np.int64)
    sizes[symbols] = lengths[ids[symbols] - first]
    out = np.zeros(sizes.sum(), np.int64)
    at = np.cumsum(sizes) - sizes
    while len(ids):
        plain = ids < first
        out[at[plain]] = ids[plain]
        ids, at = ids[~plain], at[~plain]
        if not len(ids):
            break
        left, right = rules[ids - first].T
        known = left >= first
        skip = np.ones(len(left), np.int64)
        skip[known] = lengths[left[known] - first]
        ids, at = np.r_[left, right], np.r_[at, at + skip]
    return out


def _shard(part: int, number: int, start: int, docs: list, chunks: list[bytes]) -> tuple:
    whole = np.frombuffer(b"".join(chunks), "<u4")
    ids, first, rules, lengths = compress(whole)
    packed = lambda x: np.asarray(x).astype("<u4").tobytes()
    return (part, number, start, len(whole), docs, first, packed(np.concatenate(rules) if rules else np.zeros((0, 2))),
            packed(lengths), packed(ids), packed(np.flatnonzero(ids == MARK) + 1))


@lru_cache(1)
def _encoder(vocabulary: str) -> PieceIds:
    """One per Python worker, so that its tasks share the pieces that it remembers."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    merge = tokenizer.model.tokenize

    def encode(piece: str) -> bytes:
        word = WORD.match(piece)
        if not word or not word[0].strip().isalpha():
            return array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if word.end() < len(piece):
            return pieces[word[0]] + pieces[piece[word.end():]]
        symbols = piece.replace(" ", SPACE) if piece.isascii() else piece.encode().decode("latin-1").translate(SYMBOLS)
        return array("I", [token.id for token in merge(symbols)]).tobytes()

    pieces = PieceIds(encode)
    return pieces


def write_shards(docs: DataFrame, tokenizer_file: str, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending order of doc_id and store the shards; returns the stored table."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # about two megabytes

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _encoder(vocabulary.value)
        end = np.array([MARK], "<u4").tobytes()
        part, number, start, size = TaskContext.get().partitionId(), 0, 0, 0
        names = [c.split()[0] for c in SHARDS.split(", ")]
        held: list = []
        chunks: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                chunks.append((pieces.of(text) if text else b"") + end)
                held.append(doc_id if doc_id is None else int(doc_id))
                size += len(chunks[-1]) // 4
                if size >= shard_ids:
                    yield pd.DataFrame([_shard(part, number, start, held, chunks)], columns=names)
                    number, start, size, held, chunks = number + 1, start + size, 0, [], []
        if held:
            yield pd.DataFrame([_shard(part, number, start, held, chunks)], columns=names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(shards, SHARDS), "token-shards")


def _slices(row, wanted: set[int], ids: np.ndarray, grammar: tuple) -> Iterator[tuple]:
    """(doc_id, start, ids) of the ``wanted`` documents of a shard; nothing else is expanded."""
    first, _, lengths = grammar
    sizes = np.ones(len(ids), np.int64)
    sizes[ids >= first] = lengths[ids[ids >= first].astype(np.int64) - first]
    begins = np.r_[0, np.cumsum(sizes)]
    edges = np.r_[0, np.frombuffer(row.ends, "<u4").astype(np.int64)]
    for doc_id, a, b in zip(row.doc_ids, edges[:-1], edges[1:]):
        if doc_id in wanted:
            whole = expand(ids[a:b], *grammar).astype("<u4")
            whole[-1] = END_ID
            yield doc_id, row.start + begins[a], whole


def read_documents(shards: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """One row per stored document: part, doc_id, start (within the part), n_tokens and ids.

    With ``doc_ids`` only these documents are read, each decoded from its slice of its shard.
    """
    wanted = None if doc_ids is None else set(doc_ids)
    if doc_ids is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.lit(doc_ids).cast("array<bigint>")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, "<u4")
                grammar = row.first_symbol, np.frombuffer(row.rules, "<u4").reshape(-1, 2).astype(np.int64), np.frombuffer(row.lengths, "<u4")
                if wanted is not None:
                    found = pd.DataFrame(_slices(row, wanted, ids, grammar), columns=["doc_id", "start", "ids"])
                    yield pd.DataFrame({"part": row.part, "doc_id": found["doc_id"].astype("Int64"), "start": found["start"].astype("int64"),
                                        "n_tokens": found["ids"].map(len).astype("int64"), "ids": found["ids"].map(np.ndarray.tobytes)})
                    continue
                whole = expand(ids, *grammar).astype("<u4")
                stops = np.flatnonzero(whole == MARK) + 1
                starts = np.r_[0, stops[:-1]]
                whole[stops - 1] = END_ID
                yield pd.DataFrame({
                    "part": row.part, "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + starts,
                    "n_tokens": stops - starts, "ids": [whole[a:b].tobytes() for a, b in zip(starts, stops)]})

    return shards.mapInPandas(documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store all documents as compressed token shards, read them back, and place each document in the whole sequence."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    shards = write_shards(read(spark, tables_dir, "documents"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    docs = read_documents(shards).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    # one row per part, so the table is as long as there were tasks
    ends = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (docs.join(F.broadcast(ends.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))
