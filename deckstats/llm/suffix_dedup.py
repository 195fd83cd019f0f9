"""Removal of passages that repeat across documents, byte by byte.

A byte goes if a run of ``LENGTH`` bytes that covers it also starts earlier: in a
document with a smaller doc_id, or earlier in the same document.

Every such run contains an anchor, the smallest of the hashes of its
``ANCHOR``-byte strings, and equal runs have equal anchors. Neighbouring runs with
the same anchor make up a piece of text, and only pieces whose anchor is found more
than once are looked at further. Of equal pieces (by a hash) all but the first go
whole, so copies and shared passages need no sorting. Different pieces are brought
together by their anchor, and their suffixes are sorted up to ``LENGTH`` bytes: first
by a multikey sort to a shallow depth, eight bytes at a time, then, within the
groups that still agree, by blind tries, which place a suffix by the first byte
where it leaves the path of its group's leader. Suffixes that end up equal are the
repeats; all but the first are removed.

Odd rows: a null text has no bytes; a null doc_id comes before all others; repeated
rows are one document and get equal results; rows that share a doc_id but not a
text are ordered by a hash of the text; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import discard, join_counted, portions, read, stored, with_key, with_text

LENGTH, ANCHOR = 100, 36
#: Runs of ``LENGTH`` bytes contain this many strings of ``ANCHOR`` bytes.
WIDTH = LENGTH - ANCHOR + 1
#: Bytes that the multikey sort looks at before blind tries take over.
SHALLOW = 16
#: Suffixes sorted at a time, about; all suffixes of an anchor are sorted together.
SORTED = 400_000
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _words(data: bytes) -> np.ndarray:
    """At each position the next eight bytes as one number, in byte order."""
    padded = data + b"\0" * 8
    return np.ndarray((len(data),), np.dtype("<u8"), padded, 0, (1,))


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first start, number of starts, anchor hash, hash of the piece) for each group of neighbouring runs with the same anchor."""
    none = np.zeros(0, np.int64)
    sizes = np.array([len(x) for x in texts], np.int64)
    data = b"".join(texts)
    if len(data) < LENGTH:
        return none, none, none, none, none
    words = _words(data)
    n = len(data) - ANCHOR + 1
    h = words[:n] * MIX
    for at in (8, 16, 24, 28):
        h = (h ^ (h >> np.uint64(29)) ^ words[at:at + n]) * MIX
    h ^= h >> np.uint64(32)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)  # of equal hashes the leftmost counts
    step = 1
    while step * 2 <= WIDTH:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if WIDTH > step:
        low = np.minimum(low[:step - WIDTH], low[WIDTH - step:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    starts = np.arange(len(anchor))
    inside = starts + LENGTH <= ends[owner]
    starts, anchor, owner = starts[inside], anchor[inside], owner[inside]
    if not len(starts):
        return none, none, none, none, none
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(owner) != 0)])
    count = np.diff(np.r_[first, len(starts)])
    owner, at = owner[first], starts[first]
    pieces = map(data.__getitem__, map(slice, at.tolist(), (at + count - 1 + LENGTH).tolist()))
    content = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(at))
    return owner, at - (ends - sizes)[owner], count, h[anchor[first]].view(np.int64), content.view(np.int64)


def _regroup(order: np.ndarray, group: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by (group, keys) and number the groups of rows that agree in both."""
    by = np.lexsort((keys, group))
    order, group, keys = order[by], group[by], keys[by]
    new = np.r_[True, (np.diff(group) != 0) | (keys[1:] != keys[:-1])]
    return order, np.cumsum(new) - 1


def _shared(order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the rows whose group has another row."""
    more = np.bincount(group)[group] > 1
    return order[more], group[more]


def equal_suffixes(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``starts``, group): suffixes in one group agree in ``LENGTH`` bytes; those that equal no other are left out."""
    words = _words(data)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        if len(order):
            order, group = _shared(*_regroup(order, group, words[starts[order] + depth].byteswap()))
    done_order, done_group, named = [], [], 0
    last = np.uint64((1 << 8 * (LENGTH % 8)) - 1) if LENGTH % 8 else ~np.uint64(0)
    while len(order):
        leader = order[np.r_[0, np.flatnonzero(np.diff(group)) + 1]]
        group = np.cumsum(np.r_[0, np.diff(group) != 0])
        at, led = starts[order], starts[leader][group]
        leaves = np.full(len(order), LENGTH * 256, np.int64)  # the byte where the leader's path is left, and by which byte
        open_ = np.arange(len(order))
        for depth in range(SHALLOW, LENGTH, 8):
            own, path = words[at[open_] + depth], words[led[open_] + depth]
            differ = own ^ path
            if depth + 8 > LENGTH:
                differ &= last
            off = np.flatnonzero(differ)
            lowest = differ[off] & (~differ[off] + np.uint64(1))
            byte = (np.log2(lowest.astype(np.float64)) // 8).astype(np.int64)
            leaves[open_[off]] = (depth + byte) * 256 + (own[off] >> (8 * byte).astype(np.uint64) & np.uint64(255)).astype(np.int64)
            open_ = np.delete(open_, off)
        same = leaves == LENGTH * 256
        done_order.append(order[same])
        done_group.append(group[same] + named)
        named += int(group[-1]) + 1
        order, group = order[~same], group[~same]
        if len(order):
            order, group = _shared(*_regroup(order, group, leaves[~same]))
    if not done_order:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, group = np.concatenate(done_order), np.concatenate(done_group)
    by = np.argsort(group, kind="stable")
    order, group = order[by], np.cumsum(np.r_[0, np.diff(group[by]) != 0])
    return _shared(order, group) if len(order) else (order, group)


def repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """The runs (key, start, stop) of bytes in ``rows`` that start earlier elsewhere in ``rows``."""
    pieces = rows["piece"].tolist()
    counts, lengths = rows["n"].to_numpy(), np.array([len(x) for x in pieces])
    row = np.repeat(np.arange(len(rows)), counts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    data = b"".join(pieces) + b"\0" * LENGTH
    index, group = equal_suffixes(data, (np.cumsum(lengths) - lengths)[row] + inner)
    row, start = row[index], rows["start"].to_numpy()[row[index]] + inner[index]
    doc, key = rows["doc_id"].to_numpy()[row], rows["key"].to_numpy()[row]
    by = np.lexsort((start, key, doc, group))
    later = by[np.r_[False, np.diff(group[by]) == 0]] if len(by) else by
    key, start = key[later], start[later]
    by = np.lexsort((start, key))
    key, start = key[by], start[by]
    new = np.flatnonzero(np.r_[True, (np.diff(key) != 0) | (np.diff(start) > 1)]) if len(key) else by
    end = np.r_[new[1:], len(key)] - 1 if len(key) else by
    return pd.DataFrame({"key": key[new], "start": start[new], "stop": start[end] + LENGTH})


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in portions(batch):
            owner, start, n, h, content = anchors([(t or "").encode() for t in part["text"]])
            yield pd.DataFrame({"anchor": h, "content": content, "doc_id": part["doc_id"].to_numpy()[owner], "key": part["key"].to_numpy()[owner],
                                "start": start.astype(np.int32), "n": n.astype(np.int16)})


def _cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around each repeated anchor."""
    for batch in batches:
        for part in portions(batch):
            rows = []
            for doc_id, key, text, found in part[["doc_id", "key", "text", "found"]].itertuples(index=False):
                data = text.encode()
                rows += [(x["anchor"], doc_id, key, x["start"], x["n"], data[x["start"]:x["start"] + x["n"] - 1 + LENGTH]) for x in found]
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "key", "start", "n", "piece"])


def _sort_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by anchor; whole anchors are gathered until there is enough to sort.

    A repeated row of the documents brings its pieces again; they count once.
    """
    once = lambda rows: rows.drop_duplicates(["anchor", "key", "start"], ignore_index=True)
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["n"].sum())
        if size >= SORTED:
            rows = pd.concat(held, ignore_index=True)
            whole = rows["anchor"] != rows["anchor"].iloc[-1]
            if whole.any():
                yield repeats(once(rows[whole]))
                rows = rows[~whole]
            held, size = [rows], int(rows["n"].sum())
    if held:
        yield repeats(once(pd.concat(held, ignore_index=True)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(key, runs) of the documents that lose bytes; ``docs`` has key, doc_id and text, a row per key."""
    anchored = stored(docs.mapInPandas(_find_anchors, "anchor bigint, content bigint, doc_id bigint, key bigint, start int, n smallint"), "anchors")
    # stored by itself, so that the shuffles of the count are gone before those of the join are written
    again = stored(anchored.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "anchors-found-again")
    # and the join is made in two halves, of which only one has its shuffles on disk at a time
    halves = [stored(anchored.where(half).join(again.where(half), "anchor", "left_semi"), "repeated-anchors") for half in ("anchor & 1 = 0", "anchor & 1 = 1")]
    found = halves[0].union(halves[1])
    discard(anchored)  # it takes about as much room as the texts
    discard(again)
    place = F.struct("doc_id", "key", "start", "n")
    firsts = stored(found.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("times")), "first-pieces")
    copies = (join_counted(found, firsts.where("times > 1"), ["anchor", "content"]).where(place > F.col("first"))
              .select("key", "start", F.expr(f"start + n - 1 + {LENGTH}").alias("stop")))
    several = firsts.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1")
    places = (firsts.join(several, "anchor", "left_semi").select("anchor", "first.*").groupBy("key")
              .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("found")))
    pieces = docs.join(places, "key").select("doc_id", "key", "text", "found").mapInPandas(
        _cut_pieces, "anchor bigint, doc_id bigint, key bigint, start int, n int, piece binary")
    runs = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sort_pieces, "key bigint, start int, stop int")
    return runs.union(copies).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))


def _merged(runs) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((x["start"], x["stop"]) for x in runs) if runs is not None else ():
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``left`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    docs = with_key(docs).select("*", "doc.doc_id", "doc.text")
    one = docs.select("key", F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = stored(repeated_runs(one.where(F.octet_length("text") >= LENGTH)), "repeated-runs")

    @F.pandas_udf("left binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def remaining(texts: pd.Series, all_runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, all_runs):
            data, spans = (text or "").encode(), _merged(found)
            edges = [0, *(x for span in spans for x in span), len(data)]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((left, len(data), len(data) - len(left), len(spans)))
        return pd.DataFrame(rows, columns=["left", "n_bytes", "n_removed", "n_spans"])

    return docs.join(runs, "key", "left").select("doc", remaining("text", "runs").alias("x")).select("doc", "x.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, with all columns of ``docs``; a document that is nothing else goes."""
    cut = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("doc.text")).otherwise(F.try_validate_utf8(F.make_valid_utf8(F.col("left").cast("string"))))
    return with_text(cut, docs.columns, text)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to passages that start earlier elsewhere, and a digest of what is left."""
    return remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
