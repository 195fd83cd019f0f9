"""Phrases whose words stand together more often than their parts would by chance.

All phrases of up to ``WORDS`` words are counted in a suffix tree that is cut off at
that depth and never exists as a whole. Every word of the corpus starts a suffix, the
words that follow it up to the end of its piece of text. Suffixes are divided by their
first word into as many groups as the memory budget asks for. The suffixes of a word
that is too frequent for one group are divided by their first two words, and so on;
equal suffixes are counted where they are read, so one passage on a third of all
pages is no load either. Each group builds its own subtrees, and a phrase occurs as
often as the leaves below its node say.

Only the words with more suffixes than ``BUDGET`` (and such beginnings of several
words) are known to every task. They are fewer than there are groups.

Odd rows: a null or empty text has no words; a null language counts as ``und``;
repeated rows count each; an empty table gives an empty table. Very long texts are
read whole. Words are told apart by 64-bit hashes within their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckstats.llm.tables import read, stored

#: The longest phrase, in words.
WORDS = 5
#: Suffixes that a group should hold at most.
BUDGET = 1 << 20
#: Characters of text that are encoded together.
BLOCK = 1 << 22
#: Tasks that a lookup of the same word or phrase is dealt over.
SEATS = 16

_ENDS = b".,;:!?\n\x0b\x0c\r"
_CAPITALS = bytes(range(65, 91))
#: Where a piece of text ends. The byte 0xFF is never part of a text in UTF-8.
_END = b"\xff"
_TABLE = bytes.maketrans(_CAPITALS + b"\t" + _ENDS, _CAPITALS.lower() + b" " + _END * len(_ENDS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // BLOCK
        for (lang, _), texts in batch["text"].groupby([batch["lang"], part]):
            data = _END.join((x or "").encode() for x in texts).translate(_TABLE)
            found = data.replace(_END, b" " + _END + b" ").split()
            numbers = _Numbers({_END: 0})
            codes = np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found))
            words = [word.decode() for word in list(numbers)[1:]]
            times = np.bincount(codes, minlength=len(numbers))[1:]
            yield pd.DataFrame({"lang": [lang], "words": [words], "times": [times], "codes": [codes.tobytes()]})


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of text as numbers: lang, its different ``words``, how often each occurs, and the text; 0 ends a piece."""
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInPandas(
        _blocks, "lang string, words array<string>, times array<bigint>, codes binary")


class Suffixes:
    """The suffixes of two words or more of a block: the columns of ``ids`` are their words, 0 after their end."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        codes = np.r_[codes, np.zeros(WORDS, codes.dtype)].astype(np.int64)
        n = len(codes) - WORDS
        starts = np.flatnonzero((codes[:n] > 0) & (codes[1:n + 1] > 0))
        columns = [codes[starts]]
        for k in range(1, WORDS):
            columns.append(np.where(columns[-1] > 0, codes[starts + k], 0))
        keys = [columns[4], columns[2] << 32 | columns[3], columns[0] << 32 | columns[1]]
        order = np.lexsort(keys)
        differ = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
        new = np.flatnonzero(np.r_[True, differ][:len(order)])
        self.times = np.diff(np.r_[new, len(order)])
        self.ids = ids[np.array(columns)[:, order[new]]]

    def of(self, rows: np.ndarray) -> bytes:
        return pa.compress(self.ids[:, rows].tobytes() + self.times[rows].tobytes(), codec="zstd", asbytes=True)


def beginnings(ids: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of the first word of every column of ``ids``, of its first two words, and so on."""
    h = np.zeros(ids.shape[1], np.uint64)
    for row in ids.view(np.uint64):
        h = (h ^ row) * _FACTOR
        h ^= h >> np.uint64(29)
        yield h


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[Suffixes]:
    for batch in batches:
        for ids, codes in zip(batch["ids"], batch["codes"]):
            yield Suffixes(np.frombuffer(codes, np.uint32), np.r_[0, ids].astype(np.int64))


def frequent_beginnings(blocks: DataFrame, budget: int) -> list[np.ndarray]:
    """For one word, two words, and so on: the sorted hashes of the beginnings with more than ``budget`` suffixes."""
    found: list[np.ndarray] = []
    for depth in range(WORDS - 1):

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in _suffixes(batches):
                hashes = list(beginnings(block.ids[:depth + 1]))
                rows = block.ids[depth] != 0
                if depth:
                    rows &= np.isin(hashes[depth - 1], found[depth - 1])
                values, at = np.unique(hashes[depth][rows], return_inverse=True)
                yield pd.DataFrame({"beginning": values.view(np.int64), "n": np.bincount(at, block.times[rows], len(values)).astype(np.int64)})

        often = blocks.mapInPandas(counted, "beginning bigint, n bigint").groupBy("beginning").agg(F.sum("n").alias("n")).where(F.col("n") > budget)
        found.append(np.sort(np.array([r.beginning for r in often.collect()], np.int64).view(np.uint64)))
        if not len(found[-1]):
            break
    return found


def count_below(ids: np.ndarray, times: np.ndarray, frequent: list[np.ndarray], min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases of a length, how often each occurs) for the nodes of the subtrees that hold these suffixes.

    Nodes with fewer than ``min_count`` suffixes are left out, with all below them,
    unless the node is divided over several groups, each of which knows a share.
    """
    node = np.zeros(len(times), np.int64)
    for depth in range(WORDS):
        rows = np.flatnonzero(ids[depth])
        rows = rows[np.lexsort((ids[depth][rows], node[rows]))]
        if not len(rows):
            return
        ids, times, node = ids[:, rows], times[rows], node[rows]
        first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (ids[depth][1:] != ids[depth][:-1])])
        total = np.add.reduceat(times, first)
        keep = total >= min_count
        if depth < len(frequent) and len(frequent[depth]):
            *_, hashes = beginnings(ids[:depth + 1, first])
            keep |= np.isin(hashes, frequent[depth])
        if depth:
            yield ids[:depth + 1, first[keep]].T, total[keep]
        node = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rows)]))
        stay = keep[node]
        ids, times, node = ids[:, stay], times[stay], node[stay]


def count_phrases(blocks: DataFrame, min_count: int, budget: int = BUDGET) -> DataFrame:
    """(ids, n): every phrase of two words or more that occurs ``min_count`` times, as the ids of its words."""
    blocks = blocks.select("codes", F.transform("words", lambda w: F.xxhash64("lang", w)).alias("ids"))
    frequent = frequent_beginnings(blocks, budget)
    n_words = blocks.agg(F.sum(F.octet_length("codes")) / 4).first()[0] or 0
    groups = int(n_words // budget) + 1

    def divided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _suffixes(batches):
            hashes = beginnings(block.ids)
            by = next(hashes)
            for often, longer in zip(frequent, hashes):
                inside = np.isin(by, often) if len(often) else np.zeros(len(by), bool)
                by = np.where(inside, longer, by)
            group = (by % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
            if parts:
                yield pd.DataFrame({"part": [group[x[0]] for x in parts], "n": list(map(len, parts)), "suffixes": list(map(block.of, parts))})

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(pa.decompress(x, n * 8 * (WORDS + 1), codec="zstd", asbytes=True), np.int64).reshape(WORDS + 1, n)
                 for n, x in zip(rows["n"], rows["suffixes"])]
        whole = np.concatenate(found, axis=1)
        nodes = list(count_below(whole[:WORDS], whole[WORDS], frequent, min_count))
        return pd.DataFrame({"ids": pd.Series([x for phrases, _ in nodes for x in phrases], dtype=object),
                             "n": np.concatenate([np.zeros(0, np.int64), *(n for _, n in nodes)])})

    parts = blocks.mapInPandas(divided, "part bigint, n bigint, suffixes binary")
    return (parts.groupBy("part").applyInPandas(counted, "ids array<bigint>, n bigint")
            .groupBy("ids").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def look_up(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per key; a key that very many rows ask for is dealt over several tasks."""
    seats = F.explode(F.sequence(F.lit(0), F.lit(SEATS - 1))).alias("seat")
    seat = F.pmod(F.xxhash64(*rows.columns), F.lit(SEATS)).cast("int")
    return rows.withColumn("seat", seat).join(table.select("*", seats), [*on, "seat"]).drop("seat")


def phrase_counts(docs: DataFrame, min_count: int, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, size, f) of all phrases and single words with ``min_count`` occurrences, (lang, n) with all words counted)."""
    blocks = stored(encode(docs), "encoded-texts")
    words = stored(blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("times"))))
                   .groupBy("lang", "word").agg(F.sum("times").alias("f")), "words")
    often = words.where(F.col("f") >= min_count)
    found = stored(count_phrases(blocks, min_count, budget), "phrases")
    named = look_up(found.select("ids", "n", F.posexplode("ids").alias("at", "id")),
                    often.select("lang", "word", F.xxhash64("lang", "word").alias("id")), ["id"])
    phrases = named.groupBy("ids", "n", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), F.col("n").alias("f"))
    singles = often.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "f")
    return stored(phrases.union(singles), "phrase-counts"), words.groupBy("lang").agg(F.sum("f").alias("n"))


def score(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n, score of each phrase, cut into the two parts that explain it best.

    The score is a thousand times the ratio of the phrase's count to what its parts
    would give by chance, rounded down in exact arithmetic.
    """
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"), F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"))
    part = lambda side, f: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    cuts = look_up(look_up(cuts, part("left", "l"), ["lang", "left"]), part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda c: f"cast({c} AS decimal(19, 0))"
    value = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(value.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_parts(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` less the phrases found inside a longer one that occurs at least ``percent`` % as often."""
    words = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    inside = (scored.select("lang", "a", words.alias("w")).where("size(w) > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))).drop("longer"))


def best(scored: DataFrame, k: int) -> DataFrame:
    """The first ``k`` phrases of each language, ranked. Each of several tasks finds its own first ``k`` before they meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    near = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SEATS))).orderBy(*order)
    ranked = scored.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
    whole = Window.partitionBy("lang").orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(whole).cast("long")).where(F.col("rank") <= k)


def collocations(docs: DataFrame, min_count: int = 100, percent: int = 100, k: int = 2000, budget: int = BUDGET) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``k`` best phrases."""
    counts, totals = phrase_counts(docs, min_count, budget)
    scored = stored(score(counts, totals), "scored-phrases")
    return best(without_parts(scored, percent), k).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language among those that occur at least 100 times."""
    return collocations(read(spark, tables_dir, "documents"))
