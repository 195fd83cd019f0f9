"""Document quality by attention over passages.

A text is a bag of passages (its lines, long ones cut), each described by a few
rates. A small network encodes every passage, a gated attention layer learns from
document labels alone how much each passage counts, and the weighted mean of the
encoded passages is scored.

The network is trained on at most ``MAX_LABELLED`` labelled rows, chosen by hash;
every passage of every text is scored. Rows of the held-out fold teach nothing.

Odd rows: a null or empty text is one empty passage and gets a score; labels that
are null or belong to no document are ignored; repeated rows get equal scores;
without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import read
from deckstats.llm.toxicity import held_out

MAX_LABELLED = 8000
#: Characters of a passage, at most.
PASSAGE = 2000
THRESHOLD = 0.7
HIDDEN = 16


def _kinds() -> np.ndarray:
    """The kind of each character of the basic plane: 0 other, 1 upper, 2 lower, 3 digit, 4 space, 5 sentence mark, 6 symbol, 7 bar."""
    kinds = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        kinds[code] = (1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace()
                       else 5 if c in ".,;:'\"()-" else 7 if c == "|" else 6 if code < 128 else 0)
    return kinds


_kind_of: list[np.ndarray] = []


def passages(text: str) -> list[str]:
    """The passages of a text; together they hold all of it."""
    return [line[k:k + PASSAGE] for line in text.split("\n") if line.strip() for k in range(0, len(line), PASSAGE)] or [""]


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features of all passages, number of passages of each text)."""
    if not _kind_of:
        _kind_of.append(_kinds())
    bags = [passages(x) for x in texts]
    flat = [x for bag in bags for x in bag]
    codes = np.frombuffer("\n".join(flat).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    kinds = _kind_of[0][np.minimum(codes, 0xFFFF)]
    owner = np.repeat(np.arange(len(flat)), lengths + (np.arange(len(flat)) < len(flat) - 1))
    counts = np.bincount(owner * 8 + kinds, minlength=8 * len(flat)).reshape(-1, 8).astype(np.float32)
    split = [x.split() for x in flat]
    words = np.fromiter(map(len, split), np.float32, len(flat))
    distinct = np.fromiter((len(set(x)) for x in split), np.float32, len(flat))
    size, n = np.maximum(lengths, 1)[:, None], np.maximum(words, 1)
    rates = counts / size
    rates[:, 5:] *= 5
    features = np.column_stack([rates, distinct / n, lengths / n / 10, np.log1p(words) / 5, counts[:, 5] / n, counts[:, 6] / n, counts[:, 7] / n])
    return features.astype(np.float32), np.fromiter(map(len, bags), np.int64, len(bags))


class AttentionModel:
    """score = sigmoid(c . sum_i a_i h_i + d) with h = tanh(W x) and a = softmax(w . (tanh(V h) * sigmoid(U h)))."""

    def __init__(self, inputs: int, seed: int = 7):
        r = np.random.default_rng(seed)
        draw = lambda *shape: r.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.p = {"W": draw(inputs + 1, HIDDEN), "V": draw(HIDDEN, HIDDEN), "U": draw(HIDDEN, HIDDEN), "w": draw(HIDDEN, 1),
                  "c": draw(HIDDEN, 1), "d": np.zeros((1, 1), np.float32)}

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.p, np.cumsum(sizes) - sizes
        x = np.column_stack([x, np.ones(len(x), np.float32)])
        h = np.tanh(x @ p["W"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        e = ((t * g) @ p["w"])[:, 0]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = (e / np.repeat(np.add.reduceat(e, starts), sizes))[:, None]
        z = np.add.reduceat(a * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "y": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])[:, 0]))}

    def gradients(self, f: dict[str, np.ndarray], sizes: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.p, np.cumsum(sizes) - sizes
        error = ((f["y"] - label) / len(label))[:, None]
        dz = np.repeat(error @ p["c"].T, sizes, axis=0)
        da = (dz * f["h"]).sum(1, keepdims=True)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), sizes, axis=0))
        dt, dg = de @ p["w"].T * f["g"] * (1 - f["t"] ** 2), de @ p["w"].T * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": f["x"].T @ dh, "V": f["h"].T @ dt, "U": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ de,
                "c": f["z"].T @ error, "d": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, sizes: np.ndarray, label: np.ndarray, steps: int = 250, rate: float = 0.02) -> AttentionModel:
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self.gradients(self.forward(x, sizes), sizes, label).items():
                g = g + 1e-4 * self.p[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] = (self.p[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Describe the labelled texts on the executors and train on what they return, a few megabytes."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, sizes = describe([t or "" for t in batch["text"]])
                parts = np.split(x, np.cumsum(sizes)[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": [q.tobytes() for q in parts]})

    rows = docs.select("doc_id", "text").join(known, "doc_id").mapInPandas(described, "doc_id bigint, quality int, passages binary").toPandas()
    rows = rows.drop_duplicates().sort_values(["doc_id", "passages"])
    if rows["quality"].nunique() < 2:
        return None
    width = describe([""])[0].shape[1]
    bags = [np.frombuffer(q, np.float32).reshape(-1, width) for q in rows["passages"]]
    return AttentionModel(width).fit(np.concatenate(bags), np.array([len(b) for b in bags]), rows["quality"].to_numpy(np.float32))


def score(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        out = []
        for k in range(0, len(texts), 500):
            x, sizes = describe([t or "" for t in texts[k:k + 500]])
            out.append(model.forward(x, sizes)["y"] if model else np.full(len(sizes), 0.5))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scores("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read(spark, tables_dir, "documents")
    return score(docs, train(docs, read(spark, tables_dir, "labels")))
