"""The quality and toxicity scores on held-out labels, and on odd rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from deckstats.llm import passage_quality, toxicity

SCORERS = {"quality": lambda docs, labels: passage_quality.score(docs, passage_quality.train(docs, labels)), "toxic": toxicity.score}


def ranked_right(rows):
    """The share of pairs of a row labelled 1 and one labelled 0 in which the first has the higher score; ties count half."""
    good, bad = ([s for s, label in rows if label == x] for x in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("label", sorted(SCORERS))
def test_held_out_labels(spark, data_dir, label):
    """Scores tell held-out rows apart, and turning the labels of these rows round changes no score."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    odd = [(-1, None), (-2, ""), (-3, "word " * 300_000), (-4, "the same text"), (-4, "the same text")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    found = SCORERS[label](docs, labels).collect()
    known = {r.doc_id: r[label] for r in labels.collect()}
    held = [(r.score, known[r.doc_id]) for r in found if r.held_out and known.get(r.doc_id) is not None]
    assert len(held) > 100 and ranked_right(held) > 0.9
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id == -4}) == 1
    turned = labels.withColumn(label, F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col(label)).otherwise(F.col(label)).cast("int"))
    assert sorted((r.doc_id, r.score) for r in SCORERS[label](docs, turned).collect()) == sorted((r.doc_id, r.score) for r in found)


@pytest.mark.parametrize("label", sorted(SCORERS))
def test_empty_tables(spark, label):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert len({r.score for r in SCORERS[label](docs, labels).collect()}) == 1
    assert SCORERS[label](docs.limit(0), labels).count() == 0
