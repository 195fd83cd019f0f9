"""Toxicity scores from gradient-boosted trees over a few dense features.

The labelled rows are split by a hash of the text. The first half gives
the lexicon: word beginnings that are many times more frequent in toxic texts.
A quarter trains the trees on densities of lexicon terms, second-person words
near them, capitals, punctuation and disguised spellings. The last quarter calibrates
the trees' output by isotonic regression. Rows of the held-out fold teach nothing.

At most ``MAX_LABELLED`` labelled rows, chosen by hash, are used for learning;
every text is scored whole.

Odd rows: a null text counts as empty and gets a score; labels that are null or
belong to no document are ignored; repeated rows get equal scores; without a toxic
and a clean labelled row every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.llm.tables import read, stored

#: Labelled rows used for learning, at most; they are chosen by hash, not by position.
MAX_LABELLED = 20_000
#: Lexicon terms, at most, and the lengths of word beginnings that may be terms.
MAX_TERMS, TERM_LENGTHS = 200, (4, 5, 6, 7, 8, 9, 10)
#: A term is in this many distinct toxic texts, and this many times more frequent there than in others.
MIN_TEXTS, MIN_RATIO = 5, 25
SECOND_PERSON = r"you|your|yours|yourself|u|ur|tu|tus|te|ti|usted|ustedes|vous|vos|votre|toi|ton|tes|du|dich|dir|dein\p{L}*|ihr|euch|euer"
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(text, label, part) of the labelled rows outside the held-out fold; part is 0 to 3."""
    known = (labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"]))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id").select(
        "text", "label", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)).alias("part"))


def learn_lexicon(rows: DataFrame) -> list[str]:
    """The word beginnings that tell toxic texts apart, the shortest that do."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))
    starts = F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(*(F.substring(w, 1, n) for n in TERM_LENGTHS)))))
    texts = rows.dropDuplicates(["text"])
    totals = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return []
    terms = (
        texts.select("label", F.explode(starts).alias("term")).groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") / totals.toxic > MIN_RATIO * (F.col("clean") + 0.5) / totals.clean))
        .orderBy(F.desc("toxic"), F.length("term"), "term").limit(5 * MAX_TERMS).collect()
    )
    lexicon: list[str] = []
    for row in sorted(terms, key=lambda r: len(r.term)):
        if not any(row.term.startswith(x) for x in lexicon):
            lexicon.append(row.term)
    rank = {r.term: k for k, r in enumerate(terms)}
    return sorted(lexicon, key=rank.get)[:MAX_TERMS]


def features(lexicon: list[str]) -> dict[str, Column]:
    """Dense features of ``text`` by name; densities are per word."""
    text, low = F.col("text"), F.lower("text")
    terms = rf"(?<!\p{{L}})(?:{'|'.join(sorted(lexicon))})" if lexicon else r"(?!)"
    count = lambda where, pattern: F.regexp_count(where, F.lit(pattern))
    words = F.greatest(count(text, r"\S+"), F.lit(1))
    hits = count(low, terms)
    near = F.when(hits > 0, count(low, rf"(?<!\p{{L}})(?:{SECOND_PERSON})(?!\p{{L}})(?:\P{{L}}+\p{{L}}+){{0,4}}?\P{{L}}+{terms}")).otherwise(0)
    return {
        "terms": hits.cast("double"),
        "term_density": hits / words,
        "second_person_near": near / words,
        "capitals": count(text, r"\p{Lu}{2,}") / words,
        "shouting": count(text, "[!?]{2,}") / words,
        "disguised": count(text, r"\p{L}[0-9@$*]{1,3}\p{L}") / words,
    }


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``."""
    rows = stored(labelled_rows(docs, labels, "toxic").repartition(8, "text"), "toxicity-labelled")
    lexicon = learn_lexicon(rows.where("part < 2"))
    columns = features(lexicon)
    assemble = VectorAssembler(inputCols=list(columns), outputCol="features")
    known = assemble.transform(stored(rows.select("label", "part", *(c.alias(n) for n, c in columns.items())), "toxicity-features").coalesce(8))
    by_label = {(r.part, r.label) for r in known.where("part > 1").select("part", "label").distinct().collect()}
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if len(by_label) < 4:  # nothing to learn from in one of the parts
        share = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = every.withColumn("score", F.lit(float(share)))
    else:
        trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(known.where("part = 3"))
        raw = vector_to_array("probability")[1].alias("raw")
        curve = IsotonicRegression(featuresCol="raw").fit(trees.transform(known.where("part = 2")).select("label", raw))
        measured = assemble.transform(every.select("doc_id", *(c.alias(n) for n, c in columns.items())))
        scored = curve.transform(trees.transform(measured).select("doc_id", raw)).withColumnRenamed("prediction", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return score(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
