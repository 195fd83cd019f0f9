"""Models of winning beyond raw ratios.

* A logistic model of the chance that a side wins from its strength gap to the
  opponent, the clan trophy gap and the side it plays (draws go to side 2).
* A deck rating iterated over the weeks in time order: each week every deck's
  rating moves by how much it won beyond what the strength-gap model and the
  current ratings predicted, damped by its number of games that week.

Both are fitted with Spark ML over all matches, and the rating update is a
join and an aggregation per week, so the work spreads over the cluster; only
the model coefficients and the list of weeks reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstats.functions import dates as D
from deckstats.operators.matches import deck_participations
from deckstats.operators.ranking import rank_all
from deckstats.plans.statistics import archive_matches
from deckstats.sources.store import write_new_table
from deckstats.sources.workspace import new_table_path

FEATURES = ("delta", "trophy_gap", "side2")


def side_features(matches: DataFrame) -> DataFrame:
    """One row per side: deck, strength gap, trophy gap (in thousands), side-2 flag, label."""
    uses = deck_participations(matches, keep=("date",), with_opponent=True)
    return uses.select(
        "date", "deck", "opponent", "side", "won",
        F.col("delta"),
        ((F.col("clan") - F.col("opponent_clan")) / F.lit(1000.0)).alias("trophy_gap"),
        (F.col("side") == 2).cast("double").alias("side2"),
        F.col("won").cast("double").alias("label"),
        F.xxhash64("date", F.least("deck", "opponent"), F.greatest("deck", "opponent")).alias("match"),
    )


def fit_win_model(features: DataFrame, columns=FEATURES):
    """Logistic model fitted on 80% of the matches, both sides of each; returns (model, held-out log loss, accuracy)."""
    assembled = VectorAssembler(inputCols=list(columns), outputCol="features").transform(features)
    held_out = F.pmod("match", F.lit(5)) == 0
    train, test = assembled.where(~held_out), assembled.where(held_out)
    model = LogisticRegression(maxIter=50, regParam=0.0).fit(train)
    scored = model.transform(test).withColumn("_p", vector_to_array("probability")[1])
    p = F.least(F.greatest(F.col("_p"), F.lit(1e-12)), F.lit(1 - 1e-12))
    log_loss = -(F.col("label") * F.log(p) + (F.lit(1.0) - F.col("label")) * F.log(F.lit(1.0) - p))
    quality = scored.agg(F.avg(log_loss).alias("log_loss"),
                         F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return model, quality["log_loss"], quality["acc"]


def win_probability(features: DataFrame, model, columns=FEATURES) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(columns), outputCol="features").transform(features)
    scored = model.transform(assembled)
    return scored.withColumn("p_win", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def win_predictor(matches: DataFrame) -> DataFrame:
    """Observed and predicted win rate per whole strength-gap bucket, with the model."""
    features = side_features(matches)
    model, log_loss, accuracy = fit_win_model(features)
    scored = win_probability(features, model)
    coef = model.coefficients.toArray().tolist()
    per_bucket = scored.groupBy(F.floor("delta").cast("bigint").alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("uses"),
        F.avg("label").alias("win_rate"),
        F.avg("p_win").alias("predicted_win_rate"))
    return per_bucket.select(
        "gap_bucket", "uses", "win_rate", "predicted_win_rate",
        F.lit(coef[0]).alias("strength_coef"), F.lit(coef[1]).alias("trophy_coef"),
        F.lit(coef[2]).alias("side2_coef"), F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(log_loss)).alias("holdout_log_loss"),
        F.lit(float(accuracy)).alias("holdout_accuracy"))


def win_predictor_strength_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return win_predictor(archive_matches(spark, tables_dir))


def strength_adjusted_ratings(matches: DataFrame, step: float = 1.0, damping: float = 10.0,
                              min_games: int = 10) -> DataFrame:
    """Ranked deck ratings: wins beyond the strength-gap prediction, iterated week by week."""
    spark = matches.sparkSession
    features = side_features(matches)
    gap_model, _, _ = fit_win_model(features, ("delta", "side2"))
    scored = win_probability(features, gap_model, ("delta", "side2"))
    base_logit = F.log(F.col("p_win") / (F.lit(1.0) - F.col("p_win")))
    day = D.utc_day(D.match_time(F.col("date")))
    # Stored partitioned by week, so each step of the walk reads only its week.
    path = write_new_table(
        scored.select("deck", "opponent", "label", "won", "p_win",
                      D.week_start(day).alias("week"), base_logit.alias("base")),
        new_table_path(spark, "rating-uses"), partition_by=("week",))
    uses = spark.read.parquet(path)

    weeks = [r.week for r in uses.filter(F.col("week").isNotNull())
             .select("week").distinct().orderBy("week").collect()]
    ratings = spark.createDataFrame([], "deck string, rating double")
    for week in weeks:
        this = uses.filter(F.col("week") == F.lit(week))
        own = ratings.withColumnRenamed("rating", "r_own")
        opp = ratings.select(F.col("deck").alias("opponent"), F.col("rating").alias("r_opp"))
        rated = this.join(own, "deck", "left").join(opp, "opponent", "left")
        logit = F.col("base") + F.coalesce(F.col("r_own"), F.lit(0.0)) - F.coalesce(F.col("r_opp"), F.lit(0.0))
        surprise = rated.groupBy("deck").agg(
            F.sum(F.col("label") - F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("excess"),
            F.count(F.lit(1)).alias("n"))
        moved = ratings.join(surprise, "deck", "full_outer").select(
            "deck",
            (F.coalesce(F.col("rating"), F.lit(0.0))
             + F.lit(step) * F.coalesce(F.col("excess"), F.lit(0.0))
             / (F.coalesce(F.col("n"), F.lit(0)) + F.lit(damping))).alias("rating"))
        ratings = moved.checkpoint(eager=True)

    totals = uses.groupBy("deck").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("victories"),
        F.sum("p_win").alias("expected_wins"))
    table = totals.join(ratings, "deck", "left").fillna(0.0, ["rating"]).filter(
        F.col("games") >= min_games)
    ranked = rank_all(table, [F.col("rating").desc(), F.col("deck").desc()])
    return ranked.select(
        "rank", "deck", "rating", "games", "victories",
        "expected_wins", (F.col("victories") - F.col("expected_wins")).alias("wins_above_expected"))


def deck_strength_adjusted_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strength_adjusted_ratings(archive_matches(spark, tables_dir))
