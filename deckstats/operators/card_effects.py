"""What each card is worth by itself, given the other cards and the strength gap.

The natural log of side 1's odds of winning is modelled as a constant, plus a weight
times the strength gap, plus the effects of side 1's cards, minus those of side 2's.
The parameters minimise the surprise at all outcomes plus half the sum of their
squares, which has one minimum. It is found by Newton's method. In each step every
task adds up its own matches' share of the slope and the curvature; what is left for
the driver is one small system of equations, since there are only 256 card codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstats.operators.cards import with_cards
from deckstats.sources.store import write_new_table
from deckstats.sources.workspace import new_table_path

CODES = 256
#: The parameters in order: one effect per card code, the weight of the strength gap, the constant.
SIZE = CODES + 2


def card_differences(matches: DataFrame) -> DataFrame:
    """won, gap, and the card codes that only side 1 (``plus``) or only side 2 (``minus``) holds.

    Matches without finite strengths or without eight card codes on either side are left out.
    """
    one_side = lambda df, n: with_cards(df.withColumn("deck", F.col(f"player{n}.deck.cards"))).withColumnRenamed("cards", f"cards{n}")
    gap = F.col("player1.deck.strength") - F.col("player2.deck.strength")
    number = lambda cards: F.transform(cards, lambda c: F.conv(c, 16, 10).cast("int"))
    return one_side(one_side(matches, 1), 2).select(
        (F.col("crown1") > F.col("crown2")).alias("won"), gap.alias("gap"), F.col("player1.deck.strength").alias("s1"),
        F.col("player2.deck.strength").alias("s2"), F.array_union("cards1", "cards2").alias("cards"),
        number(F.array_except("cards1", "cards2")).alias("plus"), number(F.array_except("cards2", "cards1")).alias("minus"),
    ).where("abs(s1) < double('Infinity') AND abs(s2) < double('Infinity')").drop("s1", "s2")


def _design(batch: pd.DataFrame) -> np.ndarray:
    x = np.zeros((len(batch), SIZE))
    for column, value in (("plus", 1), ("minus", -1)):
        rows = np.repeat(np.arange(len(batch)), batch[column].map(len))
        x[rows, np.concatenate([np.zeros(0, int), *batch[column]]).astype(int)] = value
    x[:, -2], x[:, -1] = batch["gap"], 1
    return x


def _objective(differences: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised surprise with these parameters, its slope and its curvature."""

    def added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # the slope is the last column but one, the surprise stands in the corner behind it
        total = np.zeros((SIZE + 1, SIZE + 1))
        for batch in batches:
            x, won = _design(batch), batch["won"].to_numpy(float)
            odds = x @ at
            chance = 0.5 * (1 + np.tanh(odds / 2))
            total[:SIZE, :SIZE] += (x * (chance * (1 - chance))[:, None]).T @ x
            total[:SIZE, SIZE] += x.T @ (chance - won)
            total[SIZE, SIZE] += np.logaddexp(0, np.where(won > 0, -odds, odds)).sum()
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    total = np.zeros((SIZE + 1, SIZE + 1))
    for row in differences.mapInPandas(added_up, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[row.i, row.j] = row.value
    return total[SIZE, SIZE] + at @ at / 2, total[:SIZE, SIZE] + at, total[:SIZE, :SIZE] + np.eye(SIZE)


def fit(differences: DataFrame, tolerance: float = 1e-10) -> np.ndarray:
    """The parameters at the minimum. A step that leads uphill is halved until it doesn't."""
    at = np.zeros(SIZE)
    value, slope, curvature = _objective(differences, at)
    while True:
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < tolerance:
            return at - step
        while True:
            found = _objective(differences, at - step)
            if found[0] <= value + 1e-9 * abs(value) or np.abs(step).max() < tolerance:
                break
            step = step / 2
        at, (value, slope, curvature) = at - step, found


def card_win_effects(matches: DataFrame) -> DataFrame:
    """card, odds_factor (what it multiplies the odds of winning by) and matches in which only one side holds it."""
    spark = matches.sparkSession
    differences = spark.read.parquet(write_new_table(card_differences(matches), new_table_path(spark, "card-differences")))
    effects = fit(differences)
    factors = F.array(*[F.lit(float(x)) for x in np.exp(effects[:CODES])])
    one_side = F.exists(F.concat("plus", "minus"), lambda c: c == F.col("number"))
    held = differences.select("plus", "minus", F.explode("cards").alias("card")).withColumn("number", F.conv("card", 16, 10).cast("int"))
    return held.groupBy("card", "number").agg(F.count_if(one_side).alias("matches")).select(
        "card", F.get(factors, F.col("number")).alias("odds_factor"), "matches")
