"""The win model beats the base rate on held-out sides; the rating ranks decks consistently."""

import math

from pyspark.sql import functions as F

from deckstats.plans import cleaning, models


def test_win_model_beats_base_rate(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    cleaning.clean_battle_lines(spark, path).count()
    matches = models.archive_matches(spark, path)
    features = models.side_features(matches)
    model, log_loss, accuracy = models.fit_win_model(features)
    # every match has one winner, so a constant guess is right about half the time
    assert accuracy >= 0.5
    assert log_loss < math.log(2)
    assert model.coefficients[2] > 0  # draws count for side 2, so side 2 wins more often
    out = models.win_predictor(matches)
    assert out.agg(F.sum("uses")).first()[0] == 2 * matches.count()


def test_adjusted_ranking_is_a_ranking(spark, data_dir):
    out = models.deck_strength_adjusted_ranking(spark, f"{data_dir}/sf0.001").collect()
    ranks = [r.rank for r in out]
    assert sorted(ranks) == list(range(1, len(out) + 1))
    by_rank = sorted(out, key=lambda r: r.rank)
    assert all(a.rating >= b.rating for a, b in zip(by_rank, by_rank[1:]))
    assert all(r.games >= 10 for r in out)
