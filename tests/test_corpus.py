"""Approximate corpus statistics against exact answers."""

from __future__ import annotations

import math

from reviewlens.plans import corpus, features
from reviewlens.plans.staging import etl_reviews


def test_vocabulary_estimate_within_five_percent(spark, small, duck_small):
    estimate = corpus.approx_vocabulary_size(spark, small).first()["distinct_tokens_estimate"]
    exact = duck_small.execute(
        f"SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM ({features.UNICODE_TOKENS_FILTERED_SQL}))"
    ).fetchall()[0][0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_vote_quantiles_have_the_right_rank(spark, small):
    votes = sorted(v for (v,) in etl_reviews(spark, small).select("vote").collect()
                   if v is not None and not math.isnan(v))
    n = len(votes)
    got = {r.q: r.vote for r in corpus.approx_vote_quantiles(spark, small).collect()}
    assert set(got) == set(corpus.QUANTILES)
    for q, value in got.items():
        ranks = [i + 1 for i, v in enumerate(votes) if v == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n
