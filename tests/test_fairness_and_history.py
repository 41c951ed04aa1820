"""Fair ratings, review history and suspect labels against direct computations on one machine."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators.classifier import LabelClassifier
from reviewlens.plans import fair_ratings, history, labels
from reviewlens.plans.features import label_features
from reviewlens.plans.staging import stage_reviews

RATED = "asin string, reviewerID string, overall float"


def solved(rows: list[tuple], penalty: float) -> dict[str, float]:
    """Fair ratings from the dense normal equations."""
    rows = [r for r in rows if None not in r and math.isfinite(r[2])]
    products, reviewers = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(products) + len(reviewers)))
    for i, (asin, reviewer, _) in enumerate(rows):
        design[i, products[asin]] = design[i, len(products) + reviewers[reviewer]] = 1
    system = design.T @ design + penalty * np.eye(design.shape[1])
    offsets = np.linalg.solve(system, design.T @ (np.array([r[2] for r in rows]) - mean))
    return {asin: mean + offsets[i] for asin, i in products.items()}


@pytest.mark.parametrize("penalty", [1.0, 0.1])
def test_fair_ratings_solve_the_least_squares_problem(spark, tiny, penalty):
    rated = spark.read.parquet(f"{tiny}/rated_reviews.parquet")
    rows = [tuple(r) for r in rated.select("asin", "reviewerID", "overall").collect()]
    rows += [("P1", "R1", 5.0), ("P1", "R1", 5.0), ("P1", "R2", 1.0), ("P2", "R2", 1.0), ("P2", "R1", float("nan")), ("P3", "R1", float("inf"))]
    got = {r.asin: r for r in fair_ratings.rate_fairly(spark.createDataFrame(rows, RATED), penalty).collect()}
    want = solved(rows, penalty)
    assert got.keys() == want.keys()
    assert all(abs(got[a].fair_rating - want[a]) < 1e-4 for a in want)
    assert (got["P1"].reviews, got["P1"].mean_rating) == (3, pytest.approx(11 / 3))


def test_fair_ratings_of_equal_and_missing_ratings(spark):
    equal = spark.createDataFrame([(f"P{i % 4}", f"R{i % 3}", 4.0) for i in range(20)], RATED)
    assert {r.fair_rating for r in fair_ratings.rate_fairly(equal).collect()} == {4.0}
    assert fair_ratings.rate_fairly(spark.createDataFrame([(None, "R", 4.0), ("P", "R", None)], RATED)).count() == 0


def test_history_holds_only_earlier_reviews(spark, tiny):
    got = history.train_rating_with_history(spark, tiny).collect()
    rated = spark.read.parquet(f"{tiny}/rated_reviews.parquet").collect()
    earlier = {key: defaultdict(list) for key in ("asin", "reviewerID")}
    for r in rated:
        if r.unixReviewTime is not None and r.overall is not None and math.isfinite(r.overall):
            for key, of_key in earlier.items():
                of_key[r[key]].append((r.unixReviewTime, r.overall))

    def past(r, key) -> tuple:
        found = [o for t, o in earlier[key][r[key]] if t < r.unixReviewTime] if r[key] is not None and r.unixReviewTime else []
        return len(found), round(float(np.mean(found)), 9) if found else None

    want = [(r.asin, r.reviewerID, r.unixReviewTime, r.overall, *past(r, "asin"), *past(r, "reviewerID")) for r in rated]
    rounded = lambda x: None if x is None else round(x, 9)
    have = [(*r[:4], r.product_reviews, rounded(r.product_mean), r.reviewer_reviews, rounded(r.reviewer_mean)) for r in got]
    assert sorted(have, key=repr) == sorted(want, key=repr)

    assert all(math.isfinite(r.prediction) for r in got)
    known = [(r.overall, r.prediction) for r in got if r.overall is not None]
    stars, predicted = map(np.array, zip(*known))
    assert np.mean((stars - predicted) ** 2) <= np.var(stars)


def test_history_across_days_and_instants(spark):
    at = lambda day, second: datetime.datetime(2015, 3, day, 0, 0, second)
    rows = [("P", "A", at(1, 5), 1.0), ("P", "B", at(1, 5), 3.0), ("P", "A", at(1, 6), None), ("P", None, at(2, 0), 5.0), ("P", "A", None, 2.0)]
    table = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime timestamp, overall float")
    found = history.with_history(table).orderBy(F.asc_nulls_last("unixReviewTime"), "reviewerID").collect()
    assert [(r.product_reviews, r.product_mean) for r in found] == [(0, None), (0, None), (2, 2.0), (2, 2.0), (0, None)]
    assert [(r.reviewer_reviews, r.reviewer_mean) for r in found] == [(0, None), (0, None), (1, 1.0), (0, None), (0, None)]


def test_suspect_labels_are_judged_by_other_folds(spark, tiny):
    staged = stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet"))
    got = {(r.id, r.label): r for r in labels.suspect_labels(spark, tiny).collect()}
    data = label_features(staged.where("id IS NOT NULL AND label IS NOT NULL"), 5).select("id", "label", "features").cache()
    want = {}
    for part in range(5):
        model = LabelClassifier(C=10.0).fit(data.where(F.pmod("id", F.lit(5)) != part))
        for r in data.where(F.pmod("id", F.lit(5)) == part).collect():
            margin = r.features.dot(np.array(model.coefficients[0])) + model.intercepts[0]
            own = 1 / (1 + math.exp(-margin if r.label == model.classes[1] else margin))
            if own < 0.5:
                want[r.id, r.label] = min(own, want.get((r.id, r.label), 1))
    assert got.keys() == want.keys() and want
    assert all(got[k].own_probability == pytest.approx(p, rel=1e-6) and got[k].suggested_label == 1 - k[1] for k, p in want.items())

    exchanged = labels.find_suspect_labels(staged.withColumn("label", 1 - F.col("label"))).collect()
    assert {(r.id, 1 - r.label) for r in exchanged} == got.keys()
    assert all(r.own_probability == pytest.approx(got[r.id, 1 - r.label].own_probability, rel=1e-6) for r in exchanged)
