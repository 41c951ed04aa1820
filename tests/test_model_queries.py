"""What the model queries return: one row per input row, equal results on every way to one model, figures recomputed."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.plans import labels, rating, streams
from reviewlens.plans.features import rating_features
from reviewlens.operators.vectors import with_vector_arrays
from reviewlens.plans.staging import stage_reviews


def pairs(df, *columns) -> list:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def predicted_labels(spark, tiny):
    return pairs(labels.predict_labels(spark, tiny), "id", "prediction")


@pytest.fixture(scope="module")
def staged(spark, tiny):
    return stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet")).cache()


def test_predicted_labels_cover_all_rows(spark, tiny, predicted_labels):
    ids = spark.read.parquet(f"{tiny}/unlabeled_reviews.parquet").select("id").collect()
    assert Counter(i for i, _ in predicted_labels) == Counter(r.id for r in ids)
    assert {p for _, p in predicted_labels} <= {0.0, 1.0}


@pytest.mark.parametrize("query, prediction", [
    (labels.chain_fit, "prediction"),
    (labels.classifier_model_roundtrip, "prediction_saved"),
    (labels.classifier_model_roundtrip, "prediction_loaded"),
    (labels.compare_model_versions, "prediction_v1"),
    (streams.stream_predict_labels, "prediction"),
])
def test_every_way_to_the_classifier_predicts_the_same(spark, tiny, predicted_labels, query, prediction):
    assert pairs(query(spark, tiny), "id", prediction) == predicted_labels


def test_trained_version_scores_its_training_rows(spark, tiny, staged):
    want = labels.score(labels.fit_classifier(staged), staged, keep=("id", "label"))
    assert pairs(labels.train_classifier(spark, tiny), "id", "label", "prediction") == pairs(want, "id", "label", "prediction")


def test_classifier_weights_and_parameters(spark, tiny, staged):
    n = staged.where("label IS NOT NULL").count()
    fitted = labels.classifier_stage(labels.fit_classifier(staged))
    table = {r.idx: r[1] for r in labels.logistic_regression_fit(spark, tiny).collect()}
    assert np.allclose([table[i] for i in range(-1, 1000)], [fitted.intercepts[0], *fitted.coefficients[0]], atol=1e-8)
    params = labels.fit_with_params(spark, tiny).first()
    assert (params.c, params.seed, params.rows_used) == (1.0, 7, n) and 0 < params.objective < n * math.log(2)
    versions = pairs(labels.model_version_registry(spark, tiny), "version", "c", "seed", "training_rows")
    assert versions == [(1, 10.0, 43, n), (2, 1.0, 7, n)]


def test_label_evaluation_is_recomputed(spark, tiny, staged):
    rows = staged.where("id IS NOT NULL AND label IS NOT NULL")
    train, test = rows.where("pmod(id, 5) <> 0"), rows.where("pmod(id, 5) = 0")
    majority = Counter(r.label for r in train.collect()).most_common(1)[0][0]
    scored = labels.score(labels.fit_classifier(train), test, keep=("label",)).collect()
    got = labels.evaluate_label_model(spark, tiny).first()
    assert (got.train_rows, got.test_rows) == (train.count(), len(scored))
    assert math.isclose(got.accuracy, sum(r.prediction == r.label for r in scored) / len(scored))
    assert math.isclose(got.majority_accuracy, sum(r.label == majority for r in scored) / len(scored))


@pytest.mark.parametrize("query, target, classes", [
    (labels.classifier_with_vote_feature, "label", {0.0, 1.0}),
    (labels.multiclass_rating_classifier, "overall", {1.0, 2.0, 3.0, 4.0, 5.0}),
])
def test_other_classifiers_beat_the_majority_on_their_rows(spark, tiny, query, target, classes):
    rows = query(spark, tiny).collect()
    known = Counter(r[target] for r in rows if r[target] is not None)
    assert {r.prediction for r in rows} <= classes
    assert sum(r[target] == r.prediction for r in rows) >= max(known.values())


def test_rating_predictions_agree(spark, tiny):
    key = ("reviewerID", "asin", "prediction")
    got = pairs(rating.predict_ratings(spark, tiny), *key)
    assert len(got) == spark.read.parquet(f"{tiny}/unrated_reviews.parquet").count()
    both = rating.rating_model_roundtrip(spark, tiny).collect()
    assert all(r.prediction_saved == r.prediction_loaded for r in both)
    saved = sorted(((r.reviewerID, r.asin, r.prediction_saved) for r in both), key=repr)
    streamed = pairs(streams.stream_predict_ratings(spark, tiny), *key)
    for other in (saved, streamed):
        assert [r[:2] for r in other] == [r[:2] for r in got]
        assert np.allclose(sorted(r[2] for r in other), sorted(r[2] for r in got), atol=1e-3)


def test_rating_coefficients_give_the_predictions(spark, tiny):
    weights = {r.idx: r[1] for r in rating.rating_model_coefficients(spark, tiny).collect()}
    assert set(weights) == set(range(-1, 5000))
    rated = spark.read.parquet(f"{tiny}/rated_reviews.parquet")
    vectors = with_vector_arrays(rating_features(rated, 5).select("norm_features"), "norm_features").collect()
    want = sorted(weights[-1] + sum(weights[i] * v for i, v in zip(r.indices, r["values"])) for r in vectors)
    assert np.allclose(sorted(r.prediction for r in rating.train_rating_model(spark, tiny).collect()), want, atol=1e-3)


def test_rating_evaluation_is_recomputed(spark, tiny):
    rated = rating.with_target(spark.read.parquet(f"{tiny}/rated_reviews.parquet")).where("unixReviewTime IS NOT NULL")
    old = F.unix_seconds("unixReviewTime") < rating.TRAIN_CUTOFF_EPOCH_SECONDS
    before, after = ([r.overall for r in rated.where(c).collect()] for c in (old, ~old))
    got = rating.evaluate_rating_model(spark, tiny).first()
    assert (got.train_rows, got.test_rows) == (len(before), len(after))
    assert math.isclose(got.baseline_rmse, math.sqrt(np.mean((np.array(after) - np.mean(before)) ** 2)), rel_tol=1e-9)
    products = rating.rating_error_by_product(spark, tiny).collect()
    assert sum(r.reviews for r in products) == len(after)
    assert sum(r.reviews * r.mean_absolute_error for r in products) / len(after) <= got.rmse * (1 + 1e-3)
