"""Classifier optimum, model persistence and versions, rating regression laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlens.operators.classifier import LabelClassifier
from reviewlens.operators.registry import ModelRegistry
from reviewlens.plans import features, labels, rating
from reviewlens.plans.features import label_features
from reviewlens.plans.staging import stage_reviews
from reviewlens.session import scratch_path


def _newton(X, y, C):
    """Brute-force solution: dense Newton on C * sum(log loss) + 1/2 ||w||^2, intercept last."""
    d = X.shape[1] - 1
    w = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X @ w)))
        g = C * X.T @ (p - y)
        g[:d] += w[:d]
        H = C * (X.T * (p * (1 - p))) @ X
        H[np.arange(d), np.arange(d)] += 1
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_classifier_reaches_the_optimum(spark, tiny):
    staged = stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet"))
    feats = label_features(staged, 5).select("label", "features").filter(F.col("label").isNotNull()).cache()
    rows = feats.collect()
    X = np.zeros((len(rows), 1001))
    for i, r in enumerate(rows):
        X[i, r.features.indices] = r.features.values
    X[:, 1000] = 1.0
    y = np.array([r.label for r in rows], float)
    want = _newton(X, y, 10.0)
    model = LabelClassifier(featuresCol="features", labelCol="label", C=10.0).fit(feats)
    got = np.append(model.coefficients[0], model.intercepts[0])
    assert np.allclose(got, want, atol=1e-8)
    objective, n = model.training_objective(feats)
    m = X @ want
    assert n == len(rows)
    assert math.isclose(objective, 10.0 * np.sum(np.logaddexp(0, m) - y * m) + 0.5 * want[:1000] @ want[:1000],
                        rel_tol=1e-9)


def test_multiclass_labels_keep_their_values(spark):
    # Made-up separable data: the label (2, 4 or 6) is encoded in the first three features.
    rows = []
    rng = np.random.default_rng(3)
    for i in range(300):
        k = int(rng.integers(1, 4))
        rows.append((k * 2, Vectors.dense([float(k == 1), float(k == 2), float(k == 3)] + list(rng.normal(size=2) * 0.1))))
    df = spark.createDataFrame(rows, ["label", "features"])
    model = LabelClassifier(C=10.0).fit(df)
    preds = {r.prediction for r in model.transform(df).select("prediction").collect()}
    assert preds <= {2.0, 4.0, 6.0} and len(preds) == 3


def _made_up_rows(spark, classes, n=400):
    """Made-up noisy data: every class prefers its own feature; folds 0 to 4."""
    rng = np.random.default_rng(5)
    y = rng.integers(0, classes, n)
    X = rng.normal(size=(n, 6))
    X[np.arange(n), y] += 1.0
    rows = [(int(k), i % 5, Vectors.dense(x.tolist())) for i, (k, x) in enumerate(zip(y, X))]
    return spark.createDataFrame(rows, ["label", "fold", "features"]), X, y


def _calls(monkeypatch, name):
    """Arguments of every call to a function of the solver from now on."""
    from reviewlens.operators import newton

    real, calls = getattr(newton, name), []
    monkeypatch.setattr(newton, name, lambda *args: calls.append(args) or real(*args))
    return calls


def test_several_classes_need_few_hessians(spark, monkeypatch):
    df, X, y = _made_up_rows(spark, 3)
    hessians = _calls(monkeypatch, "tree_sum")
    model = LabelClassifier(C=10.0).fit(df)
    assert 1 <= len(hessians) <= 3
    W, b = np.array(model.coefficients), np.array(model.intercepts)
    p = np.exp(X @ W.T + b)
    slope = p / p.sum(axis=1, keepdims=True) - np.eye(3)[y]
    assert np.allclose(10.0 * slope.T @ X + W, 0.0, atol=1e-5) and np.allclose(slope.sum(axis=0), 0.0, atol=1e-6)


def test_vectors_reach_the_solver_as_stored(spark, monkeypatch):
    # Sparse and dense vectors, zeros among them, from made-up rows.
    df, X, y = _made_up_rows(spark, 2)
    X = np.where(np.abs(X) < 0.3, 0.0, X)
    vectors = [Vectors.dense(x.tolist()) if i % 3 else Vectors.sparse(6, np.flatnonzero(x).tolist(), x[x != 0].tolist()) for i, x in enumerate(X)]
    df = spark.createDataFrame([(int(k), v) for k, v in zip(y, vectors)], ["label", "features"])
    packed = _calls(monkeypatch, "cached_for_passes")
    model = LabelClassifier(C=10.0).fit(df)
    want = _newton(np.column_stack([X, np.ones(len(X))]), y, 10.0)
    assert np.allclose([*model.coefficients[0], *model.intercepts], want, atol=1e-7)
    assert "lambdafunction" not in packed[0][0]._jdf.queryExecution().optimizedPlan().toString()


def test_hessians_are_the_same_by_either_product(monkeypatch):
    from reviewlens.operators import newton

    rng = np.random.default_rng(8)
    X = rng.normal(size=(50, 9)) * (rng.random((50, 9)) < 0.6)
    X[:, 8] = 1.0
    row, idx = np.nonzero(X)
    rows = newton.Rows(np.zeros(50, int), np.full(50, -1), np.bincount(row), idx, X[row, idx])
    monkeypatch.setattr(newton, "_read_rows", lambda batches: iter([rows]))
    for w in (rng.normal(size=(1, 9)), rng.normal(size=(3, 9))):
        sums = []
        for gain in (0, 1e9):
            monkeypatch.setattr(newton, "DENSE_GAIN", gain)
            sums.append(np.frombuffer(next(newton._hessians(iter([]), w))["terms"][0].as_py()))
        assert np.allclose(*sums, atol=1e-12)
        if len(w) == 1:
            p = 1 / (1 + np.exp(-(X @ w[0])))
            assert np.allclose(sums[0], ((X.T * (p * (1 - p))) @ X)[np.triu_indices(9)], atol=1e-12)


def test_fits_without_folds_equal_separate_fits(spark):
    df, _, _ = _made_up_rows(spark, 2)
    # A third label that only fold 4 holds: the fit without this fold never sees it.
    df = df.withColumn("label", F.when((F.col("fold") == 4) & (F.col("label") == 1), 7).otherwise(F.col("label"))).cache()
    models = LabelClassifier().fit_without_folds(df, "fold", 5, [0.1, 10.0])
    assert len(models) == 10
    for (C, part), model in models.items():
        if part in (0, 4):
            alone = LabelClassifier(C=C).fit(df.filter(F.col("fold") != part))
            assert (model.classes, model.training_rows, model.getC()) == (alone.classes, alone.training_rows, C)
            assert np.allclose(model.coefficients, alone.coefficients, atol=1e-7)
            assert np.allclose(model.intercepts, alone.intercepts, atol=1e-7)


@pytest.mark.parametrize("job", [lambda staged: labels.cross_validate(staged, [0.1, 10.0]), labels.find_suspect_labels],
                         ids=["cross_validate", "find_suspect_labels"])
def test_held_out_folds_share_their_passes(spark, monkeypatch, job):
    # Made-up reviews.
    rows = [(i, i % 2, None, ("good " if i % 2 else "bad ") + "thing" * (i % 3), "") for i in range(40)]
    staged = spark.createDataFrame(rows, "id long, label int, vote float, reviewText string, summary string")
    tables_of_rows = _calls(monkeypatch, "cached_for_passes")
    job(staged)
    assert len(tables_of_rows) == 1


def test_one_class_is_rejected(spark):
    df = spark.createDataFrame([(1, Vectors.dense([1.0])), (1, Vectors.dense([0.0])), (None, Vectors.dense([2.0]))],
                               ["label", "features"])
    with pytest.raises(ValueError, match="two distinct"):
        LabelClassifier().fit(df)


def test_versions_are_numbered_and_kept(spark, tiny):
    registry = ModelRegistry(spark, scratch_path(spark, "models"))
    staged = stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet"))
    first = labels.fit_classifier(staged, C=10.0, seed=43)
    assert registry.register(first, "m") == 1
    assert registry.register(labels.fit_classifier(staged, C=1.0, seed=7), "m") == 2
    assert registry.versions("m") == [1, 2]
    listing = labels.version_listing(registry, "m")
    assert [(r[1], r[2], r[3]) for r in listing] == [(1, 10.0, 43), (2, 1.0, 7)]
    scoring = stage_reviews(spark.read.parquet(f"{tiny}/unlabeled_reviews.parquet"))
    before = sorted(labels.score(first, scoring).collect(), key=repr)
    after = sorted(labels.score(registry.load("m", 1, spark=spark.newSession()), scoring).collect(), key=repr)
    assert before == after


def test_rating_chain_laws(spark, tiny):
    rated = spark.read.parquet(f"{tiny}/rated_reviews.parquet")
    model = rating.fit_rating_model(rated)
    path = scratch_path(spark, "rating")
    rating.save_model(model, path)
    loaded = PipelineModel.load(path)
    unrated = spark.read.parquet(f"{tiny}/unrated_reviews.parquet")
    a = model.transform(unrated).select("reviewText", "summary", "prediction").collect()
    b = loaded.transform(unrated).select("prediction").collect()
    assert len(a) == unrated.count()
    assert all(math.isfinite(r.prediction) for r in a)
    assert [r.prediction for r in a] == [r.prediction for r in b]
    fit = rating.linear_regression_fit(spark, tiny).first()
    assert fit.train_mse <= fit.baseline_mse


def test_rating_fit_needs_targets(spark, tiny):
    rated = spark.read.parquet(f"{tiny}/rated_reviews.parquet").withColumn("overall", F.lit(None).cast("float"))
    with pytest.raises(ValueError, match="no row has a rating"):
        rating.fit_rating_model(rated)


def test_custom_stage_survives_save_and_load(spark, tiny):
    got = sorted(features.custom_transform_stage(spark, tiny).collect(), key=repr)
    src = spark.read.parquet(f"{tiny}/labeled_reviews.parquet")
    want = src.select("id", F.concat_ws(" ", F.coalesce("reviewText", F.lit("")),
                                        F.coalesce("summary", F.lit(""))).alias("reviewText_summary"))
    assert got == sorted(want.collect(), key=repr)


def test_probabilities_agree_with_classes(spark, tiny):
    staged = stage_reviews(spark.read.parquet(f"{tiny}/labeled_reviews.parquet"))
    model = labels.fit_classifier(staged)
    clf = labels.classifier_stage(model)
    feats = model.stages[0].transform(staged)
    rows = clf.with_probabilities(clf.transform(feats)).select("prediction", "probability").collect()
    for r in rows:
        assert math.isclose(sum(r.probability), 1.0)
        assert r.prediction == float(clf.classes[1] if r.probability[1] > 0.5 else clf.classes[0])
    calib = labels.label_model_calibration(spark, tiny).collect()
    assert sum(r.rows for r in calib) > 0 and all(0 <= r.bin < 10 for r in calib)


def testtree_sum_over_many_partitions(spark):
    import numpy as np
    import pandas as pd

    from reviewlens.operators.newton import tree_sum

    def payloads(batches):
        for pdf in batches:
            for i in pdf["id"]:
                yield pd.DataFrame({"terms": [np.full(7, float(i)).tobytes()]})

    partials = spark.range(50).repartition(50).mapInPandas(payloads, "terms binary")
    total = tree_sum(partials, 50)
    assert np.array_equal(total, np.full(7, float(sum(range(50)))))
