"""The label classifier: train versions on the staged table, score staged tables.

Training fits the label-path chain (text steps, then the classifier) on staged
rows with a label; repeated rows count each time. Each training run saves a new
numbered version under a model name and records ``C`` and the seed on it.
Scoring loads a chosen version and needs only ``reviewText`` and ``summary``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.chains import LABEL_WIDTH, label_chain
from reviewlens.operators.classifier import LabelClassifier, LabelClassifierModel
from reviewlens.operators.linear import coefficient_table
from reviewlens.operators.registry import ModelRegistry
from reviewlens.plans import tables
from reviewlens.plans.features import assemble_vote_features, label_features
from reviewlens.plans.staging import stage_reviews
from reviewlens.session import scratch_path
from reviewlens.sources.files import read_keyed_predictions, read_staged, write_csv_counted

DEFAULT_C = 10.0
DEFAULT_SEED = 43


def fit_classifier(staged: DataFrame, C: float = DEFAULT_C, seed: int = DEFAULT_SEED,
                   width: int = LABEL_WIDTH, label_col: str = "label") -> PipelineModel:
    """Fit text steps and classifier as one chain on rows with a label."""
    return label_chain(C=C, seed=seed, width=width, label_col=label_col).fit(tables.spread(staged))


def classifier_stage(model: PipelineModel) -> LabelClassifierModel:
    return model.stages[-1]


def score(model: PipelineModel, staged: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``keep`` columns plus ``prediction`` (the class as a double) for every row."""
    return model.transform(tables.spread(staged)).select(*keep, "prediction")


def train(spark: SparkSession, staged_path: str, model_name: str, C: float = DEFAULT_C,
          seed: int = DEFAULT_SEED, registry_root: str | None = None) -> int:
    """Entry point: fit on the staged table at ``staged_path`` and save the next version of ``model_name``.

    Rejects input with fewer than two label values. Returns the new version.
    """
    model = fit_classifier(read_staged(spark, staged_path), C, seed)
    return ModelRegistry(spark, registry_root).register(model, model_name)


def predict(spark: SparkSession, staged_path: str, output_path: str, model_name: str, version: int,
            registry_root: str | None = None) -> int:
    """Entry point: score a staged table with one version; write ``id,prediction`` CSV; return the row count."""
    model = ModelRegistry(spark, registry_root).load(model_name, version)
    scored = score(model, read_staged(spark, staged_path))
    return write_csv_counted(scored, output_path, ["id", "prediction"])


LEAST_PROBABILITY = 1e-15


def fold_features(staged: DataFrame, folds: int, *keep: str) -> DataFrame:
    """A stored table of ``keep``, ``label``, ``fold`` (``id`` modulo ``folds``) and text features of the rows with id and label."""
    usable = staged.filter(F.col("id").isNotNull() & F.col("label").isNotNull())
    fold = F.pmod(F.col("id"), F.lit(folds)).alias("fold")
    return tables.stored(label_features(tables.spread(usable), 5).select(*keep, "label", "features", fold), "fold-features", "fold")


def own_probability(model: LabelClassifierModel) -> Column:
    """The entry of ``probability`` that belongs to the row's ``label``; 0 for a label that the fit has not seen."""
    own = F.array_position(F.array(*map(F.lit, model.classes)), F.col("label")).cast("int")
    return F.when(own > 0, F.get("probability", own - 1)).otherwise(0.0)


def most_probable(model: LabelClassifierModel) -> Column:
    """The label of the highest entry of ``probability``; the smaller one of equals."""
    position = F.array_position("probability", F.array_max("probability")).cast("int")
    return F.get(F.array(*map(F.lit, model.classes)), position - 1)


def cross_validate(staged: DataFrame, strengths: Sequence[float], folds: int = 5) -> list[tuple]:
    """``(C, scored rows, log loss, accuracy)`` of the classifier for each C, in the given order.

    Rows are held out by ``id`` modulo ``folds``; rows without an id or label are left out. The text
    features are computed once into a table, and all fits go over it together. A label that a
    fit has not seen counts with a probability of ``LEAST_PROBABILITY``.
    """
    data = fold_features(staged, folds)
    models = LabelClassifier().fit_without_folds(data, "fold", folds, strengths)

    def held_out_scores(C: float, part: int) -> DataFrame:
        model = models[float(C), part]
        scored = model.with_probabilities(data.filter(F.col("fold") == part))
        right = most_probable(model) == F.col("label")
        return scored.select(F.lit(float(C)).alias("C"), own_probability(model).alias("own"), right.alias("right"))

    scores = reduce(DataFrame.unionByName, [held_out_scores(C, part) for C in dict.fromkeys(strengths) for part in range(folds)])
    loss = F.avg(-F.log(F.greatest("own", F.lit(LEAST_PROBABILITY))))
    found = {r["C"]: r for r in scores.groupBy("C").agg(
        F.count(F.lit(1)).alias("rows"), loss.alias("loss"), F.avg(F.col("right").cast("double")).alias("accuracy")).collect()}
    return [(float(C), *found[float(C)][1:]) for C in strengths]


def find_suspect_labels(staged: DataFrame, C: float = DEFAULT_C, folds: int = 5) -> DataFrame:
    """Labels that a classifier trained without the review finds less probable than another one.

    Each fold of ids is judged by a fit on all other folds. One row per ``id`` and ``label`` with such a
    row: ``suggested_label`` and ``own_probability`` of the row whose label is the least probable. Rows
    without an id or label are neither judged nor learned from; a fit with fewer than two labels fails.
    """
    data = fold_features(staged, folds, "id")
    models = LabelClassifier().fit_without_folds(data, "fold", folds, [C])

    def judged(part: int) -> DataFrame:
        model = models[float(C), part]
        scored = model.with_probabilities(data.filter(F.col("fold") == part))
        top = F.array_max("probability")
        found = scored.select("id", "label", most_probable(model).alias("suggested_label"), own_probability(model).alias("own_probability"), top.alias("top"))
        return found.filter(F.col("top") > F.col("own_probability"))

    suspects = reduce(DataFrame.unionByName, map(judged, range(folds)))
    least = F.min(F.struct("own_probability", "suggested_label")).alias("least")
    return suspects.groupBy("id", "label").agg(least).select("id", "label", "least.suggested_label", "least.own_probability")


def tune(spark: SparkSession, staged_path: str, model_name: str, strengths: Sequence[float],
         registry_root: str | None = None) -> tuple[int, list[tuple]]:
    """Entry point: choose C by cross-validation, then train and save the next version with it.

    The lowest log loss wins, ties go to the smaller C. Returns the version and the results of
    :func:`cross_validate`, each with whether it was chosen.
    """
    results = cross_validate(read_staged(spark, staged_path), strengths)
    best = min(results, key=lambda r: (r[2], r[0]))[0]
    version = train(spark, staged_path, model_name, C=best, registry_root=registry_root)
    return version, [(*r, r[0] == best) for r in results]


# ---- queries over the warehouse -------------------------------------------------------------


def _staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    return stage_reviews(tables.read_table(spark, root, name))


def _fresh_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, scratch_path(spark, "models"))


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A new version trained on staged ``labeled_reviews``, applied back to every staged row."""
    staged_path = scratch_path(spark, "staged-labeled")
    _staged(spark, root, tables.LABELED).write.parquet(staged_path)
    registry = _fresh_registry(spark)
    version = train(spark, staged_path, "review_labels", registry_root=registry.root)
    return score(registry.load("review_labels", version), read_staged(spark, staged_path), keep=("id", "label"))


def predict_labels(spark: SparkSession, root: str) -> DataFrame:
    """Staged ``unlabeled_reviews`` scored by a saved version, as written to CSV and read back."""
    registry = _fresh_registry(spark)
    version = registry.register(fit_classifier(_staged(spark, root, tables.LABELED)), "review_labels")
    staged_path = scratch_path(spark, "staged-unlabeled")
    _staged(spark, root, tables.UNLABELED).write.parquet(staged_path)
    out = scratch_path(spark, "label-predictions")
    predict(spark, staged_path, out, "review_labels", version, registry.root)
    return read_keyed_predictions(spark, out)


def logistic_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-bucket weights and the intercept (``idx = -1``) of the two-class fit, C = 10."""
    staged = label_features(tables.spread(_staged(spark, root, tables.LABELED)), 5)
    model = LabelClassifier(featuresCol="features", labelCol="label", C=DEFAULT_C).fit(staged)
    return coefficient_table(spark, model.coefficients[0], model.intercepts[0])


def fit_with_params(spark: SparkSession, root: str, C: float = 1.0, seed: int = 7) -> DataFrame:
    """The caller's C and seed read back from the fitted model, with the optimal objective."""
    staged = tables.spread(_staged(spark, root, tables.LABELED))
    model = classifier_stage(fit_classifier(staged, C=C, seed=seed))
    features = label_features(staged, 5)
    objective, rows = model.training_objective(features)
    return spark.createDataFrame(
        [(float(model.getC()), int(model.getSeed()), rows, objective)],
        "c double, seed int, rows_used bigint, objective double")


def chain_fit(spark: SparkSession, root: str) -> DataFrame:
    """One chain fitted on staged labeled reviews, applied to staged unlabeled reviews."""
    model = fit_classifier(_staged(spark, root, tables.LABELED))
    return score(model, _staged(spark, root, tables.UNLABELED))


def _side_by_side(staged: DataFrame, first: PipelineModel, second: PipelineModel,
                  names: tuple[str, str]) -> DataFrame:
    """Score the same rows with two models, keeping predictions on one row."""
    base = staged.columns
    one = first.transform(staged).select(*base, F.col("prediction").alias(names[0]))
    two = second.transform(one).select("id", names[0], F.col("prediction").alias(names[1]))
    return two


def classifier_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of a version before saving and after loading it in a separate session."""
    registry = _fresh_registry(spark)
    model = fit_classifier(_staged(spark, root, tables.LABELED))
    version = registry.register(model, "review_labels")
    loaded = registry.load("review_labels", version, spark=spark.newSession())
    staged = tables.spread(_staged(spark, root, tables.UNLABELED))
    return _side_by_side(staged, model, loaded, ("prediction_saved", "prediction_loaded"))


def version_listing(registry: ModelRegistry, name: str) -> list[tuple]:
    rows = []
    for version in registry.versions(name):
        clf = classifier_stage(registry.load(name, version))
        rows.append((name, version, float(clf.getC()), int(clf.getSeed()), int(clf.training_rows)))
    return rows


def model_version_registry(spark: SparkSession, root: str) -> DataFrame:
    """Two training runs under one fresh name, listed with their recorded parameters."""
    registry = _fresh_registry(spark)
    staged = _staged(spark, root, tables.LABELED)
    for C, seed in ((10.0, 43), (1.0, 7)):
        registry.register(fit_classifier(staged, C=C, seed=seed), "review_labels")
    return spark.createDataFrame(
        version_listing(registry, "review_labels"),
        "model_name string, version int, c double, seed int, training_rows bigint")


def compare_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Staged unlabeled reviews scored by version 1 (C = 10) and version 2 (C = 1) side by side."""
    registry = _fresh_registry(spark)
    staged = _staged(spark, root, tables.LABELED)
    for C, seed in ((10.0, 43), (1.0, 7)):
        registry.register(fit_classifier(staged, C=C, seed=seed), "review_labels")
    v1, v2 = (registry.load("review_labels", v) for v in (1, 2))
    scoring = tables.spread(_staged(spark, root, tables.UNLABELED))
    return _side_by_side(scoring, v1, v2, ("prediction_v1", "prediction_v2"))


def multiclass_rating_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Five-way classifier of the star rating from text, applied to every rated review."""
    rated = tables.read_table(spark, root, tables.RATED, for_text=True)
    overall = F.col("overall")
    rated = rated.withColumn(
        "rating_class", F.when(overall.isNull() | F.isnan(overall), F.lit(None)).otherwise(overall.cast("int")))
    model = fit_classifier(rated, label_col="rating_class")
    return model.transform(rated).select("overall", "prediction")


def classifier_with_vote_feature(spark: SparkSession, root: str) -> DataFrame:
    """Classifier on the optional input: imputed vote at position 0, then the text vector."""
    staged = tables.spread(_staged(spark, root, tables.LABELED))
    features = assemble_vote_features(staged)
    model = LabelClassifier(featuresCol="features", labelCol="label", C=DEFAULT_C).fit(features)
    return model.transform(features).select("id", "label", "prediction")


def evaluate_label_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on ids divisible by 5 after training on the rest, against the majority class."""
    staged = _staged(spark, root, tables.LABELED).filter(F.col("id").isNotNull() & F.col("label").isNotNull())
    is_test = F.pmod(F.col("id"), F.lit(5)) == 0
    train_rows, test_rows = staged.filter(~is_test), staged.filter(is_test)
    model = fit_classifier(train_rows)
    counts = train_rows.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first()
    majority = counts["label"]
    scored = score(model, test_rows, keep=("label",))
    result = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
    n_train = train_rows.count()
    return result.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows", "accuracy",
                         "majority_accuracy")


CALIBRATION_BINS = 10


def label_model_calibration(spark: SparkSession, root: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability of the classifier's probabilities on held-out reviews.

    Trains on staged reviews whose id is not divisible by 5 and scores the rest;
    per bin of the predicted probability of the second class (``bins`` equal
    widths): rows, mean predicted probability and the share of rows that hold
    the second class. Well calibrated probabilities give equal means.
    """
    staged = _staged(spark, root, tables.LABELED).filter(F.col("id").isNotNull() & F.col("label").isNotNull())
    is_test = F.pmod(F.col("id"), F.lit(5)) == 0
    model = fit_classifier(staged.filter(~is_test))
    classifier = classifier_stage(model)
    if len(classifier.classes) != 2:
        raise ValueError("calibration is defined here for two classes")
    text_features = model.stages[0].transform(tables.spread(staged.filter(is_test)))
    scored = classifier.with_probabilities(text_features).select(
        "label", F.element_at("probability", 2).alias("p"))
    bin_col = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(bin_col.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean_probability"),
        F.avg((F.col("label") == F.lit(classifier.classes[1])).cast("double")).alias("positive_share"),
    )


def tune_classifier(spark: SparkSession, root: str, strengths: Sequence[float] = (0.1, 1.0, 10.0)) -> DataFrame:
    """Held-out log loss and accuracy for each regularization strength, and which one the saved version uses."""
    staged_path = scratch_path(spark, "staged-labeled")
    _staged(spark, root, tables.LABELED).write.parquet(staged_path)
    _, results = tune(spark, staged_path, "review_labels", strengths, _fresh_registry(spark).root)
    return spark.createDataFrame(results, "c double, scored_rows bigint, log_loss double, accuracy double, chosen boolean")


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labeled reviews whose label is probably wrong, for people to check before the next training."""
    return find_suspect_labels(_staged(spark, root, tables.LABELED))
