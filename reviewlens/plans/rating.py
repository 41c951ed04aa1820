"""The rating regressor: fit on rated reviews, save the whole chain, score unrated reviews.

The saved chain holds its feature steps, so scoring needs only the raw review
columns. Rows with a null or NaN rating are left out of the fit (a malformed
line reads as an all-null row) but every input row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.chains import rating_chain
from reviewlens.operators.linear import coefficient_table
from reviewlens.operators.newton import cached_for_passes
from reviewlens.plans import tables
from reviewlens.session import scratch_path
from reviewlens.sources.files import write_csv
from reviewlens.sources.json_lines import read_rated, read_unlabeled

# Reviews before 2016-01-01 00:00:00 UTC train the model, later ones test it.
TRAIN_CUTOFF_EPOCH_SECONDS = 1451606400


def with_target(rated: DataFrame) -> DataFrame:
    overall = F.col("overall")
    return rated.filter(overall.isNotNull() & ~F.isnan(overall))


def fit_rating_model(rated: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Fit features and least squares on the rows with a rating; fails clearly if there are none."""
    return fit_regression_chain(rating_chain(max_iter=max_iter), rated)


def fit_regression_chain(chain: Pipeline, rated: DataFrame) -> PipelineModel:
    """Fit a chain of fixed feature steps and a regression on the rows with a rating.

    The features are computed once, in parallel; the solver then goes over the
    cached vectors.
    """
    *steps, regression = chain.getStages()
    columns = [regression.getFeaturesCol(), regression.getLabelCol()]
    features = PipelineModel(steps).transform(tables.spread(with_target(rated))).select(columns)
    cached, passes = cached_for_passes(features)
    try:
        if cached.isEmpty():
            raise ValueError("no row has a rating (overall); nothing to train on")
        return PipelineModel([*steps, regression.fit(passes)])
    finally:
        cached.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def train_rating_model_job(spark: SparkSession, train_path: str, model_path: str) -> PipelineModel:
    """Entry point: rated JSON Lines -> fitted chain saved at ``model_path`` (replacing it)."""
    model = fit_rating_model(read_rated(spark, train_path))
    save_model(model, model_path)
    return model


def predict_ratings_job(spark: SparkSession, model_path: str, input_path: str, output_path: str) -> DataFrame:
    """Entry point: saved chain + unrated JSON Lines -> headerless CSV of ``prediction``.

    Returns the scored rows.
    """
    model = PipelineModel.load(model_path)
    scored = model.transform(tables.spread(read_unlabeled(spark, input_path))).drop("words", "words_filtered", "word_vector", "norm_features")
    path = scratch_path(spark, "ratings")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    write_csv(scored, output_path, ["prediction"])
    return scored


# ---- queries over the warehouse -------------------------------------------------------------


def _rated(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.RATED, for_text=True)


def _unrated(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.UNRATED, for_text=True)


def train_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on rated reviews, save the chain, and apply it back to every rated review."""
    rated = _rated(spark, root)
    model = fit_rating_model(rated)
    save_model(model, scratch_path(spark, "rating-model"))
    return model.transform(rated).select("overall", "reviewText", "summary", "prediction")


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Unrated reviews scored by a saved and reloaded chain; the CSV gets the predictions.

    The scored rows are written once, so neither the CSV nor the returned rows
    repeat the text features.
    """
    path = scratch_path(spark, "rating-model")
    save_model(fit_rating_model(_rated(spark, root)), path)
    scored = PipelineModel.load(path).transform(_unrated(spark, root))
    # Scored once into a table; the CSV and the returned rows both read it back.
    table = scratch_path(spark, "rating-scores")
    scored.select("reviewerID", "asin", "unixReviewTime", "prediction").write.parquet(table)
    result = spark.read.parquet(table)
    write_csv(result, scratch_path(spark, "rating-predictions"), ["prediction"])
    return result


def linear_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Rows used, variance of the rating, and the training error of the least-squares fit."""
    rated = with_target(_rated(spark, root))
    model = fit_rating_model(rated)
    scored = model.transform(rated)
    err = F.col("prediction") - F.col("overall")
    return scored.agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.var_pop(F.col("overall").cast("double")).alias("baseline_mse"),
        F.avg(err * err).alias("train_mse"),
    )


def rating_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the chain before saving and after loading it in a separate session."""
    model = fit_rating_model(_rated(spark, root))
    path = scratch_path(spark, "rating-model")
    save_model(model, path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    unrated = _unrated(spark, root)
    base = unrated.columns
    saved = model.transform(unrated).select(*base, F.col("prediction").alias("prediction_saved"))
    both = loaded.transform(saved).select("reviewerID", "asin", "prediction_saved",
                                          F.col("prediction").alias("prediction_loaded"))
    return both


def rating_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The fitted regressor's intercept (``idx = -1``) and weight of every hashed bucket."""
    regressor = fit_rating_model(_rated(spark, root)).stages[-1]
    return coefficient_table(spark, regressor.coefficients.toArray(), regressor.intercept)


def evaluate_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Error on reviews from 2016 on after fitting on older ones, against predicting the mean."""
    rated = with_target(_rated(spark, root)).filter(F.col("unixReviewTime").isNotNull())
    older = F.col("unixReviewTime") < F.timestamp_seconds(F.lit(TRAIN_CUTOFF_EPOCH_SECONDS))
    train_rows, test_rows = rated.filter(older), rated.filter(~older)
    stats = train_rows.agg(F.count(F.lit(1)).alias("n"), F.avg("overall").alias("mean")).first()
    if not stats["n"]:
        raise ValueError("no rated review before the cutoff to train on")
    model = fit_rating_model(train_rows)
    scored = model.transform(test_rows)
    err = F.col("prediction") - F.col("overall")
    base = F.col("overall") - F.lit(float(stats["mean"]))
    result = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    ).first()
    if not result["test_rows"]:
        raise ValueError("no rated review from the cutoff on to test with")
    return spark.createDataFrame(
        [(int(stats["n"]), int(result["test_rows"]), float(result["rmse"]), float(result["baseline_rmse"]))],
        "train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")


def rating_error_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product: reviews from 2016 on, their mean rating, mean prediction and mean absolute error,
    for a chain fitted on older reviews, to find products the text model rates badly.

    One hash aggregation by product with partial aggregation per task, so a product holding a
    large share of all reviews is pre-summed before the shuffle.
    """
    rated = with_target(_rated(spark, root)).filter(F.col("unixReviewTime").isNotNull())
    older = F.col("unixReviewTime") < F.timestamp_seconds(F.lit(TRAIN_CUTOFF_EPOCH_SECONDS))
    model = fit_rating_model(rated.filter(older))
    scored = model.transform(rated.filter(~older))
    err = F.abs(F.col("prediction") - F.col("overall"))
    return scored.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(err).alias("mean_absolute_error"),
    )


def reviewer_rating_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer, mean rating against the mean rating predicted from the text; above 0 the stars exceed the text.

    The predictions come from the chain fitted on the whole table. A prolific reviewer is pre-summed in each task.
    """
    rated = with_target(_rated(spark, root))
    scored = fit_rating_model(rated).transform(rated.filter(F.col("reviewerID").isNotNull()))
    by_reviewer = scored.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
    )
    return by_reviewer.withColumn("difference", F.col("mean_rating") - F.col("mean_prediction"))
