"""The rating model with history: what earlier reviews say about the product and the reviewer.

A review's history holds only reviews with a smaller time, so a model trained on
it can be applied to reviews as they arrive, and later reviews change nothing.

Running totals of a product with a large share of all reviews would be one
task's work. They are therefore taken in two levels: over the days of a key, and
over the distinct times within a day. Neither grows with the number of reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.chains import rating_feature_stages, rating_regressor
from reviewlens.plans import tables
from reviewlens.plans.fair_ratings import is_finite
from reviewlens.plans.rating import fit_regression_chain, save_model
from reviewlens.session import scratch_path

TIME = "unixReviewTime"


def _earlier(rated: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and time in ``rated``: number and mean rating of the key's reviews before that time."""
    rating = F.when(is_finite("overall"), F.col("overall").cast("double"))
    day = F.floor(F.unix_seconds(TIME) / 86400).alias("day")
    times = rated.filter(F.col(key).isNotNull() & F.col(TIME).isNotNull()).groupBy(key, TIME, day).agg(
        F.count(rating).alias("n"), F.coalesce(F.sum(rating), F.lit(0.0)).alias("total"))
    days = times.groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def before(column: str, group: list[str], order: str):
        rows = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    past = days.select(key, "day", before("n", [key], "day").alias("past_n"), before("total", [key], "day").alias("past_total"))
    today = times.select(key, TIME, "day", before("n", [key, "day"], TIME).alias("n"), before("total", [key, "day"], TIME).alias("total"))
    n, total = F.col("n") + F.col("past_n"), F.col("total") + F.col("past_total")
    return today.join(past, [key, "day"]).select(key, TIME, n.alias(f"{name}_reviews"), F.when(n > 0, total / n).alias(f"{name}_mean"))


def with_history(rated: DataFrame) -> DataFrame:
    """``rated`` with ``product_reviews``, ``product_mean``, ``reviewer_reviews`` and ``reviewer_mean``.

    Numbers and mean ratings of reviews with a smaller time and a finite rating,
    by product and by reviewer; repeated rows count each time. A row without the
    code or without a time has no history: 0 reviews and a null mean.
    """
    for key, name in (("asin", "product"), ("reviewerID", "reviewer")):
        rated = rated.join(_earlier(rated.select(key, TIME, "overall"), key, name), [key, TIME], "left")
        rated = rated.withColumn(f"{name}_reviews", F.coalesce(f"{name}_reviews", F.lit(0)))
    return rated


def history_chain(typical: float) -> Pipeline:
    """The rating chain with both history means as further features; a missing mean counts as ``typical``."""
    levels = ", ".join(f"coalesce({name}_mean, {typical!r}D) AS {name}_level" for name in ("product", "reviewer"))
    return Pipeline(stages=[
        *rating_feature_stages(),
        SQLTransformer(statement=f"SELECT *, {levels} FROM __THIS__"),
        VectorAssembler(inputCols=["norm_features", "product_level", "reviewer_level"], outputCol="all_features"),
        rating_regressor().setFeaturesCol("all_features"),
    ])


def fit_with_history(reviews: DataFrame) -> PipelineModel:
    """Fit the chain on those rows of :func:`with_history` that have a finite rating; fails if there are none."""
    usable = reviews.filter(is_finite("overall"))
    typical = usable.agg(F.avg("overall")).first()[0]
    if typical is None:
        raise ValueError("no row has a rating (overall); nothing to train on")
    return fit_regression_chain(history_chain(typical), usable)


def train_rating_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rated review with its history and the rating predicted from text and history by a saved chain."""
    reviews = tables.stored(with_history(tables.read_table(spark, root, tables.RATED)), "reviews-with-history")
    path = scratch_path(spark, "history-model")
    save_model(fit_with_history(reviews), path)
    history = ["product_reviews", "product_mean", "reviewer_reviews", "reviewer_mean"]
    return PipelineModel.load(path).transform(tables.spread(reviews)).select("asin", "reviewerID", TIME, "overall", *history, "prediction")
