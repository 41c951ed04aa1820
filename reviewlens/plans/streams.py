"""Streaming scoring of the warehouse's review tables with fixed models.

The tables are read as file streams (their Parquet files are the arriving
files), so the same job keeps scoring as new files land in the folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import tables
from reviewlens.plans.labels import fit_classifier
from reviewlens.plans.rating import fit_rating_model
from reviewlens.plans.staging import stage_reviews
from reviewlens.operators.registry import ModelRegistry
from reviewlens.session import is_folder, scratch_path
from reviewlens.streaming.jobs import (
    parquet_stream, product_ratings_stream, read_product_ratings, score_labels_stream, score_ratings_stream,
)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as a stream: all part files of its folder, or the single file that holds it."""
    path = tables.table_path(root, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema)
    return parquet_stream(spark, root, schema, glob=f"{name}.parquet")


def run_to_completion(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_predict_labels(spark: SparkSession, root: str) -> DataFrame:
    """Unlabeled reviews scored as a stream by one saved classifier version; output read back."""
    registry = ModelRegistry(spark, scratch_path(spark, "models"))
    labeled = stage_reviews(tables.read_table(spark, root, tables.LABELED))
    version = registry.register(fit_classifier(labeled), "review_labels")
    model = registry.load("review_labels", version)
    out, checkpoint = scratch_path(spark, "stream-labels"), scratch_path(spark, "stream-labels-checkpoint")
    run_to_completion(score_labels_stream(table_stream(spark, root, tables.UNLABELED), model, out, checkpoint))
    return spark.read.parquet(out)


def _saved_rating_model(spark: SparkSession, root: str) -> PipelineModel:
    path = scratch_path(spark, "rating-model")
    fit_rating_model(tables.read_table(spark, root, tables.RATED, for_text=True)).write().save(path)
    return PipelineModel.load(path)


def stream_predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Unrated reviews scored as a stream by one saved rating chain; output read back."""
    model = _saved_rating_model(spark, root)
    out, checkpoint = scratch_path(spark, "stream-ratings"), scratch_path(spark, "stream-ratings-checkpoint")
    run_to_completion(score_ratings_stream(table_stream(spark, root, tables.UNRATED), model, out, checkpoint))
    return spark.read.parquet(out)


def stream_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Monthly predicted rating of every product after all unrated reviews have arrived."""
    model = _saved_rating_model(spark, root)
    out, checkpoint = scratch_path(spark, "product-ratings"), scratch_path(spark, "product-ratings-checkpoint")
    run_to_completion(product_ratings_stream(table_stream(spark, root, tables.UNRATED), model, out, checkpoint))
    return read_product_ratings(spark, out)
