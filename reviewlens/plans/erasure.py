"""Erase reviewers who ask for it from stored reviews, predictions and models.

A stored review table is a folder of numbered generations, of which the newest
complete one counts. Erasing writes the remaining rows as the next generation and
then overwrites the earlier ones with empty tables, so a run that stops at any point
loses no other row, and running it again finishes the work. One run at a time may
replace a table.

What is derived from the reviews is made anew from the remaining rows: the staged
table and the predictions hold no reviewer, so nothing could be looked up in them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.registry import ModelRegistry
from reviewlens.plans import labels, rating, tables
from reviewlens.plans.staging import stage_reviews
from reviewlens.session import file_system
from reviewlens.sources.files import read_staged, write_csv, write_parquet

KEYED = (tables.LABELED, tables.UNLABELED)
TABLES = (*KEYED, tables.RATED, tables.UNRATED)


@dataclass(frozen=True)
class ReviewService:
    """Where a review service keeps its data and models."""

    #: Folder of the four review tables, each with its generations.
    reviews: str
    #: Staged Parquet table that the classifier learns from.
    staged: str
    #: CSV of ``id,prediction`` for the unlabeled reviews.
    predictions: str
    rating_model: str
    classifier: str
    registry: str | None = None


def _generations(spark: SparkSession, table: str) -> dict[int, bool]:
    """The numbers of all generations that may hold rows, and whether each is complete."""
    fs, folder = file_system(spark, table)
    names = {s.getPath().getName() for s in fs.listStatus(folder)} if fs.exists(folder) else set()
    return {int(n): fs.exists(file_system(spark, f"{table}/{n}/_SUCCESS")[1]) for n in names if n.isdigit() and f"{n}.erased" not in names}


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete generation of a stored table."""
    complete = [n for n, done in _generations(spark, table).items() if done]
    if not complete:
        raise ValueError(f"{table} has no complete generation")
    return spark.read.parquet(f"{table}/{max(complete)}")


def replace_table(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the newest generation of a stored table and leave no row in earlier ones."""
    spark = rows.sparkSession
    earlier = _generations(spark, table)
    write_parquet(rows, f"{table}/{max(earlier, default=0) + 1}")
    for number in earlier:
        write_parquet(spark.createDataFrame([], rows.schema), f"{table}/{number}")
        fs, marker = file_system(spark, f"{table}/{number}.erased")
        fs.createNewFile(marker)


def erase_reviewers(spark: SparkSession, service: ReviewService, requests: DataFrame) -> DataFrame:
    """Entry point: erase all reviews by the ``reviewerID`` values of ``requests`` and replace both models.

    Codes are compared exactly; null ones ask for nothing, and reviews without a reviewer stay. The new
    classifier becomes the next version. Registered versions don't record which reviews they learned from,
    so all earlier ones are withdrawn; their files are the caller's to delete. Without requests, tables and
    earlier versions stay as they are. The requested codes are kept in a table of the session's shared folder,
    which the caller clears as for every other job.

    Returns ``table_name``, ``id`` (null for tables without one), ``reviewerID`` and the new models'
    ``prediction`` for every remaining review.
    """
    asked = tables.stored(requests.select("reviewerID").where(F.col("reviewerID").isNotNull()).distinct(), "erasure-requests")
    erasing = not asked.isEmpty()
    if erasing:
        for name in TABLES:
            table = f"{service.reviews}/{name}"
            stored = read_current(spark, table)
            replace_table(stored.join(asked, "reviewerID", "left_anti").select(stored.columns), table)
    remaining = {name: read_current(spark, f"{service.reviews}/{name}") for name in TABLES}

    write_parquet(stage_reviews(remaining[tables.LABELED]), service.staged)
    classifier = labels.fit_classifier(read_staged(spark, service.staged))
    registry = ModelRegistry(spark, service.registry)
    version = registry.register(classifier, service.classifier)
    for earlier in registry.versions(service.classifier) if erasing else []:
        if earlier != version:
            registry.withdraw(service.classifier, earlier)
    ratings = rating.fit_rating_model(remaining[tables.RATED])
    rating.save_model(ratings, service.rating_model)

    def scored(name: str) -> DataFrame:
        model, key = (classifier, F.col("id")) if name in KEYED else (ratings, F.lit(None).cast("long").alias("id"))
        return model.transform(tables.spread(remaining[name])).select(F.lit(name).alias("table_name"), key, "reviewerID", "prediction")

    result = tables.stored(reduce(DataFrame.unionByName, map(scored, TABLES)), "remaining-reviews")
    write_csv(result.where(F.col("table_name") == tables.UNLABELED), service.predictions, ["id", "prediction"])
    return result
