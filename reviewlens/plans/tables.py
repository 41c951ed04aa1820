"""The review warehouse: one Parquet table per record kind under a root folder.

``labeled_reviews`` (keyed, with a class label), ``rated_reviews`` (with a star
rating), ``unlabeled_reviews`` (keyed, to classify), ``unrated_reviews`` (to
rate) hold reviews already read against their record schemas;
``review_lines`` holds the raw JSON Lines feed (``line_id``, ``feed``,
``line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import scratch_path

LABELED = "labeled_reviews"
RATED = "rated_reviews"
UNLABELED = "unlabeled_reviews"
UNRATED = "unrated_reviews"
LINES = "review_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Make sure CPU-heavy text work gets at least one task per core.

    A table stored as a few large row groups scans as a few tasks, and the
    tokenizing and hashing after the scan would run on those few cores only.
    Such an input is spread round-robin over the session's default
    parallelism; an input that already scans as enough tasks (any large
    table) is left alone, so big inputs pay no extra shuffle. A table that
    comes out of a shuffle is spread already; asking for its partitions would
    run that shuffle.
    """
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if any(step in plan for step in ("Repartition", "Aggregate", "Join", "Window", "Sort")):
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str, for_text: bool = False) -> DataFrame:
    """Read one table; ``for_text`` spreads a narrow scan before text features."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if for_text else df


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written to a fresh table in the shared folder and read back, so that later steps neither repeat nor lose it.

    A later filter on the ``partition_by`` columns reads only the files of the chosen values.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
