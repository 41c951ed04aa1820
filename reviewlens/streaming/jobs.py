"""Continuous staging and scoring with Structured Streaming.

Each job reads files as they arrive and appends to output folders, keeping its
progress in a checkpoint folder on shared storage. A stopped job restarts from
its checkpoint: files already committed are not read again, and a micro-batch
that was cut short is replayed. The Parquet file sink commits each batch in
its own log, so readers of the output never see a partial or repeated batch.
The combined stage-and-score job writes every batch to folders named by the
batch id with ``overwrite``, which makes a replayed batch replace its own
earlier attempt instead of adding rows.

All jobs default to the ``availableNow`` trigger: process everything that has
arrived, then stop; schedule them to run again for new files, or pass another
trigger to keep them running. A backlog is cut into micro-batches of at most
``MAX_FILES_PER_BATCH`` files, so catching up after a long stop never builds
one batch of unbounded size.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens import schemas
from reviewlens.plans.staging import stage_reviews
from reviewlens.sources.json_lines import parse_lines

MAX_FILES_PER_BATCH = 1000


def _start(df: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
            .start(output_dir))


def json_stream(spark: SparkSession, input_dir: str, schema=schemas.LABELED,
                max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Arriving JSON Lines files, read against a declared schema by the same rule as whole files."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files).text(input_dir)
    return parse_lines(lines, schema, "value")


def parquet_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                   max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Arriving Parquet files (optionally only those matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stage_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Labeled JSON Lines files -> staged Parquet rows appended to ``output_dir``."""
    return _start(stage_reviews(json_stream(spark, input_dir)), output_dir, checkpoint_dir, trigger)


def score_labels_stream(records: DataFrame, model: PipelineModel, output_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keyed review records (a stream) -> ``id, prediction`` appended with a fixed classifier version."""
    scored = model.transform(stage_reviews(records)).select("id", "prediction")
    return _start(scored, output_dir, checkpoint_dir, trigger)


def score_ratings_stream(records: DataFrame, model: PipelineModel, output_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Unrated review records (a stream) -> predictions appended with a fixed rating chain."""
    scored = model.transform(records).select("reviewerID", "asin", "unixReviewTime", "prediction")
    return _start(scored, output_dir, checkpoint_dir, trigger)


def stage_and_score_stream(spark: SparkSession, input_dir: str, model: PipelineModel, staged_dir: str,
                           predictions_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Unlabeled JSON Lines files -> staged rows and ``id, prediction`` rows, batch by batch.

    Each batch is staged to ``staged_dir/batch_id=N`` first; scoring reads the
    staged rows back, so a failure while staging stops the batch before
    scoring, and the JSON is parsed once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged_path = f"{staged_dir}/batch_id={batch_id}"
        stage_reviews(batch).write.mode("overwrite").parquet(staged_path)
        staged = batch.sparkSession.read.parquet(staged_path)
        (model.transform(staged).select("id", "prediction")
         .write.mode("overwrite").parquet(f"{predictions_dir}/batch_id={batch_id}"))

    return (json_stream(spark, input_dir).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def product_ratings_stream(records: DataFrame, model: PipelineModel, output_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Unrated review records (a stream) -> each product's monthly number of reviews and mean predicted rating.

    Reviews count in their own UTC month however late they arrive, so the sums of all months stay in the
    stream's state: one small row per product and month. Each batch writes the rows that it changed to
    ``output_dir/batch_id=N``; :func:`read_product_ratings` shows the latest figures at any time.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("unixReviewTime") / 86400).cast("int"))
    dated = records.filter(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    monthly = model.transform(dated).groupBy("asin", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("prediction").alias("mean_prediction"))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return (monthly.writeStream.outputMode("update")
            .foreachBatch(write_changes)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_product_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest figures per product and month that :func:`product_ratings_stream` has written."""
    figures = F.max_by(F.struct("reviews", "mean_prediction"), "batch_id")
    return spark.read.parquet(output_dir).groupBy("asin", "month").agg(figures.alias("latest")).select("asin", "month", "latest.*")


def read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read the per-batch folders written by :func:`stage_and_score_stream`."""
    return spark.read.parquet(folder).select(*columns)
