"""The label classifier's accuracy in service, kept up to date while reviews and their true labels arrive.

Labels may come long before or after their review, so both sides of every id stay
in the stream's state: a digest and the prediction of each review, and the labels.
An arrival adds only the pairs that it completes. The stream therefore writes
changes, and the sum of all changes is the same in whatever order and batches the
rows came.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewlens._pickling import ship_by_value

ship_by_value(__name__)

CHANGES = "month date, reviews bigint, judged bigint, correct bigint"
STATE = "digests array<string>, months array<string>, predictions array<double>, labels array<int>"


def _match(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new reviews and labels of one id add to the figures of each month."""
    digests, months, predictions, labels = map(list, state.get) if state.exists else ([], [], [], [])
    seen, changes = set(digests), []
    for frame in arrivals:
        for digest, month, prediction, label in zip(frame["digest"], frame["month"], frame["prediction"], frame["label"]):
            if digest is None:
                if int(label) not in labels:
                    labels.append(int(label))
                    changes += [(m, 0, 1, int(p == label)) for m, p in zip(months, predictions)]
            elif digest not in seen:
                seen.add(digest)
                digests.append(digest)
                months.append(month)
                predictions.append(float(prediction))
                changes.append((month, 1, len(labels), labels.count(int(prediction))))
    state.update((digests, months, predictions, labels))
    if changes:
        added = pd.DataFrame(changes, columns=["month", "reviews", "judged", "correct"]).groupby("month", as_index=False).sum()
        yield added.assign(month=pd.to_datetime(added["month"]).dt.date)


def label_accuracy_stream(reviews: DataFrame, labels: DataFrame, model: PipelineModel, output_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Score arriving ``reviews`` and compare them with arriving true ``labels`` of the same ``id``.

    ``reviews`` has ``id``, ``reviewText``, ``summary`` and ``unixReviewTime``, ``labels`` has ``id`` and
    ``label``; both are streams. Reviews without a time are left out. A row that arrives again counts
    once; a review with two different labels is judged by both. Each batch writes its changes to
    ``output_dir/batch_id=N``, where a batch that is replayed after a stop replaces its earlier attempt;
    :func:`read_label_accuracy` adds them up at any time.
    """
    seconds = F.unix_seconds("unixReviewTime")
    month = F.trunc(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "month").cast("string")
    row = F.struct("id", "reviewText", "summary", F.unix_micros("unixReviewTime").alias("time"))
    dated = reviews.filter(F.col("unixReviewTime").isNotNull()).select(
        "id", "reviewText", "summary", month.alias("month"), F.sha2(F.to_json(row), 256).alias("digest"))
    # Reviews without an id match no label; by their digest they spread over all tasks.
    scored = model.transform(dated).select(
        F.coalesce(F.col("id").cast("string"), "digest").alias("key"), "digest", "month", "prediction", F.lit(None).cast("int").alias("label"))
    known = labels.filter(F.col("id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("id").cast("string").alias("key"), F.lit(None).cast("string").alias("digest"), F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("double").alias("prediction"), F.col("label").cast("int").alias("label"))
    changes = scored.unionByName(known).groupBy("key").applyInPandasWithState(
        _match, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("reviews", "judged", "correct")))
        summed.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return (changes.writeStream.outputMode("update")
            .foreachBatch(write_changes)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_label_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per month: reviews so far, how many were judged by a label, how many of these rightly predicted, and their share."""
    total = spark.read.schema(CHANGES).parquet(output_dir).groupBy("month").agg(
        *(F.sum(c).alias(c) for c in ("reviews", "judged", "correct")))
    return total.withColumn("accuracy", F.when(F.col("judged") > 0, F.col("correct") / F.col("judged")))
