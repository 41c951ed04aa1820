"""Parquet and CSV sinks, and the readers that go with them.

Every sink replaces what an earlier run left at its path (``overwrite``), so a
rerun after a failed or stopped run never mixes old and new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    ``single_file`` merges the output into exactly one data file for
    downstream single-file copies. It is done with a final one-partition
    shuffle, so the scan and the cleaning before it still run in parallel;
    only the write itself is one task, which is the cost of the option.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged table back with the schema its files carry."""
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Headerless CSV of ``columns``, replacing earlier output; a null is an empty field.

    A single column is written line by line as text: the CSV writer drops rows
    whose fields are all empty, and a null single-column value must still be
    written, as an empty line. That path is meant for numeric columns, which
    never need quoting.
    """
    if len(columns) == 1:
        value = F.coalesce(F.col(columns[0]).cast("string"), F.lit(""))
        df.select(value.alias("value")).write.mode("overwrite").text(path)
        return
    (df.select(*columns).write.mode("overwrite")
     .option("header", False)
     .csv(path))


def write_csv_counted(df: DataFrame, path: str, columns: Sequence[str]) -> int:
    """Like :func:`write_csv`, and returns the number of rows written.

    The count is observed during the write instead of a second job over the data.
    """
    obs = Observation("written")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, columns)
    return int(obs.get["rows"])


def read_prediction_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-column prediction CSV back, one row per line; an empty line is null."""
    value = F.col("value")
    return spark.read.text(path).select(
        F.when(value == "", F.lit(None)).otherwise(value.try_cast("double")).cast("double").alias("prediction"))


KEYED_PREDICTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])


def read_keyed_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``id,prediction`` CSV back; empty fields are null."""
    return spark.read.schema(KEYED_PREDICTIONS).option("header", False).csv(path)

