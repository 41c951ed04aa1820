"""Corpus tables and the intermediate tables that operators write between passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import scratch_path

#: A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``benchmark``) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the shared folder and read back.

    Later passes read the table, so they neither repeat the work behind it nor
    depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


#: A broadcast table of this many keys takes about 50 MB on each executor.
BROADCAST_KEYS = 1_000_000


def keys_to_join(keys: DataFrame) -> DataFrame:
    """A one-column table of keys, marked for broadcast if it has at most ``BROADCAST_KEYS`` rows.

    With more keys the join shuffles both sides; the result is the same.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return F.broadcast(keys) if few else keys
