"""From raw documents to a sharded training corpus, in five stages.

Each stage is a function of the session, the documents that the previous stage
kept, and the folder of the corpus tables. :func:`run` writes every stage to
the shared folder before the next one reads it, so a lost executor or a failed
stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, mixing, near_duplicates, queries, sharding, toxicity
from reviewlens.llm.tables import read_table, saved, word_count

SHARDS = 8


def packed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` beside the whole row as ``_row``, so that an operator's new columns can't clash with those of the row."""
    return docs.select(*columns, F.struct("*").alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    scored = toxicity.score_toxicity(packed(docs, "text"), queries.train_toxicity(spark, sf_dir))
    return scored.where(F.col("toxicity") < 0.7).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.find_leaks(packed(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.contaminated()).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a source is thinned out or repeated, at most three times."""
    key = mixing.document_hash("doc_id", "text").alias("key")
    sizes = saved(docs.select("source", word_count(F.col("text")).alias("size"), key), "mix-sizes")
    plan = mixing.plan_mix(sizes, queries.source_weights(sizes))
    return mixing.repeated(mixing.apply_mix(packed(docs, "source", key), plan)).select("_row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard and slot where they are stored; shards are of near-equal bytes."""
    key = sharding.group_hash(F.col("text")).alias("key")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    starts = sharding.shard_starts(saved(docs.select(size.alias("size"), key), "shard-sizes"), SHARDS)
    placed = sharding.assign_shards(packed(docs.drop("shard", "slot"), "doc_id", key), starts, "doc_id")
    return placed.select("_row.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
