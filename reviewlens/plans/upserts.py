"""Keep a staged table current: a review sent again replaces its earlier version.

Rows lie in buckets by the hash of their id, and a run writes anew only the buckets whose ids it
brings; rows without an id are added and never touched again. After its data, a run writes a state:
a small table that lists the folders holding each bucket, named by the last line that the table
holds. Readers take the newest complete state. A run that stopped half-way leaves folders that no
state lists, or a state without its ``_SUCCESS`` file, and nobody reads either; repeating a finished
run finds no new line and changes nothing. The caller may delete folders that only old states list.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.plans import tables
from reviewlens.plans.staging import stage_reviews
from reviewlens.session import file_system, scratch_path
from reviewlens.sources.json_lines import parse_lines

#: Buckets of a new table. A table keeps the number that it began with.
BUCKETS = 256
#: The bucket of rows without an id.
NO_ID = -1


def newest_state(spark: SparkSession, table: str) -> tuple[int | None, str | None]:
    """The last line that the table holds and its newest complete state; None before the first run."""
    fs, folder = file_system(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    states = [(int(n.split("_")[1]), n) for n in names if n.startswith("through_")]
    for last, name in sorted(states, reverse=True):
        if fs.exists(file_system(spark, f"{table}/{name}/_SUCCESS")[1]):
            return last, f"{table}/{name}"
    return None, None


def read_state(spark: SparkSession, table: str, state: str, buckets: list[int] | None = None) -> DataFrame:
    """The staged rows of a state, or only those in some of its buckets."""
    listed = spark.read.parquet(state)
    chosen = listed if buckets is None else listed.filter(F.col("bucket").isin(buckets))
    folders = [f"{table}/{r.folder}/bucket={r.bucket}" for r in chosen.select("folder", "bucket").collect()]
    return spark.read.schema(schemas.STAGED).parquet(*folders) if folders else spark.createDataFrame([], schemas.STAGED)


def upsert(spark: SparkSession, lines: DataFrame, table: str, buckets: int = BUCKETS) -> str:
    """Bring ``table`` up to date with ``lines`` (``line_id``, ``line``); returns the newest state.

    Lines that the table already holds are passed over. Of the lines that give an id the last one
    counts, as a whole. Records without an id, unreadable lines included, are all kept.
    """
    last, state = newest_state(spark, table)
    new = lines if last is None else lines.filter(F.col("line_id") > last)
    through = new.agg(F.max("line_id")).first()[0]
    if through is None and state is not None:
        return state
    before = [tuple(r) for r in spark.read.parquet(state).collect()] if state else []
    buckets = before[0][2] if before else buckets
    bucket = F.coalesce(F.pmod(F.hash("id"), F.lit(buckets)), F.lit(NO_ID)).alias("bucket")

    parsed = scratch_path(spark, "parsed-delivery")
    parse_lines(new.select("line_id", "line"), schemas.LABELED).write.parquet(parsed)
    records = spark.read.parquet(parsed)
    keyed = records.filter(F.col("id").isNotNull())
    record = F.struct("label", "vote", "reviewText", "summary")
    latest = stage_reviews(keyed.groupBy("id").agg(F.max_by(record, "line_id").alias("r")).select("id", "r.*"))
    touched = [r[0] for r in keyed.select(bucket).distinct().collect()]
    kept = read_state(spark, table, state, touched).join(keyed.select("id").distinct(), "id", "left_anti") if before else None
    current = latest.unionByName(stage_reviews(records.filter(F.col("id").isNull())))
    current = current.unionByName(kept) if kept else current

    run = f"run_{uuid.uuid4().hex[:12]}"
    current.select("*", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table}/{run}")
    fs, folder = file_system(spark, f"{table}/{run}")
    written = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder) if "=" in s.getPath().getName()]
    listed = [x for x in before if x[1] not in touched] + [(run, b, buckets) for b in written]
    target = f"{table}/through_{-1 if through is None else through}_{run}"
    spark.createDataFrame(listed, "folder string, bucket int, buckets int").coalesce(1).write.parquet(target)
    return target


def upsert_staged_reviews(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """The staged table after the labeled feed was delivered in ``runs`` parts, each upserted by a run of its own."""
    lines = tables.read_table(spark, root, tables.LINES).filter(F.col("feed") == "labeled").select("line_id", "line")
    table = scratch_path(spark, "current-reviews")
    first, last = (n or 0 for n in lines.agg(F.min("line_id"), F.max("line_id")).first())
    for part in range(1, runs + 1):
        delivered = lines.filter(F.col("line_id") <= first + (last - first) * part // runs)
        state = upsert(spark, delivered, table)
    return read_state(spark, table, state)
