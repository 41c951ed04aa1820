"""How much of the review tables was delivered more than once.

Staging keeps every delivered row. The report sizes what that means for training: rows that
repeat an earlier one in full, and reviews that came again with another text. Rows are compared
by a 128-bit fingerprint, so only fingerprints are shuffled, not texts; they are counted inside
each task first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.plans import tables

REVIEW_TABLES = (tables.LABELED, tables.UNLABELED, tables.RATED, tables.UNRATED)


def fingerprint(*columns: str) -> Column:
    """Equal for rows that are equal in ``columns``; null equals only null, and NaN equals NaN."""
    # Spark's hash passes over nulls, so their places are hashed too.
    nulls = F.concat(*(F.isnull(c).cast("int").cast("string") for c in columns))
    return F.struct(F.xxhash64(nulls, *columns).alias("high"), F.xxhash64(*reversed(columns), nulls).alias("low"))


def redelivery(records: DataFrame, table_name: str) -> DataFrame:
    """One row for ``records``: all rows, repeated rows, and ids with several texts (null without an id column).

    Rows that are null in every column come from unreadable lines and never count as repeated.
    """
    unreadable = reduce(Column.__and__, (F.isnull(c) for c in records.columns))
    sets = records.groupBy(fingerprint(*records.columns).alias("row"), unreadable.alias("unreadable")).agg(F.count(F.lit(1)).alias("n"))
    rows = sets.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(~F.col("unreadable"), F.col("n") - 1)), F.lit(0)).alias("repeated_rows"),
    )
    if "id" in records.columns:
        text = fingerprint("reviewText", "summary")
        by_id = records.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(text).alias("least"), F.max(text).alias("most"))
        edited = by_id.where(F.col("least") != F.col("most")).agg(F.count(F.lit(1)).alias("edited_ids"))
        rows = rows.crossJoin(edited)  # one row each
    else:
        rows = rows.withColumn("edited_ids", F.lit(None).cast("bigint"))
    return rows.select(F.lit(table_name).alias("table_name"), "total_rows", "repeated_rows", "edited_ids")


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and edited reviews of all four review tables."""
    return reduce(DataFrame.unionByName, (redelivery(tables.read_table(spark, root, t), t) for t in REVIEW_TABLES))


# ---- the same result stated in SQL (DuckDB dialect), used as a test of the plan above --------


def _redelivery_sql(table: str, own_columns: tuple[str, ...]) -> str:
    any_value = " OR ".join(f"{c} IS NOT NULL" for c in (*own_columns, *schemas.UNLABELED.names))
    readable = f"SELECT * FROM {table} WHERE {any_value}"
    edited = "CAST(NULL AS BIGINT)"
    if "id" in own_columns:
        texts = f"SELECT DISTINCT id, reviewText, summary FROM {table} WHERE id IS NOT NULL"
        edited = f"(SELECT count(*) FROM (SELECT id FROM ({texts}) GROUP BY id HAVING count(*) > 1))"
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
    (SELECT count(*) FROM ({readable})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({readable}))) AS repeated_rows,
    {edited} AS edited_ids"""


REDELIVERY_SQL = "\nUNION ALL\n".join([
    _redelivery_sql(tables.LABELED, ("id", "label")),
    _redelivery_sql(tables.UNLABELED, ("id",)),
    _redelivery_sql(tables.RATED, ("overall",)),
    _redelivery_sql(tables.UNRATED, ()),
])
