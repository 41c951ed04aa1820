"""Checks over the raw JSON Lines feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import tables
from reviewlens.schemas import FEED_SCHEMAS
from reviewlens.session import scratch_path
from reviewlens.sources.quarantine import quarantine


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of ``review_lines`` a permissive read would silently null, with the reason.

    The failing lines are written unchanged to a quarantine folder; the listing
    is read back from it.
    """
    folder = scratch_path(spark, "quarantine")
    quarantine(tables.read_table(spark, root, tables.LINES), folder)
    return spark.read.parquet(folder).select("line_id", "feed", "reason", "bad_fields")


# ---- the same results stated in SQL (DuckDB dialect), used as tests of the plans above -------

def json_field_sql(name: str, dtype: str) -> str:
    """DuckDB expression of one field of a permissive read of ``line`` (DuckDB JSON functions)."""
    path = f"'$.\"{name}\"'"
    kind = f"json_type(line, {path})"
    raw = f"json_extract(line, {path})"
    integer = f"{kind} IN ('BIGINT', 'UBIGINT')"
    if dtype == "string":
        return (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(line, {path}) "
                f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST({raw} AS VARCHAR) END")
    if dtype == "bigint":
        return f"CASE WHEN {integer} THEN TRY_CAST({raw} AS BIGINT) END"
    if dtype == "int":
        return f"CASE WHEN {integer} THEN TRY_CAST({raw} AS INTEGER) END"
    if dtype == "boolean":
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST({raw} AS BOOLEAN) END"
    if dtype == "float":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(CAST({raw} AS DOUBLE) AS FLOAT) END"
    if dtype == "timestamp":
        return f"CASE WHEN {integer} THEN CAST(to_timestamp(TRY_CAST({raw} AS BIGINT)) AS TIMESTAMP) END"
    raise ValueError(dtype)


def permissive_read_sql(feed: str, schema) -> str:
    """DuckDB statement of the permissive JSON Lines read of one feed of ``review_lines``."""
    fields = ",\n    ".join(
        f"{json_field_sql(f.name, f.dataType.simpleString())} AS {f.name}" for f in schema)
    # A line that is not one JSON object (valid JSON starting with '{') reads as an all-null row.
    return f"""SELECT
    {fields}
FROM (SELECT CASE WHEN coalesce(json_valid(raw), false) AND starts_with(ltrim(raw), '{{') THEN raw ELSE '{{}}' END
             AS line
      FROM (SELECT line AS raw FROM review_lines WHERE feed = '{feed}' AND NOT regexp_matches(line, '^\\s*$')))"""


def _quarantine_feed_sql(feed: str, schema) -> str:
    checks = []
    for f in sorted(schema, key=lambda f: f.name):
        path = f"'$.\"{f.name}\"'"
        present = f"coalesce(json_type(line, {path}) <> 'NULL', false)"
        checks.append(f"CASE WHEN {present} AND ({json_field_sql(f.name, f.dataType.simpleString())}) IS NULL "
                      f"THEN '{f.name}' END")
    bad = f"list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)"
    return f"""SELECT line_id, feed,
    CASE WHEN NOT is_object THEN 'not_json' ELSE 'wrong_type' END AS reason,
    CASE WHEN NOT is_object THEN CAST([] AS VARCHAR[]) ELSE bad END AS bad_fields
FROM (SELECT line_id, feed, is_object, {bad} AS bad
      FROM (SELECT line_id, feed, is_object, CASE WHEN is_object THEN raw ELSE '{{}}' END AS line
            FROM (SELECT line_id, feed, line AS raw,
                         coalesce(json_valid(line), false) AND starts_with(ltrim(line), '{{') AS is_object
                  FROM review_lines WHERE feed = '{feed}' AND NOT regexp_matches(line, '^\\s*$'))))
WHERE NOT is_object OR len(bad) > 0"""


QUARANTINED_LINES_SQL = "\nUNION ALL\n".join(
    f"({_quarantine_feed_sql(feed, schema)})" for feed, schema in FEED_SCHEMAS.items())
