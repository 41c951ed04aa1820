"""Validation of raw review lines before the permissive read.

A permissive read never fails, which also means it silently turns bad input
into nulls. This check finds those lines so they can be kept aside with a
reason: ``not_json`` when the line is not one JSON object, ``wrong_type`` when
some schema field holds a non-null value the read would null (``label`` given
``1.0`` or ``"bad"``, ``id`` given a string), listing those fields. Absent
keys, nulls, unknown keys and numbers in string fields are not failures.

Each line is parsed twice in the JVM: once with every field as a string (which
accepts any JSON value) and once as the read does; a field that is present in the
first and null in the second failed its type. Row-local, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schemas import FEED_SCHEMAS
from reviewlens.sources.json_lines import is_blank, only_object, parsed_record, record_fields


def _as_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])


def _schema_groups() -> list[tuple[T.StructType, list[str]]]:
    groups: list[tuple[T.StructType, list[str]]] = []
    for feed, schema in FEED_SCHEMAS.items():
        for known, feeds in groups:
            if known == schema:
                feeds.append(feed)
                break
        else:
            groups.append((schema, [feed]))
    return groups


def classify_lines(lines: DataFrame, feed_col: str = "feed", line_col: str = "line") -> DataFrame:
    """Adds ``reason`` (null for a good line) and ``bad_fields`` to non-blank lines of known feeds.

    Blank lines are dropped: the permissive read skips them too. Lines of an
    unknown feed get reason ``unknown_feed``.
    """
    line = F.col(line_col)
    feed = F.col(feed_col)
    df = lines.filter(~is_blank(line))
    reason = F.lit("unknown_feed")
    bad = F.array().cast("array<string>")
    for i, (schema, feeds) in enumerate(reversed(_schema_groups())):
        raw, typed = f"__raw_{i}", f"__typed_{i}"
        in_group = feed.isin(feeds)
        df = (df.withColumn(raw, F.when(in_group, only_object(line, _as_strings(schema))))
              .withColumn(typed, F.when(in_group, parsed_record(line, schema))))
        fields = record_fields(line, F.col(typed), schema)
        names = sorted(f.name for f in schema)
        failed = F.filter(
            F.array(*[F.when(F.col(raw)[n].isNotNull() & fields[n].isNull(), F.lit(n)) for n in names]),
            lambda x: x.isNotNull())
        not_json = F.col(raw).isNull()
        reason = (F.when(in_group & not_json, F.lit("not_json"))
                  .when(in_group & (F.size(failed) > 0), F.lit("wrong_type"))
                  .when(in_group, F.lit(None).cast("string"))
                  .otherwise(reason))
        bad = F.when(in_group & ~not_json, failed).otherwise(bad)
    temp = [c for c in df.columns if c.startswith("__raw_") or c.startswith("__typed_")]
    return (df.withColumn("reason", reason)
            .withColumn("bad_fields", F.when(F.col("reason").isNotNull(), bad))
            .drop(*temp))


def quarantine(lines: DataFrame, folder: str, feed_col: str = "feed", line_col: str = "line") -> DataFrame:
    """Writes failing lines, unchanged and with their reasons, to ``folder`` as Parquet.

    Returns every non-blank line, good or bad, for the permissive read: the
    read keeps bad lines as (partly) null rows, the quarantine tells why.
    """
    checked = classify_lines(lines, feed_col, line_col)
    (checked.filter(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(folder))
    return lines.filter(~is_blank(F.col(line_col)))
