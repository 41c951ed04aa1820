"""Reading review JSON Lines against the fixed record schemas.

Files, streams and line tables are all read by one rule. A blank line gives no
row, and every other line gives exactly one. A line that holds anything but one
complete JSON object gives a row of nulls. An absent key or JSON null gives null,
unknown keys (nested ones too) are ignored, a string column given a JSON number
or boolean keeps its JSON text, an integer timestamp counts seconds since the
epoch, and a value of the wrong JSON type nulls only its own column. The schema is
always declared, so no pass over the data is spent on inference and no odd record
can change a column's type.

Lines are parsed in the JVM as the only element of an array, so that text after an
object and arrays of objects don't pass as one object.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas


#: Not JSON, though Spark accepts them unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BLANK_PATTERN = r"^\s*$"


def is_blank(line: Column) -> Column:
    """Lines a JSON Lines read skips: empty or only white space."""
    return line.rlike(BLANK_PATTERN)


def only_object(line: Column, schema: T.StructType) -> Column:
    """The line's single JSON object, or null if it holds anything else."""
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(schema), STRICT)
    return F.when((F.size(objects) == 1) & F.ltrim(line).startswith("{"), F.get(objects, F.lit(0)))


def _with_quoted_values(line: Column, names: list[str]) -> Column:
    """The line with numbers and booleans under the given keys in quotes: the parser would rewrite ``1.50`` as ``1.5``.

    Within a JSON string quotes are escaped, so the pattern only matches keys.
    """
    keys = "|".join(map(re.escape, names))
    return F.regexp_replace(line, rf'("(?:{keys})"\s*:\s*)(-?[0-9][0-9.eE+-]*|true|false)(?=\s*[,}}])', '$1"$2"') if names else line


def _is_nested(line: Column, name: str) -> Column:
    """Whether the line has an object or array under a key."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), f"$['{name}']", "variant"))
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def _in_type(line: Column, value: Column, field: T.StructField) -> Column:
    """A parsed value in the field's type, null where its JSON type was another one."""
    if isinstance(field.dataType, T.StringType):
        return F.when(~(value.rlike(r"^[\[{]") & _is_nested(line, field.name)), value)
    if isinstance(field.dataType, T.TimestampType):
        return F.when(value.between(-(1 << 43), 1 << 43), F.timestamp_seconds(value))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(F.abs(value) < float("inf"), value)  # text such as "NaN" parses as a number
    return value


def parsed_record(line: Column, schema: T.StructType) -> Column:
    """The line's object as a struct for :func:`record_fields`, or null if the line isn't one object."""
    given = T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema])
    return only_object(_with_quoted_values(line, [f.name for f in schema if isinstance(f.dataType, T.StringType)]), given)


def record_fields(line: Column, record: Column, schema: T.StructType) -> dict[str, Column]:
    """The values of a parsed record by name, null where the line's value has the wrong JSON type."""
    return {f.name: _in_type(line, record[f.name], f) for f in schema}


def parse_lines(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """One row with the columns of ``schema`` for each non-blank line; other columns of ``lines`` stay before them."""
    parsed = lines.filter(~is_blank(F.col(line))).withColumn("_record", parsed_record(F.col(line), schema))
    fields = record_fields(F.col(line), F.col("_record"), schema)
    return parsed.select(*(c for c in lines.columns if c != line), *(value.alias(name) for name, value in fields.items()))


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Permissive read of JSON Lines files (or folders) against ``schema``."""
    return parse_lines(spark.read.text(path).select(F.col("value").alias("line")), schema)


def read_rated(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Rated reviews: ``overall`` then the nine shared columns."""
    return read_json_lines(spark, path, schemas.RATED)


def read_unlabeled(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reviews without a target: the nine shared columns."""
    return read_json_lines(spark, path, schemas.UNLABELED)


def read_labeled(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Keyed reviews: ``id``, ``label``, then the nine shared columns.

    Scoring input without labels is read with this schema too, so it keeps its
    ids and gets an all-null ``label``.
    """
    return read_json_lines(spark, path, schemas.LABELED)
