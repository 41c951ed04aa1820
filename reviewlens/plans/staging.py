"""Staging: labeled review records to the five-column staged table.

The ETL keeps every row (all-null rows from malformed lines, repeated rows,
repeated ids), cleans ``vote`` to a float, and keeps ``id``, ``label``,
``reviewText`` and ``summary`` unchanged. It is one projection over the scan:
no shuffle, no dedup, and the same input always gives the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import concat_fill_nulls, concat_skip_nulls, fill_null_text, joined_name
from reviewlens.functions.vote import clean_vote, impute_vote, lenient_float_cast, strip_separators
from reviewlens.plans import tables
from reviewlens.session import scratch_path
from reviewlens.sources.files import read_staged, write_parquet
from reviewlens.sources.json_lines import read_labeled

STAGED_COLUMNS = ("id", "label", "vote", "reviewText", "summary")


def stage_reviews(records: DataFrame) -> DataFrame:
    """Labeled (or keyed, unlabeled) records -> ``id, label, vote float, reviewText, summary``.

    Records without a ``label`` column (keyed scoring input) get an all-null one.
    """
    label = F.col("label") if "label" in records.columns else F.lit(None).cast("int").alias("label")
    return records.select("id", label, clean_vote("vote").alias("vote"), "reviewText", "summary")


def etl(spark: SparkSession, input_path: str, output_path: str, single_file: bool = False) -> str:
    """Entry point: labeled JSON Lines at ``input_path`` -> staged Parquet at ``output_path``.

    The input is read against the fixed labeled schema. Output replaces what an
    earlier (possibly failed) run left. Returns ``output_path``.
    """
    write_parquet(stage_reviews(read_labeled(spark, input_path)), output_path, single_file=single_file)
    return output_path


def stage_table(spark: SparkSession, root: str, name: str, single_file: bool = False) -> DataFrame:
    """Stage one review table of the warehouse into a fresh folder and read it back."""
    path = scratch_path(spark, f"staged-{name}")
    write_parquet(stage_reviews(tables.read_table(spark, root, name)), path, single_file=single_file)
    return read_staged(spark, path)


# ---- queries over the warehouse -------------------------------------------------------------


def etl_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged table of ``labeled_reviews``, written as Parquet and read back."""
    return stage_table(spark, root, tables.LABELED)


def parquet_scan_staged(spark: SparkSession, root: str) -> DataFrame:
    """The staged folder read back with no schema given: types come from the files."""
    return stage_table(spark, root, tables.LABELED)


def parquet_sink_staged(spark: SparkSession, root: str) -> DataFrame:
    """Two writes to one folder; only the second (unlabeled reviews) remains."""
    path = scratch_path(spark, "staged-overwrite")
    write_parquet(stage_reviews(tables.read_table(spark, root, tables.LABELED)), path)
    write_parquet(stage_reviews(tables.read_table(spark, root, tables.UNLABELED)), path)
    return read_staged(spark, path)


def compact_output(spark: SparkSession, root: str) -> DataFrame:
    """Staged ``labeled_reviews`` written as exactly one Parquet data file."""
    return stage_table(spark, root, tables.LABELED, single_file=True)


def project_columns(spark: SparkSession, root: str, columns: tuple[str, ...] = STAGED_COLUMNS) -> DataFrame:
    """Keep the named columns of ``labeled_reviews``, in the given order (pruned at the scan)."""
    return tables.read_table(spark, root, tables.LABELED).select(*columns)


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``vote`` in place with its cleaned float, keeping every other column and their order."""
    return tables.read_table(spark, root, tables.LABELED).withColumns({"vote": clean_vote("vote")})


def strip_separators_query(spark: SparkSession, root: str) -> DataFrame:
    df = tables.read_table(spark, root, tables.LABELED)
    return df.select("id", strip_separators("vote").alias("vote"))


def lenient_float_cast_query(spark: SparkSession, root: str) -> DataFrame:
    df = tables.read_table(spark, root, tables.LABELED)
    return df.select("id", lenient_float_cast("vote").alias("vote"))


def clean_vote_query(spark: SparkSession, root: str) -> DataFrame:
    df = tables.read_table(spark, root, tables.LABELED)
    return df.select("id", clean_vote("vote").alias("vote"))


def impute_vote_query(spark: SparkSession, root: str) -> DataFrame:
    staged = stage_reviews(tables.read_table(spark, root, tables.LABELED))
    return staged.select("id", impute_vote("vote").alias("vote"))


def fill_null_text_query(spark: SparkSession, root: str) -> DataFrame:
    df = tables.read_table(spark, root, tables.LABELED).select("id", "reviewText", "summary")
    return fill_null_text(df)


def concat_fill_nulls_query(spark: SparkSession, root: str) -> DataFrame:
    cols = ("reviewText", "summary")
    df = tables.read_table(spark, root, tables.LABELED)
    return df.select("id", concat_fill_nulls(*cols).alias(joined_name(cols)))


def concat_skip_nulls_query(spark: SparkSession, root: str) -> DataFrame:
    df = tables.read_table(spark, root, tables.LABELED)
    return df.select("id", concat_skip_nulls("reviewText", "summary").alias("text"))


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of staged rows a label scoring run scores."""
    staged = stage_reviews(tables.read_table(spark, root, tables.UNLABELED))
    return staged.agg(F.count(F.lit(1)).alias("n"))


# ---- the same results stated in SQL (DuckDB dialect), used as tests of the plans above -------

# Lenient conversion of a vote string expression to FLOAT, as lenient_float_cast defines it.
_LENIENT_FLOAT = """CASE
    WHEN regexp_matches({v}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
        THEN TRY_CAST(regexp_replace({v}, '^\\s+|\\s+$', '', 'g') AS FLOAT)
    WHEN regexp_replace({v}, '^\\s+|\\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS FLOAT)
    WHEN regexp_replace({v}, '^\\s+|\\s+$', '', 'g') = 'Infinity' THEN CAST('Infinity' AS FLOAT)
    WHEN regexp_replace({v}, '^\\s+|\\s+$', '', 'g') = '-Infinity' THEN CAST('-Infinity' AS FLOAT)
END"""

CLEANED_VOTE_EXPR = _LENIENT_FLOAT.format(v="replace(vote, ',', '')")

STRIPPED_VOTES_SQL = "SELECT id, replace(vote, ',', '') AS vote FROM labeled_reviews"

CAST_VOTES_SQL = f"SELECT id, {_LENIENT_FLOAT.format(v='vote')} AS vote FROM labeled_reviews"

CLEANED_VOTES_SQL = f"SELECT id, {CLEANED_VOTE_EXPR} AS vote FROM labeled_reviews"

STAGED_REVIEWS_SQL = f"""SELECT id, label, {CLEANED_VOTE_EXPR} AS vote, reviewText, summary
FROM labeled_reviews"""

STAGED_UNLABELED_SQL = f"""SELECT id, CAST(NULL AS INTEGER) AS label, {CLEANED_VOTE_EXPR} AS vote,
       reviewText, summary
FROM unlabeled_reviews"""

STAGED_UNLABELED_COUNT_SQL = "SELECT count(*) AS n FROM unlabeled_reviews"

PROJECTED_COLUMNS_SQL = "SELECT id, label, vote, reviewText, summary FROM labeled_reviews"

VOTE_REPLACED_SQL = f"""SELECT id, label, {CLEANED_VOTE_EXPR} AS vote, verified, reviewTime, reviewerID, asin,
       reviewerName, reviewText, summary, CAST(unixReviewTime AS TIMESTAMP) AS unixReviewTime
FROM labeled_reviews"""

IMPUTED_VOTES_SQL = f"""SELECT id, CASE WHEN v IS NULL OR isnan(v) THEN CAST(0 AS FLOAT) ELSE v END AS vote
FROM (SELECT id, {CLEANED_VOTE_EXPR} AS v FROM labeled_reviews)"""

FILLED_TEXT_SQL = """SELECT id, coalesce(reviewText, '') AS reviewText, coalesce(summary, '') AS summary
FROM labeled_reviews"""

JOINED_TEXT_FILLED_SQL = """SELECT id, coalesce(reviewText, '') || ' ' || coalesce(summary, '') AS reviewText_summary
FROM labeled_reviews"""

JOINED_TEXT_SKIPPING_NULLS_SQL = """SELECT id, CASE
    WHEN reviewText IS NULL THEN coalesce(summary, '')
    WHEN summary IS NULL THEN reviewText
    ELSE reviewText || ' ' || summary END AS text
FROM labeled_reviews"""
