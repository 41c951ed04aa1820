"""Text features of both paths, exposed step by step as plain columns.

Each plan applies a prefix of a chain's stages to a review table and returns
``id`` with the step's output: token arrays, or a vector as ``indices`` and
``values`` arrays of its non-zero entries. All steps are row-local.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSizeHint
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.stopwords import EXTENDED_ENGLISH, SPARK_ENGLISH
from reviewlens.functions.vote import impute_vote
from reviewlens.operators import chains
from reviewlens.operators.stages import ConcatColumns
from reviewlens.operators.vectors import with_vector_arrays
from reviewlens.plans import tables
from reviewlens.plans.staging import CLEANED_VOTE_EXPR, stage_reviews
from reviewlens.session import scratch_path


def apply_stages(df: DataFrame, stages: list) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


def rating_features(df: DataFrame, steps: int) -> DataFrame:
    """The first ``steps`` of the rating path's five feature steps."""
    return apply_stages(df, chains.rating_feature_stages()[:steps])


def label_features(df: DataFrame, steps: int, width: int = chains.LABEL_WIDTH) -> DataFrame:
    """The first ``steps`` of the label path's five text steps."""
    return apply_stages(df, chains.label_text_chain(width).getStages()[:steps])


def _labeled(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.LABELED, for_text=True)


def sql_stage(spark: SparkSession, root: str) -> DataFrame:
    """Rated reviews plus ``text`` from the SQL step, after a save and load of the step."""
    path = scratch_path(spark, "sql-step")
    chains.rating_text_stage().write().overwrite().save(path)
    return SQLTransformer.load(path).transform(tables.read_table(spark, root, tables.RATED))


def tokenize_split(spark: SparkSession, root: str) -> DataFrame:
    return rating_features(_labeled(spark, root), 2).select("id", F.col("words").alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return rating_features(_labeled(spark, root), 3).select("id", F.col("words_filtered").alias("tokens"))


def hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    out = rating_features(_labeled(spark, root), 4).select("id", "word_vector")
    return with_vector_arrays(out, "word_vector")


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    out = rating_features(_labeled(spark, root), 5).select("id", "norm_features")
    return with_vector_arrays(out, "norm_features")


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return label_features(_labeled(spark, root), 2).select("id", "tokens")


def remove_stop_words_extended(spark: SparkSession, root: str) -> DataFrame:
    return label_features(_labeled(spark, root), 3).select("id", F.col("tokens_filtered").alias("tokens"))


def signed_hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    out = label_features(_labeled(spark, root), 4).select("id", "hashed")
    return with_vector_arrays(out, "hashed")


def vectorize_text(spark: SparkSession, root: str) -> DataFrame:
    out = label_features(_labeled(spark, root), 5).select("id", "features")
    return with_vector_arrays(out, "features")


def assemble_vote_features(staged: DataFrame, width: int = chains.LABEL_WIDTH,
                           output_col: str = "features") -> DataFrame:
    """The optional classifier input: imputed vote (unscaled) at 0, then the text vector."""
    text = label_features(staged, 5, width).withColumnRenamed("features", "__text_features")
    # Declaring the width lets the assembler skip a job that would peek at a row for it.
    sized = VectorSizeHint(inputCol="__text_features", size=width, handleInvalid="optimistic").transform(text)
    with_vote = sized.withColumn("__vote", impute_vote("vote").cast("double"))
    assembled = VectorAssembler(inputCols=["__vote", "__text_features"], outputCol=output_col,
                                handleInvalid="keep").transform(with_vote)
    return assembled.drop("__vote", "__text_features")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    staged = stage_reviews(_labeled(spark, root))
    out = assemble_vote_features(staged).select("id", "features")
    return with_vector_arrays(out, "features")


def custom_transform_stage(spark: SparkSession, root: str) -> DataFrame:
    """A chain holding the user-defined concatenation step, saved and loaded in a separate session."""
    labeled = tables.read_table(spark, root, tables.LABELED)
    fitted = Pipeline(stages=[ConcatColumns(inputCols=["reviewText", "summary"])]).fit(labeled)
    path = scratch_path(spark, "concat-chain")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    return loaded.transform(labeled).select("id", "reviewText_summary")


# ---- the same results stated in SQL (DuckDB dialect), used as tests of the plans above -------

_SKIP_NULLS_TEXT = """CASE WHEN reviewText IS NULL THEN coalesce(summary, '')
     WHEN summary IS NULL THEN reviewText
     ELSE reviewText || ' ' || summary END"""
_FILLED_TEXT = "coalesce(reviewText, '') || ' ' || coalesce(summary, '')"

RATED_WITH_TEXT_SQL = f"""SELECT overall, vote, verified, reviewTime, reviewerID, asin, reviewerName, reviewText, summary,
       CAST(unixReviewTime AS TIMESTAMP) AS unixReviewTime, {_SKIP_NULLS_TEXT} AS text
FROM rated_reviews"""

ASCII_TOKENS_SQL = f"""SELECT id, regexp_extract_all(lower({_SKIP_NULLS_TEXT}), '[a-z0-9_]+') AS tokens
FROM labeled_reviews"""

UNICODE_TOKENS_SQL = f"""SELECT id, regexp_extract_all(lower({_FILLED_TEXT}), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tokens
FROM labeled_reviews"""

_EXTENDED_STOP_LIST = ", ".join(f"'{w}'" for w in EXTENDED_ENGLISH)

UNICODE_TOKENS_FILTERED_SQL = f"""SELECT id, list_filter(tokens, lambda t: NOT list_contains([{_EXTENDED_STOP_LIST}], t)) AS tokens
FROM ({UNICODE_TOKENS_SQL})"""

_SPARK_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in SPARK_ENGLISH)

ASCII_TOKENS_FILTERED_SQL = f"""SELECT id, list_filter(tokens, lambda t: NOT list_contains([{_SPARK_STOP_LIST}], t)) AS tokens
FROM ({ASCII_TOKENS_SQL})"""

# MurmurHash3 x86-32 in DuckDB: 32-bit words held in UBIGINT, masked after every multiplication.
_M32 = "CAST(4294967295 AS UBIGINT)"


def _u(value: int) -> str:
    return f"CAST({value} AS UBIGINT)"


def _mask(e: str) -> str:
    return f"(({e}) & {_M32})"


def _rotl(e: str, r: int) -> str:
    return _mask(f"(({e}) << {r}) | (({e}) >> {32 - r})")


def _mix_k(k: str) -> str:
    return _mask(f"{_rotl(_mask(f'({k}) * {_u(0xCC9E2D51)}'), 15)} * {_u(0x1B873593)}")


def token_hash_ctes(tokens_cte: str, seed: int) -> str:
    """CTEs (DuckDB) ending in ``hashes(tok, h)``: the signed MurmurHash3 of each distinct token
    of ``tokens_cte(rid, tok)``, over its UTF-8 bytes with ``seed``."""
    word = ("CAST('0x' || substr(x, 8*i+7, 2) || substr(x, 8*i+5, 2) || substr(x, 8*i+3, 2)"
            " || substr(x, 8*i+1, 2) AS UBIGINT)")
    body = _mask(f"{_rotl(f'xor(h, {_mix_k('k')})', 13)} * {_u(5)} + {_u(0xE6546B64)}")
    return f"""vocab AS (SELECT DISTINCT tok FROM {tokens_cte}),
hex_words AS (SELECT tok, hex(encode(tok)) AS x, octet_length(encode(tok)) AS nb FROM vocab),
blocks AS (SELECT tok, nb,
    list_transform(range(nb // 4), lambda i: {word}) AS ks,
    CASE nb % 4 WHEN 0 THEN NULL
        WHEN 1 THEN CAST('0x' || substr(x, 2*nb-1, 2) AS UBIGINT)
        WHEN 2 THEN CAST('0x' || substr(x, 2*nb-1, 2) || substr(x, 2*nb-3, 2) AS UBIGINT)
        ELSE CAST('0x' || substr(x, 2*nb-1, 2) || substr(x, 2*nb-3, 2) || substr(x, 2*nb-5, 2) AS UBIGINT)
    END AS tail
  FROM hex_words),
body AS (SELECT tok, nb, tail, list_reduce(list_prepend({_u(seed)}, ks), lambda h, k: {body}) AS h FROM blocks),
tailed AS (SELECT tok, xor(CASE WHEN tail IS NULL THEN h ELSE xor(h, {_mix_k('tail')}) END, CAST(nb AS UBIGINT)) AS h
  FROM body),
fmix1 AS (SELECT tok, {_mask(f"xor(h, h >> 16) * {_u(0x85EBCA6B)}")} AS h FROM tailed),
fmix2 AS (SELECT tok, {_mask(f"xor(h, h >> 13) * {_u(0xC2B2AE35)}")} AS h FROM fmix1),
hashes AS (SELECT tok, CAST(xor(h, h >> 16) AS BIGINT)
    - CASE WHEN xor(h, h >> 16) >= 2147483648 THEN 4294967296 ELSE 0 END AS h FROM fmix2)"""


def hashed_vectors_sql(tokens_sql: str, seed: int, width: int, signed: bool, extra: tuple[str, ...] = ()) -> str:
    """DuckDB statement of a hashed term vector per row of ``tokens_sql(id, tokens, *extra)``.

    The ``extra`` columns are carried along unchanged.
    """
    bucket = f"abs(h) % {width}" if signed else f"((h % {width}) + {width}) % {width}"
    value = "CASE WHEN h >= 0 THEN 1.0 ELSE -1.0 END" if signed else "1.0"
    carried = "".join(f", {c}" for c in extra)
    carried_d = "".join(f", d.{c}" for c in extra)
    return f"""WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS rid, id, tokens{carried} FROM ({tokens_sql})),
occ AS (SELECT rid, unnest(tokens) AS tok FROM docs),
{token_hash_ctes("occ", seed)},
cells AS (SELECT rid, CAST({bucket} AS INTEGER) AS bucket, sum({value}) AS v
  FROM occ JOIN hashes USING (tok) GROUP BY ALL HAVING sum({value}) <> 0)
SELECT d.id{carried_d},
    coalesce(list(c.bucket ORDER BY c.bucket) FILTER (WHERE c.bucket IS NOT NULL), CAST([] AS INTEGER[])) AS indices,
    coalesce(list(CAST(c.v AS DOUBLE) ORDER BY c.bucket) FILTER (WHERE c.bucket IS NOT NULL), CAST([] AS DOUBLE[]))
        AS "values"
FROM docs d LEFT JOIN cells c USING (rid)
GROUP BY d.rid, d.id{carried_d}"""


HASHED_COUNTS_SQL = hashed_vectors_sql(ASCII_TOKENS_FILTERED_SQL, seed=42, width=chains.RATING_WIDTH, signed=False)

SIGNED_HASHED_COUNTS_SQL = hashed_vectors_sql(UNICODE_TOKENS_FILTERED_SQL, seed=0, width=chains.LABEL_WIDTH,
                                              signed=True)


def normalized_sql(vectors_sql: str, extra: tuple[str, ...] = ()) -> str:
    """DuckDB statement dividing each vector of ``vectors_sql(id, *extra, indices, values)`` by its norm."""
    carried = "".join(f"{c}, " for c in extra)
    return f"""SELECT id, {carried}indices,
    CASE WHEN len("values") = 0 THEN "values"
         ELSE list_transform("values", lambda v: v / sqrt(list_sum(list_transform("values", lambda x: x * x))))
    END AS "values"
FROM ({vectors_sql})"""


NORMALIZED_COUNTS_SQL = normalized_sql(HASHED_COUNTS_SQL)

SIGNED_NORMALIZED_SQL = normalized_sql(SIGNED_HASHED_COUNTS_SQL)

_TOKENS_WITH_VOTE_SQL = f"""SELECT id,
    list_filter(regexp_extract_all(lower({_FILLED_TEXT}), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                lambda t: NOT list_contains([{_EXTENDED_STOP_LIST}], t)) AS tokens,
    CASE WHEN v IS NULL OR isnan(v) THEN 0.0 ELSE CAST(v AS DOUBLE) END AS vote
FROM (SELECT *, {CLEANED_VOTE_EXPR} AS v FROM labeled_reviews)"""

# The text vector shifted up by one, after the imputed vote at position 0 (left out when it is 0).
VOTE_AND_TEXT_SQL = f"""SELECT id,
    CASE WHEN vote <> 0 THEN list_prepend(0, list_transform(indices, lambda i: i + 1))
         ELSE list_transform(indices, lambda i: i + 1) END AS indices,
    CASE WHEN vote <> 0 THEN list_prepend(vote, "values") ELSE "values" END AS "values"
FROM ({normalized_sql(hashed_vectors_sql(_TOKENS_WITH_VOTE_SQL, 0, chains.LABEL_WIDTH, True, ("vote",)), ("vote",))})"""
