"""Corpus statistics that size and review the text features.

All of these aggregate tokens across the whole table. Each is one or two
hash aggregations with map-side partial aggregation, so a very frequent token
(or a product holding a tenth of all reviews) is pre-counted inside each task
before any shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.chains import LABEL_WIDTH, RATING_WIDTH
from reviewlens.operators.stages import token_bucket_udf
from reviewlens.plans import features, tables
from reviewlens.plans.features import label_features, rating_features
from reviewlens.plans.staging import stage_reviews

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01
TOP_TOKENS = 50


def label_tokens(df: DataFrame) -> DataFrame:
    """Label-path tokens after the extended stop list, one array per review."""
    return label_features(df, 3).select(F.col("tokens_filtered").alias("tokens"))


def rating_tokens(df: DataFrame) -> DataFrame:
    """Rating-path tokens after Spark's stop list, one array per review."""
    return rating_features(df, 3).select(F.col("words_filtered").alias("tokens"))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct label-path tokens over all labeled reviews."""
    tokens = label_tokens(tables.read_table(spark, root, tables.LABELED, for_text=True))
    return tokens.select(F.explode("tokens").alias("token")).agg(
        F.approx_count_distinct("token", rsd=DISTINCT_RSD).cast("double").alias("distinct_tokens_estimate"))


def approx_vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned votes (null and NaN left out)."""
    staged = stage_reviews(tables.read_table(spark, root, tables.LABELED))
    vote = F.col("vote")
    valid = staged.filter(vote.isNotNull() & ~F.isnan(vote))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    found = valid.agg(F.percentile_approx("vote", qs, QUANTILE_ACCURACY).alias("votes"))
    return found.select(F.posexplode(qs).alias("pos", "q"), "votes").select(
        "q", F.element_at("votes", F.col("pos") + 1).cast("float").alias("vote"))


def bucket_collisions(tokens: DataFrame, path: str, width: int, seed: int, signed: bool) -> DataFrame:
    """Per bucket: distinct tokens in it and all their occurrences."""
    per_token = (tokens.select(F.explode("tokens").alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    bucket = token_bucket_udf(width, seed, signed)
    return (per_token.withColumn("bucket", bucket(F.col("token")))
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("distinct_tokens"), F.sum("occurrences").alias("occurrences"))
            .select(F.lit(path).alias("path"), "bucket", "distinct_tokens", "occurrences"))


def hash_bucket_collisions(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct tokens share each bucket, on the rating path and on the label path."""
    labeled = tables.read_table(spark, root, tables.LABELED, for_text=True)
    rating = bucket_collisions(rating_tokens(labeled), "rating", RATING_WIDTH, seed=42, signed=False)
    label = bucket_collisions(label_tokens(labeled), "label", LABEL_WIDTH, seed=0, signed=True)
    return rating.unionByName(label)


def token_counts(tokens: DataFrame) -> DataFrame:
    """Per token: all occurrences, and the number of reviews holding it at least once.

    Both counts come from one explode and one aggregation: each review emits
    every token occurrence and, once more, each of its distinct tokens, tagged.
    """
    tagged = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("rev"))),
        F.transform(F.array_distinct("tokens"),
                    lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("rev"))),
    )
    return (tokens.select(F.inline(tagged))
            .groupBy("token")
            .agg(F.sum("occ").cast("bigint").alias("occurrences"), F.sum("rev").cast("bigint").alias("reviews")))


def top_tokens(spark: SparkSession, root: str, k: int = TOP_TOKENS) -> DataFrame:
    """The ``k`` most frequent label-path tokens, ties by token in code point order."""
    tokens = label_tokens(tables.read_table(spark, root, tables.LABELED, for_text=True))
    top = token_counts(tokens).orderBy(F.desc("occurrences"), F.asc("token")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("token")))
    return top.withColumn("rank", rank.cast("int"))


# ---- the same results stated in SQL (DuckDB dialect), used as tests of the plans above -------

TOP_TOKENS_SQL = f"""WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, tokens FROM ({features.UNICODE_TOKENS_FILTERED_SQL})),
occ AS (SELECT rid, unnest(tokens) AS tok FROM docs),
counts AS (SELECT tok AS token, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM occ GROUP BY tok)
SELECT token, occurrences, reviews,
    CAST(row_number() OVER (ORDER BY occurrences DESC, token ASC) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= {TOP_TOKENS}"""


def _collisions_sql(path: str, tokens_sql: str, seed: int, width: int, signed: bool) -> str:
    bucket = f"abs(h) % {width}" if signed else f"((h % {width}) + {width}) % {width}"
    return f"""(WITH occ AS (SELECT 0 AS rid, unnest(tokens) AS tok FROM ({tokens_sql})),
{features.token_hash_ctes("occ", seed)},
per_token AS (SELECT tok, count(*) AS occurrences FROM occ GROUP BY tok)
SELECT '{path}' AS path, CAST({bucket} AS INTEGER) AS bucket, count(*) AS distinct_tokens,
    CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM per_token JOIN hashes USING (tok)
GROUP BY ALL)"""


HASH_BUCKET_COLLISIONS_SQL = (
    _collisions_sql("rating", features.ASCII_TOKENS_FILTERED_SQL, 42, RATING_WIDTH, signed=False)
    + "\nUNION ALL\n"
    + _collisions_sql("label", features.UNICODE_TOKENS_FILTERED_SQL, 0, LABEL_WIDTH, signed=True)
)
