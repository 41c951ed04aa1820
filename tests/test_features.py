"""Text feature stages and the feature plans, against Spark's own stages and SQL statements."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF, RegexTokenizer

from reviewlens.operators import chains
from reviewlens.operators.stages import ConcatColumns, SignedHashingTF
from reviewlens.operators.vectors import with_vector_arrays
from reviewlens.plans import corpus, features, lines, staging
from reviewlens.plans.features import apply_stages


def _texts(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                 "id bigint, reviewText string, summary string")


# Made-up review texts covering punctuation, case, contractions, accents and stop words.
FIXED = [
    "Great product, great price! Five Stars",
    "This is NOT good. Don't buy",
    "Café naïve item_2 5 x",
    "terrible",
    "",
    "the and of !!!",
]


def _by_id(df, col):
    return {r.id: r[col] for r in df.collect()}


def test_rating_path_on_fixed_texts(spark):
    df = apply_stages(_texts(spark, FIXED), chains.rating_feature_stages())
    tokens = _by_id(df, "words_filtered")
    assert tokens[0] == ["great", "product", "great", "price", "five", "stars"]
    assert tokens[1] == ["good", "buy"]
    assert tokens[2] == ["caf", "na", "ve", "item_2", "5", "x"]
    vectors = _by_id(df, "word_vector")
    assert dict(zip(vectors[0].indices, vectors[0].values)) == {447: 1, 750: 2, 974: 1, 1738: 1, 4242: 1}
    assert dict(zip(vectors[3].indices, vectors[3].values)) == {3932: 1}
    assert vectors[4].numNonzeros() == 0 and vectors[5].numNonzeros() == 0


def test_label_path_on_fixed_texts(spark):
    df = apply_stages(_texts(spark, FIXED), chains.label_text_chain().getStages())
    tokens = _by_id(df, "tokens_filtered")
    assert tokens[0] == ["great", "product", "great", "price", "stars"]
    assert tokens[1] == ["good", "don", "buy"]
    assert tokens[2] == ["café", "naïve", "item_2"]
    hashed = _by_id(df, "hashed")
    assert dict(zip(hashed[1].indices, hashed[1].values)) == {446: 1, 659: 1, 729: 1}
    assert dict(zip(hashed[2].indices, hashed[2].values)) == {259: -1, 445: 1, 632: 1}
    normed = _by_id(df, "features")
    assert math.isclose(sum(v * v for v in normed[0].values), 1.0)
    assert normed[4].numNonzeros() == 0 and normed[5].numNonzeros() == 0


def test_unsigned_mode_equals_hashing_tf(spark, small):
    text = ConcatColumns(inputCols=["reviewText", "summary"], outputCol="text", skipNulls=True)
    tok = RegexTokenizer(inputCol="text", outputCol="toks", pattern="\\W")
    df = tok.transform(text.transform(spark.read.parquet(f"{small}/labeled_reviews.parquet")))
    ours = SignedHashingTF(inputCol="toks", outputCol="ours", numFeatures=5000, seed=42, signed=False)
    theirs = HashingTF(inputCol="toks", outputCol="theirs", numFeatures=5000)
    rows = theirs.transform(ours.transform(df)).select("ours", "theirs").collect()
    assert rows and all(r.ours == r.theirs for r in rows)


def test_features_do_not_depend_on_partitioning(spark, small):
    df = spark.read.parquet(f"{small}/labeled_reviews.parquet").select("id", "reviewText", "summary")
    one = apply_stages(df.coalesce(1), chains.label_text_chain().getStages())
    many = apply_stages(df.repartition(7), chains.label_text_chain().getStages())
    key = lambda rows: sorted((r.id or 0, r.reviewText or "", r.summary or "", str(r.features)) for r in rows)
    assert key(one.select("id", "reviewText", "summary", "features").collect()) == \
        key(many.select("id", "reviewText", "summary", "features").collect())


def test_vector_arrays_drop_zeros(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.sparse(5, [1, 3], [2.0, 0.0]),), (Vectors.dense([0.0, 1.5, 0.0]),)], ["v"])
    rows = with_vector_arrays(df, "v").collect()
    assert (rows[0].indices, rows[0].values) == ([1], [2.0])
    assert (rows[1].indices, rows[1].values) == ([1], [1.5])


def _multiset(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


@pytest.mark.parametrize("plan, sql", [
    (staging.strip_separators_query, staging.STRIPPED_VOTES_SQL),
    (staging.lenient_float_cast_query, staging.CAST_VOTES_SQL),
    (staging.clean_vote_query, staging.CLEANED_VOTES_SQL),
    (staging.impute_vote_query, staging.IMPUTED_VOTES_SQL),
    (staging.fill_null_text_query, staging.FILLED_TEXT_SQL),
    (staging.concat_fill_nulls_query, staging.JOINED_TEXT_FILLED_SQL),
    (staging.concat_skip_nulls_query, staging.JOINED_TEXT_SKIPPING_NULLS_SQL),
    (staging.etl_reviews, staging.STAGED_REVIEWS_SQL),
    (staging.compact_output, staging.STAGED_REVIEWS_SQL),
    (staging.parquet_sink_staged, staging.STAGED_UNLABELED_SQL),
    (staging.count_rows, staging.STAGED_UNLABELED_COUNT_SQL),
    (staging.project_columns, staging.PROJECTED_COLUMNS_SQL),
    (staging.derive_column, staging.VOTE_REPLACED_SQL),
    (features.sql_stage, features.RATED_WITH_TEXT_SQL),
    (features.tokenize_split, features.ASCII_TOKENS_SQL),
    (features.tokenize_words, features.UNICODE_TOKENS_SQL),
    (features.remove_stop_words_extended, features.UNICODE_TOKENS_FILTERED_SQL),
    (features.remove_stop_words, features.ASCII_TOKENS_FILTERED_SQL),
    (features.hashing_tf, features.HASHED_COUNTS_SQL),
    (features.signed_hashing_tf, features.SIGNED_HASHED_COUNTS_SQL),
    (features.l2_normalize, features.NORMALIZED_COUNTS_SQL),
    (features.vectorize_text, features.SIGNED_NORMALIZED_SQL),
    (features.assemble_features, features.VOTE_AND_TEXT_SQL),
    (corpus.top_tokens, corpus.TOP_TOKENS_SQL),
    (lines.quarantine_malformed_lines, lines.QUARANTINED_LINES_SQL),
    (corpus.hash_bucket_collisions, corpus.HASH_BUCKET_COLLISIONS_SQL),
])
def test_plan_matches_its_sql(spark, small, duck_small, plan, sql):
    got = plan(spark, small).collect()
    want = duck_small.execute(sql).fetchall()
    assert _multiset(got) == _multiset(want)
