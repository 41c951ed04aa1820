"""Column functions: vote cleaning, text joining, hashing, stop lists."""

from __future__ import annotations

import math

import pyarrow as pa

from reviewlens.functions.hashing import hash_token_lists, token_buckets
from reviewlens.functions.murmur import murmur3_32
from reviewlens.functions.stopwords import EXTENDED_ENGLISH, SPARK_ENGLISH, spark_english
from reviewlens.functions.text import concat_fill_nulls, concat_skip_nulls
from reviewlens.functions.vote import clean_vote, impute_vote, lenient_float_cast, strip_separators


def test_murmur3_known_values():
    hashes = murmur3_32(pa.array(["foo", "hello", "café", "", "a"]), 0)
    assert list(hashes) == [-156908512, 613153351, 605818632, 0, 1009084850]


def test_murmur3_long_and_sliced_tokens():
    tokens = pa.array(["x" * 1001, "abcde", "abcd", "abc"])
    whole = murmur3_32(tokens, 7)
    assert list(murmur3_32(tokens.slice(1, 3), 7)) == list(whole[1:])


def test_signed_hashing_of_fixed_texts():
    tokens = pa.array([["terrible"], ["great", "product", "great", "price", "stars"], []],
                      pa.list_(pa.string()))
    out = hash_token_lists(tokens, 1000, 0, True).to_pylist()
    assert out[0]["indices"] == [70] and out[0]["values"] == [-1.0]
    assert dict(zip(out[1]["indices"], out[1]["values"])) == {37: -1.0, 298: -1.0, 388: 2.0, 522: -1.0}
    assert out[2]["indices"] == [] and out[2]["size"] == 1000


def test_colliding_tokens_cancel():
    # Two tokens with opposite signs in one bucket sum to zero and leave the bucket out.
    words = [f"w{i}" for i in range(5000)]
    hashes = murmur3_32(pa.array(words), 0)
    seen = {}
    pair = None
    for word, h in zip(words, hashes):
        key = (abs(int(h)) % 1000, h >= 0)
        other = seen.get((key[0], not key[1]))
        if other:
            pair = (other, word)
            break
        seen[key] = word
    assert pair is not None
    out = hash_token_lists(pa.array([list(pair)], pa.list_(pa.string())), 1000, 0, True).to_pylist()
    assert out[0]["indices"] == []


def test_token_buckets_match_vectors():
    toks = ["great", "terrible", "café", None]
    buckets = token_buckets(pa.array(toks), 1000, 0, True).to_pylist()
    assert buckets[1] == 70 and buckets[3] is None


def test_stop_lists():
    assert len(EXTENDED_ENGLISH) == 318 and "five" in EXTENDED_ENGLISH and "don" not in EXTENDED_ENGLISH
    english = spark_english()
    assert len(english) == 181 and "don" in english and "five" not in english
    assert english == SPARK_ENGLISH


def test_vote_cleaning_edge_cases(spark):
    raw = ["1,234", "1,5", " 12 ", "1e3", "16,777,217", "NaN", None, "", "n/a", "-3.5", ".5", "Infinity"]
    df = spark.createDataFrame([(v,) for v in raw], "vote string")
    rows = df.select(strip_separators("vote").alias("s"), lenient_float_cast("vote").alias("c"),
                     clean_vote("vote").alias("v")).collect()
    cleaned = [r.v for r in rows]
    assert cleaned[:5] == [1234.0, 15.0, 12.0, 1000.0, 16777216.0]
    assert math.isnan(cleaned[5])
    assert cleaned[6:9] == [None, None, None]
    assert cleaned[9:11] == [-3.5, 0.5] and cleaned[11] == float("inf")
    assert [r.s for r in rows][:3] == ["1234", "15", " 12 "]
    assert rows[0].c is None  # a comma is not part of a number
    imputed = spark.createDataFrame([(None,), (float("nan"),), (2.0,), (float("inf"),)], "vote float") \
        .select(impute_vote("vote").alias("v")).collect()
    assert [r.v for r in imputed] == [0.0, 0.0, 2.0, float("inf")]


def test_concatenation_of_nulls(spark):
    pairs = [("a", "b"), (None, "b"), ("a", None), (None, None), ("", "b")]
    df = spark.createDataFrame(pairs, "reviewText string, summary string")
    rows = df.select(concat_skip_nulls("reviewText", "summary").alias("skip"),
                     concat_fill_nulls("reviewText", "summary").alias("fill")).collect()
    assert [r.skip for r in rows] == ["a b", "b", "a", "", " b"]
    assert [r.fill for r in rows] == ["a b", " b", "a ", " ", " b"]
