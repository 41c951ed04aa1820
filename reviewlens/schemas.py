"""Fixed record schemas of the review feeds and of the staged table.

Review JSON is always read against one of these declared schemas, never an
inferred one: inference costs a full extra pass over the input and would let a
single odd record change column types for everyone downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every review record carries, in record order.
SHARED_FIELDS = [
    T.StructField("vote", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.TimestampType()),
]

# Reviews with a star rating, the rating regressor's training input.
RATED = T.StructType([T.StructField("overall", T.FloatType()), *SHARED_FIELDS])

# Reviews without a target, the rating regressor's scoring input.
UNLABELED = T.StructType(list(SHARED_FIELDS))

# Keyed reviews with a class label; also used to read keyed scoring input,
# where the label key is absent and so reads as null.
LABELED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    *SHARED_FIELDS,
])

# The five-column table the ETL writes and the classifier reads.
STAGED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("vote", T.FloatType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
])

# Schema of each feed of the raw line table.
FEED_SCHEMAS = {
    "rated": RATED,
    "unrated": UNLABELED,
    "labeled": LABELED,
    "unlabeled": LABELED,
}

TEXT_COLUMNS = ("reviewText", "summary")
