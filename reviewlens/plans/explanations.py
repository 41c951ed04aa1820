"""Which words the label classifier's predictions come from.

A review's score is the sum of its tokens' signed bucket weights, divided by the
length of its hashed vector. A token's share in all scores is therefore its own
signed weight times the sum of 1 / length over its occurrences: the reviews are
counted first, and only distinct tokens are traced to their buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.chains import LABEL_WIDTH, label_text_chain
from reviewlens.operators.classifier import LabelClassifierModel
from reviewlens.operators.linear import linear_margin
from reviewlens.operators.vectors import with_vector_arrays
from reviewlens.plans import tables
from reviewlens.plans.features import label_features
from reviewlens.plans.labels import classifier_stage, fit_classifier
from reviewlens.plans.staging import stage_reviews


def word_pushes(staged: DataFrame, model: LabelClassifierModel) -> DataFrame:
    """Per token of ``staged`` reviews: ``occurrences``, ``reviews`` that have it, and ``push``.

    ``push`` is what the token adds to the log-odds of the larger label, summed
    over all reviews. Reviews whose signed counts cancel out have no direction and
    add nothing.
    """
    if len(model.coefficients) != 1:
        raise ValueError("only the scores of a two-class model can be split into words")
    hashed = with_vector_arrays(label_features(staged, 4).select("tokens_filtered", "hashed"), "hashed")
    length = F.sqrt(F.reduce("values", F.lit(0.0), lambda total, v: total + v * v))
    share = F.when(length > 0, 1 / length).otherwise(0.0)
    shared = hashed.select(F.col("tokens_filtered").alias("tokens"), share.alias("share"))
    once = lambda first, share: lambda t: F.struct(t.alias("token"), F.lit(1 - first).alias("occ"), F.lit(first).alias("rev"), share.alias("share"))
    tagged = F.concat(F.transform("tokens", once(0, F.col("share"))), F.transform(F.array_distinct("tokens"), once(1, F.lit(0.0))))
    counted = shared.select(F.inline(tagged)).groupBy("token").agg(
        F.sum("occ").alias("occurrences"), F.sum("rev").alias("reviews"), F.sum("share").alias("share"))
    hashing = label_text_chain(LABEL_WIDTH).getStages()[3]
    traced = hashing.transform(counted.withColumn(hashing.getInputCol(), F.array("token")))
    weight = linear_margin("hashed", model.coefficients[0], 0.0)
    return traced.select("token", "occurrences", "reviews", (weight * F.col("share")).alias("push"))


def words_behind_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The words of the unlabeled reviews, with how far each pushed their predicted labels up or down."""
    model = fit_classifier(stage_reviews(tables.read_table(spark, root, tables.LABELED, for_text=True)))
    staged = stage_reviews(tables.read_table(spark, root, tables.UNLABELED, for_text=True))
    return word_pushes(staged, classifier_stage(model))
