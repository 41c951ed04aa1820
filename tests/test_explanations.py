"""Words behind predictions add up to the scores they explain."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlens.plans import explanations
from reviewlens.plans.features import label_features
from reviewlens.plans.labels import classifier_stage, fit_classifier
from reviewlens.plans.staging import stage_reviews


def test_pushes_sum_to_the_log_odds(spark, tiny):
    labeled, unlabeled = (stage_reviews(spark.read.parquet(f"{tiny}/{name}_reviews.parquet")) for name in ("labeled", "unlabeled"))
    model = classifier_stage(fit_classifier(labeled))
    weights, intercept = Vectors.dense(model.coefficients[0]), model.intercepts[0]
    rows = label_features(unlabeled, 5).select("features", "tokens_filtered", "hashed").collect()
    words = {r.token: r for r in explanations.words_behind_predictions(spark, tiny).collect()}
    total = sum(r.push for r in words.values()) + intercept * len(rows)
    assert total == pytest.approx(sum(r.features.dot(weights) + intercept for r in rows), rel=1e-6)
    assert sum(r.occurrences for r in words.values()) == sum(len(r.tokens_filtered) for r in rows)

    token = max(words, key=lambda t: words[t].occurrences)
    alone = label_features(spark.createDataFrame([(token, "")], "reviewText string, summary string"), 4).first().hashed
    counts = [(r.tokens_filtered.count(token), r.hashed.norm(2)) for r in rows if token in r.tokens_filtered]
    assert words[token].reviews == len(counts)
    assert words[token].push == pytest.approx(alone.dot(weights) * sum(n / length for n, length in counts if length), rel=1e-6)


def test_a_model_of_many_classes_is_refused(spark):
    table = spark.createDataFrame([(i % 3, f"word{i % 3} text") for i in range(30)], "label int, reviewText string").withColumn("summary", F.lit(""))
    with pytest.raises(ValueError):
        explanations.word_pushes(table, classifier_stage(fit_classifier(table)))
