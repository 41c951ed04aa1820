"""The two feature-and-model chains, as Spark ML pipelines.

Rating path (star rating regression): body and summary joined by a SQL step
that skips nulls, lower-cased ASCII word tokens, Spark's English stop words,
5,000 hashed term counts (``HashingTF``, seed 42) scaled to unit length, then
unpenalized least squares with an intercept.

Label path (class label classification): body and summary joined with nulls as
empty strings, lower-cased Unicode word tokens of two or more characters, the
318-word English stop list, 1,000 signed hashed buckets (seed 0) scaled to unit
length, then L2-penalized logistic regression with inverse strength ``C``.

Every step before the model is row-local, so feature extraction runs inside the
scan's stage with no shuffle, and a fitted chain saves as one directory that
needs only the raw review columns to score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.ml.regression import LinearRegression

from reviewlens.functions.stopwords import EXTENDED_ENGLISH, spark_english
from reviewlens.operators.classifier import LabelClassifier
from reviewlens.operators.stages import ConcatColumns, SignedHashingTF
from reviewlens.schemas import TEXT_COLUMNS

RATING_WIDTH = 5000
LABEL_WIDTH = 1000

# The rating path's text step, kept as SQL so it is saved with the model.
RATING_TEXT_STATEMENT = "SELECT *, concat_ws(' ', reviewText, summary) AS text FROM __THIS__"

# ASCII word splitting: every character outside [A-Za-z0-9_] separates tokens.
ASCII_SEPARATOR_PATTERN = "\\W"
# Unicode words: maximal runs of letters, numbers and '_' of length two or more.
UNICODE_WORD_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def rating_text_stage() -> SQLTransformer:
    return SQLTransformer(statement=RATING_TEXT_STATEMENT)


def rating_feature_stages(width: int = RATING_WIDTH) -> list:
    """SQL text step, ASCII tokens, stop words, term counts, unit length -> ``norm_features``."""
    return [
        rating_text_stage(),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=ASCII_SEPARATOR_PATTERN,
                       gaps=True, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="words_filtered", stopWords=list(spark_english())),
        HashingTF(numFeatures=width, binary=False, inputCol="words_filtered", outputCol="word_vector"),
        Normalizer(inputCol="word_vector", outputCol="norm_features", p=2.0),
    ]


def rating_regressor(max_iter: int = 100) -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(featuresCol="norm_features", labelCol="overall", predictionCol="prediction",
                            loss="squaredError", fitIntercept=True, maxIter=max_iter)


def rating_chain(width: int = RATING_WIDTH, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[*rating_feature_stages(width), rating_regressor(max_iter)])


def label_text_chain(width: int = LABEL_WIDTH, text_cols: tuple[str, ...] = TEXT_COLUMNS,
                     output_col: str = "features") -> Pipeline:
    """Text columns -> unit-length signed hashed vector in ``output_col`` (a nested chain)."""
    joined = "_".join(text_cols)
    return Pipeline(stages=[
        ConcatColumns(inputCols=list(text_cols), outputCol=joined),
        RegexTokenizer(inputCol=joined, outputCol="tokens", pattern=UNICODE_WORD_PATTERN,
                       gaps=False, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="tokens", outputCol="tokens_filtered", stopWords=list(EXTENDED_ENGLISH),
                         caseSensitive=True),
        SignedHashingTF(inputCol="tokens_filtered", outputCol="hashed", numFeatures=width, seed=0, signed=True),
        Normalizer(inputCol="hashed", outputCol=output_col, p=2.0),
    ])


def label_chain(C: float = 10.0, seed: int = 43, width: int = LABEL_WIDTH, label_col: str = "label",
                tol: float = 1e-6, max_iter: int = 10000) -> Pipeline:
    """Label-path text steps followed by the classifier, fitted as one model."""
    return Pipeline(stages=[
        label_text_chain(width),
        LabelClassifier(featuresCol="features", labelCol=label_col, predictionCol="prediction",
                        C=C, seed=seed, tol=tol, maxIter=max_iter),
    ])
