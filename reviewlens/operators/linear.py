"""Linear models given as coefficient tables.

A coefficient table has one row per feature index, ``(idx int, weight
double)``, plus ``idx = -1`` for the intercept. It is how fitted models are
exported for review, and how a model defined outside Spark ML is applied.

Scoring is a sparse dot product inside the JVM: the weights become one array
literal in the plan and each row sums ``w[i] * v`` over its non-zero entries,
with no shuffle and no Python. The weights are collected to the driver once,
which is bounded by the feature width (checked against ``MAX_WIDTH``), not by
the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.vectors import vector_struct

MAX_WIDTH = 1 << 22

def double_array(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` column built from one JSON literal.

    Spark folds it into a single array constant when planning, where a list
    literal would become one expression per element.
    """
    text = json.dumps([float(v) for v in values], allow_nan=True).replace("Infinity", '"Infinity"')
    text = text.replace('-"Infinity"', '"-Infinity"').replace("NaN", '"NaN"')
    return F.from_json(F.lit(text), T.ArrayType(T.DoubleType()), {"allowNonNumericNumbers": "true"})


def coefficient_table(spark: SparkSession, weights: Sequence[float], intercept: float) -> DataFrame:
    """Coefficient table of ``weights`` (indices 0..n-1) and ``intercept`` (index -1)."""
    values = double_array([float(intercept), *weights])
    return spark.range(1).select(F.posexplode(values).alias("pos", "weight")).select(
        (F.col("pos") - 1).cast("int").alias("idx"), F.col("weight"))


def collect_coefficients(coefficients: DataFrame) -> tuple[list[float], float]:
    """Dense weights and the intercept of a coefficient table (size-checked)."""
    rows = coefficients.limit(MAX_WIDTH + 2).collect()
    if len(rows) > MAX_WIDTH + 1:
        raise ValueError(f"coefficient table wider than {MAX_WIDTH}")
    by_idx = {int(r["idx"]): float(r["weight"]) for r in rows}
    width = max((i for i in by_idx if i >= 0), default=-1) + 1
    return [by_idx.get(i, 0.0) for i in range(width)], by_idx.get(-1, 0.0)


def linear_margin(features: str | Column, weights: Sequence[float], intercept: float) -> Column:
    """``intercept + w . x`` for a vector column, summed over its stored entries."""
    return struct_margin(vector_struct(features), weights, intercept)


def struct_margin(v: Column, weights: Sequence[float], intercept: float) -> Column:
    """:func:`linear_margin` over a vector already in storage-struct form (see ``vector_struct``)."""
    w = double_array(weights)
    width = len(weights)

    def term(i, x):
        return F.when(i < width, F.element_at(w, i + 1) * x).otherwise(F.lit(0.0))

    dense = F.transform(v["values"], lambda x, i: term(i, x))
    sparse = F.zip_with(v["indices"], v["values"], lambda i, x: term(i, x))
    terms = F.when(v["type"] == 1, dense).otherwise(sparse)
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) + F.lit(float(intercept))


def score_linear(df: DataFrame, features_col: str, coefficients: DataFrame,
                 output_col: str = "prediction") -> DataFrame:
    """Append ``w . x + b``, neither rounded nor clipped."""
    weights, intercept = collect_coefficients(coefficients)
    return df.withColumn(output_col, linear_margin(features_col, weights, intercept))


def classify_linear(df: DataFrame, features_col: str, coefficients: DataFrame,
                    classes: tuple[float, float] = (0.0, 1.0), output_col: str = "prediction") -> DataFrame:
    """Two-class logistic model: the second class when ``w . x + b > 0``, else the first."""
    weights, intercept = collect_coefficients(coefficients)
    margin = linear_margin(features_col, weights, intercept)
    return df.withColumn(output_col, F.when(margin > 0, F.lit(classes[1])).otherwise(F.lit(classes[0])))
