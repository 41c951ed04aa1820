"""Product ratings corrected for how strict or lenient their reviewers are.

A rating is explained as the mean of all ratings plus an offset of the product
plus an offset of the reviewer. Both kinds of offsets are fitted together by
penalized least squares, so a product that only strict people rated rises, and
one with few reviews stays near the mean.

For given product offsets the best reviewer offsets are plain averages, which
leaves a linear system with one unknown per product. Conjugate gradients solve
it: each step sends the products' values to their reviewers and back, as two
joins and two sums over the distinct pairs of product and reviewer. The
unknowns are a table, never an array on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import tables

MAX_STEPS = 1000


def is_finite(column: str) -> Column:
    """Whether a number is there and neither NaN nor infinite."""
    return F.coalesce(F.abs(F.col(column)) < float("inf"), F.lit(False))


def _by_product(pairs: DataFrame, reviewer_values: DataFrame) -> DataFrame:
    """Per product, the sum of ``value`` of its reviewers, once for each review."""
    return pairs.join(reviewer_values, "reviewerID").groupBy("asin").agg(F.sum(F.col("n") * F.col("value")).alias("back"))


def rate_fairly(rated: DataFrame, penalty: float = 1.0, tolerance: float = 1e-4) -> DataFrame:
    """``asin``, ``reviews``, ``mean_rating`` and ``fair_rating`` of every product.

    Minimizes the squared errors plus ``penalty`` times the sum of all squared
    offsets. Every ``fair_rating`` is within ``tolerance`` of the optimum. Rows
    without a product, a reviewer or a finite rating are left out; repeated rows
    count each time. Without any usable row the result is empty.
    """
    if not penalty > 0:
        raise ValueError("penalty must be positive")
    usable = rated.filter(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & is_finite("overall"))
    total = F.sum(F.col("overall").cast("double")).alias("total")
    pairs = tables.stored(usable.groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"), total), "rated-pairs")
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    above = F.sum(F.col("total") - F.col("n") * mean)
    reviewers = tables.stored(pairs.groupBy("reviewerID").agg((F.sum("n") + penalty).alias("weight"), above.alias("above")), "reviewers")
    own = pairs.groupBy("asin").agg(F.sum("n").alias("reviews"), F.sum("total").alias("total"), above.alias("above"))
    shared = _by_product(pairs, reviewers.select("reviewerID", (F.col("above") / F.col("weight")).alias("value")))
    residual = F.col("above") - F.col("back")
    diagonal = F.col("reviews") + penalty
    start = own.join(shared, "asin").select(
        "asin", "reviews", "total", F.lit(0.0).alias("offset"), residual.alias("residual"), (residual / diagonal).alias("direction"))
    state = tables.stored(start, "product-offsets")

    scaled = F.coalesce(F.sum(F.col("residual") * F.col("residual") / diagonal), F.lit(0.0)).alias("scaled")
    # No eigenvalue of the system is below the penalty, so this bounds the error of every offset.
    error = (F.sqrt(F.coalesce(F.sum(F.col("residual") * F.col("residual")), F.lit(0.0))) / penalty).alias("error")
    now = state.agg(scaled, error).first()
    for _ in range(MAX_STEPS):
        if now["error"] <= tolerance:
            break
        sent = pairs.join(state.select("asin", "direction"), "asin").groupBy("reviewerID").agg(F.sum(F.col("n") * F.col("direction")).alias("sent"))
        answered = sent.join(reviewers, "reviewerID").select("reviewerID", (F.col("sent") / F.col("weight")).alias("value"))
        image = diagonal * F.col("direction") - F.col("back")
        moved = tables.stored(state.join(_by_product(pairs, answered), "asin").withColumn("image", image).drop("back"), "product-offsets")
        length = now["scaled"] / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = moved.withColumns({
            "offset": F.col("offset") + length * F.col("direction"), "residual": F.col("residual") - length * F.col("image")})
        then, now = now, moved.agg(scaled, error).first()
        turned = F.col("residual") / diagonal + now["scaled"] / then["scaled"] * F.col("direction")
        state = moved.withColumn("direction", turned).drop("image")
    else:
        raise RuntimeError(f"the offsets did not settle in {MAX_STEPS} steps")
    return state.select("asin", "reviews", (F.col("total") / F.col("reviews")).alias("mean_rating"), (F.col("offset") + mean).alias("fair_rating"))


def fair_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every rated product's mean rating beside the rating corrected for its reviewers."""
    return rate_fairly(tables.read_table(spark, root, tables.RATED))
