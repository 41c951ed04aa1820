"""Mix the sources of a corpus to target weights.

Every document has a fixed hash. A source contributes all documents whose hash
lies below the source's threshold, so a smaller budget always selects a subset
of what a larger one selects, and reruns agree. The threshold comes from
histograms: sizes are summed by source and hash bucket, the bucket in which the
budget runs out is divided into finer buckets, and so on until it holds one
document. Nothing is sorted, and only one small row per source reaches the
driver.

A budget above a source's size takes the whole source once or more, and the
threshold decides the remaining part.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60
#: Each pass divides a bucket into 2**STEP_BITS.
STEP_BITS = 12


@dataclass
class Share:
    """What the mix takes of one source: ``repeats`` times everything, and once more what hashes below ``cut``."""

    source: str | None
    size: int
    target: float = 0.0
    repeats: int = 0
    cut: int = 0


def document_hash(*columns: Column) -> Column:
    """A hash of ``HASH_BITS`` bits; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def budget_targets(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Divide ``total`` by weight; what exceeds ``most`` times a source's size goes to the other sources by weight."""
    targets, rest, left = {}, float(total), {s for s in sizes if weights.get(s, 0) > 0}
    while left:
        per_weight = rest / sum(weights[s] for s in left)
        full = {s for s in left if per_weight * weights[s] > most * sizes[s]}
        if not full:
            targets.update({s: per_weight * weights[s] for s in left})
            break
        targets.update({s: most * sizes[s] for s in full})
        rest = max(0.0, rest - sum(most * sizes[s] for s in full))
        left -= full
    return {s: float(targets.get(s, 0.0)) for s in sizes}


def source_sizes(docs: DataFrame, source: str = "source", size: str = "size") -> dict:
    """Total size by source; null is a source of its own.

    The result has one entry per source, like the weights a mix is asked for.
    """
    rows = docs.groupBy(source).agg(F.sum(size).alias("total")).collect()
    return {r[0]: int(r[1] or 0) for r in rows}


def _thresholds(docs: DataFrame, shares: list[Share], source: str, size: str, key: str) -> None:
    """Set each share's cut so that the documents below it come nearest to the part of the target left after whole repeats."""
    spark, docs = docs.sparkSession, docs.select(source, size, key)
    open_at = {}
    for i, s in enumerate(shares):
        s.repeats = int(s.target // s.size) if s.size else 0
        want = s.target - s.repeats * s.size
        if s.size and want > 0:
            open_at[i] = (0, want)  # bucket to divide, and what it must still give
    shift = HASH_BITS
    while open_at and shift:
        wanted = spark.createDataFrame(
            [(i, shares[i].source, bucket, want) for i, (bucket, want) in open_at.items()],
            "_share int, _source string, _bucket long, _want double",
        )
        coarse = F.shiftright(key, shift) if shift < HASH_BITS else F.lit(0).cast("long")
        inside = docs.join(F.broadcast(wanted), F.col(source).eqNullSafe(F.col("_source")) & (coarse == F.col("_bucket")))
        shift -= STEP_BITS
        histogram = inside.groupBy("_share", "_want", F.shiftright(key, shift).alias("_fine")).agg(
            F.sum(size).alias("_size"), F.count("*").alias("_rows")
        )
        # At most 2**STEP_BITS rows per source.
        running = Window.partitionBy("_share").orderBy("_fine").rowsBetween(Window.unboundedPreceding, 0)
        reached = histogram.withColumn("_sum", F.sum("_size").over(running)).where(F.col("_sum") >= F.col("_want"))
        first = reached.groupBy("_share").agg(F.min_by(F.struct("_fine", "_size", "_rows", "_sum"), "_fine").alias("b"))
        found = {r["_share"]: r["b"] for r in first.collect()}
        still_open = {}
        for i, (bucket, want) in open_at.items():
            if i not in found:  # rounding left the want a trifle above the bucket's whole size
                shares[i].cut = (bucket + 1) << (shift + STEP_BITS)
                continue
            fine, held, rows, summed = found[i]
            left = want - (summed - held)
            if rows > 1 and shift and left < held:
                still_open[i] = (fine, left)
            else:
                shares[i].cut = (fine + (2 * left >= held)) << shift
        open_at = still_open


def plan_mix(
    docs: DataFrame,
    weights: Mapping,
    total: float | None = None,
    most: float = 3.0,
    source: str = "source",
    size: str = "size",
    key: str = "key",
) -> list[Share]:
    """Find what to take of each source so that the sources' shares follow ``weights``.

    ``docs`` needs a source, a size and a :func:`document_hash` column. ``total``
    is the size of the mix (default: of all documents). A source without a weight
    is left out. No source is taken more than ``most`` times. Documents without a
    size count as 0; an empty table gives an empty plan.
    """
    sizes = source_sizes(docs, source, size)
    targets = budget_targets(sizes, weights, sum(sizes.values()) if total is None else total, most)
    shares = [Share(s, n, targets[s]) for s, n in sizes.items()]
    _thresholds(docs, shares, source, size, key)
    return shares


def apply_mix(docs: DataFrame, shares: list[Share], source: str = "source", key: str = "key") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times the mix takes the document) to every document.

    The plan has one row per source and is joined by broadcast. Existing columns
    with the new names are replaced; a source that the plan lacks is not taken.
    """
    plan = docs.sparkSession.createDataFrame(
        [(s.source, s.size, s.target, s.repeats, s.cut) for s in shares],
        "_source string, source_size long, target double, _repeats int, _cut long",
    )
    joined = docs.drop("source_size", "target").join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_source")), "left")
    copies = F.col("_repeats") + (F.col(key) < F.col("_cut")).cast("int")
    return joined.withColumn("copies", F.coalesce(copies, F.lit(0))).drop("_source", "_repeats", "_cut")


def repeated(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it."""
    return docs.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)
