"""Divide a corpus into contiguous shards of near-equal size without breaking groups.

Groups (documents with one text) are ordered by a hash of the group key. The
largest shard is made as small as possible: a binary search finds the smallest
capacity for which walking along the groups and closing a shard whenever the
next group does not fit needs no more than the wanted number of shards.

The walk needs running sizes, not the groups themselves. They are held as
ordered segments of the hash range, 4,096 at first. A segment of several groups
counts as divisible; when a cut falls inside one, just that segment is divided
into 4,096 finer ones. The search ends when no cut falls inside a segment, so
the capacity is the exact optimum, and the driver holds a few thousand numbers
at any corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60
STEP_BITS = 12
#: Rows are numbered in this many parts of each shard at once.
SLOT_PARTS = 1024


@dataclass(frozen=True)
class Segment:
    """Groups whose hash begins at ``start``, within a range of 2**``width`` hashes."""

    start: int
    width: int
    size: int
    single: bool


def group_hash(*columns: Column) -> Column:
    """The hash that orders groups; equal values are one group, nulls too."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _segments(docs: DataFrame, key: str, size: str, within: list[Segment] | None = None) -> list[Segment]:
    """Divide the hash range, or the segments ``within``, into finer segments, one job for all."""
    width = HASH_BITS if within is None else within[0].width
    inside = docs if within is None else docs.where(F.shiftright(key, width).isin([s.start >> width for s in within]))
    fine = width - STEP_BITS
    rows = (
        inside.groupBy(F.shiftright(key, fine).alias("at"))
        .agg(F.sum(size).alias("size"), (F.min(key) == F.max(key)).alias("single"))
        .collect()
    )
    return [Segment(r["at"] << fine, fine, int(r["size"] or 0), r["single"] or fine == 0) for r in rows]


def _cut(segments: list[Segment], ends: list[int], offset: int, up: bool) -> int:
    """The place to cut at ``offset``, or next to it where a group, which is never divided, is in the way."""
    i = bisect_left(ends, offset)
    begin = ends[i] - segments[i].size
    if not segments[i].single or offset in (begin, ends[i]):
        return offset
    return ends[i] if up else begin


def feasible(segments: list[Segment], ends: list[int], shards: int, capacity: int) -> bool:
    """Whether shards that each take what fits hold everything."""
    at = 0
    for _ in range(shards):
        at = _cut(segments, ends, min(ends[-1], at + capacity), up=False)
    return at == ends[-1]


def smallest_capacity(segments: list[Segment], ends: list[int], shards: int) -> int:
    """Binary search for the smallest feasible capacity."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if feasible(segments, ends, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(segments: list[Segment], ends: list[int], shards: int, capacity: int) -> list[int]:
    """Where to cut so that no shard exceeds a feasible ``capacity`` and the sizes are as even as that allows.

    Taking what fits from the right gives the earliest place of each cut, so that
    what follows it still fits; from there on a cut is free to move towards an
    equal division of the rest.
    """
    total, earliest = ends[-1], [ends[-1]]
    for _ in range(shards - 1):
        earliest.append(_cut(segments, ends, max(0, earliest[-1] - capacity), up=True))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = at + -(-(total - at) // left)
        nearest = min((_cut(segments, ends, aim, up) for up in (False, True)), key=lambda c: abs(c - aim))
        latest = _cut(segments, ends, min(total, at + capacity), up=False)
        at = min(max(nearest, earliest[left - 1]), latest)
        cuts.append(at)
    return cuts


def shard_starts(docs: DataFrame, shards: int, key: str = "key", size: str = "size") -> list[int]:
    """Hashes at which shards 1, 2, ... begin; the largest shard is as small as whole groups allow."""
    segments = sorted(_segments(docs, key, size), key=lambda s: s.start)
    while sum(s.size for s in segments):
        ends = list(accumulate(s.size for s in segments))
        cuts = even_cuts(segments, ends, shards, smallest_capacity(segments, ends, shards))
        divided = {i for c in cuts if ends[i := min(bisect_left(ends, c), len(ends) - 1)] != c and c > 0}
        if not divided:
            after = [bisect_right(ends, c) if c else 0 for c in cuts]
            return [segments[i].start if i < len(segments) else 1 << HASH_BITS for i in after]
        width = max(segments[i].width for i in divided)
        coarse = [segments[i] for i in divided if segments[i].width == width]
        kept = set(segments) - set(coarse)
        segments = sorted([*kept, *_segments(docs, key, size, coarse)], key=lambda s: s.start)
    return [1 << HASH_BITS] * (shards - 1)


def assign_shards(docs: DataFrame, starts: list[int], identity: str, key: str = "key") -> DataFrame:
    """Add ``shard`` and ``slot``, the document's gapless position in its shard.

    Slots are given out in parts that depend on a hash of ``identity``, so a
    group of copies is spread over many tasks. Rows with one identity may swap
    slots between runs; everything else is fixed.
    """
    shard = sum(((F.col(key) >= F.lit(s)).cast("int") for s in starts), F.lit(0))
    placed = docs.withColumn("shard", shard).withColumn("_part", F.pmod(F.xxhash64(identity), F.lit(SLOT_PARTS)))
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("shard").alias("_shard"), F.col("_part").alias("_in"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(F.col(identity)))
    numbered = placed.withColumn("_position", position)
    # One row per shard and part: at most SLOT_PARTS times the number of shards.
    joined = numbered.join(F.broadcast(offsets), (F.col("shard") == F.col("_shard")) & (F.col("_part") == F.col("_in")))
    return joined.withColumn("slot", (F.col("_offset") + F.col("_position") - 1).cast("long")).drop(
        "_part", "_position", "_shard", "_in", "_offset"
    )


def write_shards(docs: DataFrame, path: str) -> None:
    """Write placed documents as one folder per shard."""
    docs.write.partitionBy("shard").parquet(path)
