"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

A term is a pair of neighbouring words, weighted by how often the text has it.
The hash of every term votes on each bit with its weight, and the majority sets
the bit, so the share of bits in which two fingerprints differ estimates the
angle between the texts' weighted terms.

The search cuts fingerprints into more blocks than the radius. Two fingerprints
within the radius then agree in at least one whole block. For each block there is
a table of all fingerprints that puts this block first, and a query looks up
those that share it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reviewlens._pickling import ship_by_value

ship_by_value(__name__)

#: A fingerprint is so many 64-bit numbers.
PARTS = 4
BITS = 64 * PARTS
#: Terms whose bits are counted at once.
CHUNK = 16_384

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.arange(1, PARTS + 1, dtype=np.uint64) * _STEP


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def simhash(text: str | None) -> np.ndarray:
    """The fingerprint of a text; that of a text without words is all zeros."""
    words = text.encode().split() if text else []
    if not words:
        return np.zeros(PARTS, np.int64)
    each = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    terms, counts = np.unique(_mixed(each[:-1] * _STEP + each[1:]) if len(each) > 1 else each, return_counts=True)
    weights = np.floor(1 + np.log2(counts)).astype(np.float32)  # whole numbers, so that sums are exact in any order
    votes = np.zeros(BITS)
    for at in range(0, len(terms), CHUNK):
        bits = np.unpackbits(_mixed(terms[at : at + CHUNK, None] + _SALTS).view(np.uint8), axis=1)
        votes += weights[at : at + CHUNK] @ bits
    return np.packbits(2 * votes > weights.sum(dtype=np.float64)).view(np.int64)


@pandas_udf(T.ArrayType(T.LongType()))
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; null, empty and wordless texts have that of no terms."""
    return pd.Series([simhash(t) for t in texts])


def as_text(found: Column) -> Column:
    """A fingerprint in lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(found, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    parts = (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PARTS))
    return sum(parts, F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the angle between two texts' terms: 1 for equal fingerprints, 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def _blocks(found: Column, radius: int) -> Column:
    """At least ``radius`` + 1 blocks of bits, each from one of the numbers."""
    cuts = radius // PARTS + 1
    edges = [64 * i // cuts for i in range(cuts + 1)]
    cut = lambda part, low, high: F.shiftrightunsigned(F.shiftleft(F.get(found, F.lit(part)), 64 - high), 64 - high + low)
    return F.array(*(cut(part, low, high) for part in range(PARTS) for low, high in zip(edges, edges[1:])))


def _tables(kinds: DataFrame, name: str, radius: int) -> DataFrame:
    """Each fingerprint once per block, under the number and the bits of that block."""
    return kinds.select(F.posexplode(_blocks(F.col(name), radius)).alias("table", "block"), "*")


def count_near(documents: DataFrame, queries: DataFrame, radius: int = 7, column: str = "fingerprint") -> DataFrame:
    """For each fingerprint in ``queries``, ``n_within``: how many rows of ``documents`` have one within ``radius`` bits.

    Equal fingerprints are looked up once, however many rows share them. Null
    fingerprints match nothing and are left out. A radius of up to 7 needs blocks of
    32 bits, of which even billions of unrelated fingerprints share few.
    """
    kinds = documents.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("found")).agg(F.count("*").alias("n"))
    wanted = queries.where(F.col(column).isNotNull()).select(F.col(column).alias("query")).distinct()
    met = _tables(kinds, "found", radius).join(_tables(wanted, "query", radius), ["table", "block"])
    agree = F.zip_with(_blocks(F.col("found"), radius), _blocks(F.col("query"), radius), lambda a, b: a == b)
    # A pair that shares several blocks counts in the first of these tables only.
    near = met.where((distance(F.col("found"), F.col("query")) <= radius) & (F.array_position(agree, True) == F.col("table") + 1))
    return near.groupBy(F.col("query").alias(column)).agg(F.sum("n").alias("n_within"))
