"""Batch hashing of token lists into sparse term vectors.

The functions here run inside Arrow UDFs on the executors. This module and the
hash it uses are pickled by value with the UDF, so executors need nothing but
NumPy and PyArrow installed, not this package.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlens._pickling import ship_by_value
from reviewlens.functions import murmur
from reviewlens.functions.murmur import murmur3_32

ship_by_value(murmur, __name__)


def hash_token_lists(tokens: pa.Array, width: int, seed: int, signed: bool) -> pa.StructArray:
    """Hashed term vectors of a batch of token lists, as the storage struct of a sparse vector.

    Each token is hashed with MurmurHash3 x86-32 of its UTF-8 bytes. Unsigned:
    bucket ``pmod(h, width)``, value +1. Signed: bucket ``|h| mod width`` with
    ``|h|`` in 64 bits, value +1 for ``h >= 0`` and -1 otherwise, so colliding
    tokens can cancel; buckets that sum to zero are left out. Distinct tokens
    are hashed once per batch.
    """
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    n = len(tokens)
    flat = tokens.flatten()
    parents = np.asarray(pc.list_parent_indices(tokens), dtype=np.int64)
    if flat.null_count:
        keep = np.asarray(pc.is_valid(flat))
        flat, parents = flat.filter(pa.array(keep)), parents[keep]
    encoded = pc.dictionary_encode(flat)
    hashes = murmur3_32(encoded.dictionary, seed).astype(np.int64)
    codes = np.asarray(encoded.indices, dtype=np.int64)
    if signed:
        buckets = (np.abs(hashes) % width)[codes]
        signs = np.where(hashes >= 0, 1.0, -1.0)[codes]
    else:
        buckets = (hashes % width)[codes]
        signs = np.ones(len(codes))
    keys = parents * width + buckets
    uniq, inverse = np.unique(keys, return_inverse=True)
    sums = np.bincount(inverse.ravel(), weights=signs, minlength=len(uniq))
    nonzero = sums != 0
    uniq, sums = uniq[nonzero], sums[nonzero]
    offsets = np.searchsorted(uniq // width, np.arange(n + 1, dtype=np.int64)).astype(np.int32)
    off = pa.array(offsets, pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(np.zeros(n, dtype=np.int8), pa.int8()),
            pa.array(np.full(n, width, dtype=np.int32), pa.int32()),
            pa.ListArray.from_arrays(off, pa.array((uniq % width).astype(np.int32), pa.int32())),
            pa.ListArray.from_arrays(off, pa.array(sums, pa.float64())),
        ],
        names=["type", "size", "indices", "values"],
    )


def token_buckets(tokens: pa.Array, width: int, seed: int, signed: bool) -> pa.Array:
    """Bucket of each token string, as the hashed term vectors place it."""
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    valid = np.asarray(pc.is_valid(tokens))
    filled = pc.fill_null(tokens, "")
    hashes = murmur3_32(filled, seed).astype(np.int64)
    buckets = (np.abs(hashes) if signed else hashes) % width
    return pa.array(buckets.astype(np.int32), pa.int32(), mask=~valid)
