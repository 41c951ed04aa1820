"""Vectorized 32-bit MurmurHash3 (x86 variant) over Arrow string arrays.

Both text paths hash tokens with the standard MurmurHash3_x86_32 of their
UTF-8 bytes. Spark's ``HashingTF`` uses seed 42 and cannot take another seed or
a sign, so the label path (seed 0, signed) needs its own hash. This module
hashes a whole Arrow batch of distinct tokens at once with NumPy: tokens are
ordered by block count so that each 4-byte block round touches a contiguous
prefix of the still-active tokens, and the work is proportional to the total
byte length of the batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# MurmurHash3_x86_32 mixing constants (public algorithm constants).
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M = np.uint32(5)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def murmur3_32(tokens: pa.Array, seed: int) -> np.ndarray:
    """Signed 32-bit MurmurHash3 of each string's UTF-8 bytes.

    ``tokens`` is a ``pa.StringArray`` (or ``LargeStringArray``) without nulls.
    Returns an ``int32`` NumPy array of the same length.
    """
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    n = len(tokens)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    if tokens.offset:
        tokens = pa.concat_arrays([tokens])
    off_type = np.int64 if pa.types.is_large_string(tokens.type) else np.int32
    offsets = np.frombuffer(tokens.buffers()[1], dtype=off_type, count=n + 1).astype(np.int64)
    data_buf = tokens.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    # Pad so that a 4-byte gather past the last token never reads out of range.
    data = np.concatenate([data, np.zeros(4, dtype=np.uint8)])

    lengths = offsets[1:] - offsets[:-1]
    nblocks = lengths // 4
    order = np.argsort(-nblocks, kind="stable")
    starts = offsets[:-1][order]
    sorted_blocks = nblocks[order]
    h = np.full(n, np.uint32(seed & 0xFFFFFFFF), dtype=np.uint32)

    max_blocks = int(sorted_blocks[0]) if n else 0
    if max_blocks:
        # active[j] = number of tokens with more than j blocks (a prefix after sorting).
        counts = np.bincount(sorted_blocks, minlength=max_blocks + 1)
        active = n - np.cumsum(counts)[:-1]
        for j in range(max_blocks):
            m = int(active[j])
            pos = starts[:m] + 4 * j
            k = (data[pos].astype(np.uint32)
                 | (data[pos + 1].astype(np.uint32) << np.uint32(8))
                 | (data[pos + 2].astype(np.uint32) << np.uint32(16))
                 | (data[pos + 3].astype(np.uint32) << np.uint32(24)))
            hm = h[:m] ^ _mix_k(k)
            h[:m] = _rotl(hm, 13) * _M + _N

    # Tail: the last len % 4 bytes, little-endian, mixed once.
    sorted_len = lengths[order]
    tail = sorted_len % 4
    tail_pos = starts + 4 * sorted_blocks
    k = np.zeros(n, dtype=np.uint32)
    for b in (2, 1, 0):
        has = tail > b
        byte = data[np.where(has, tail_pos + b, 0)].astype(np.uint32)
        k = np.where(has, k | (byte << np.uint32(8 * b)), k)
    has_tail = tail > 0
    h = np.where(has_tail, h ^ _mix_k(k), h)

    # Finalization.
    h = h ^ sorted_len.astype(np.uint32)
    h = h ^ (h >> np.uint32(16))
    h = h * _F1
    h = h ^ (h >> np.uint32(13))
    h = h * _F2
    h = h ^ (h >> np.uint32(16))

    out = np.empty(n, dtype=np.uint32)
    out[order] = h
    return out.view(np.int32)
