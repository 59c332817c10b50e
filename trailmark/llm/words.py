"""Hashed words and word shingles of whole texts, computed on Arrow batches.

A word is a run of bytes other than the six ASCII white-space bytes; ``A-Z``
count as ``a-z``.  Every word gets a 64-bit hash: a polynomial over random
byte values, computed for all words of a batch at once from running sums.
Nothing here depends on the process, so separate tasks agree on every hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes of text hashed at once; bounds the working memory of a task whatever the length of a text.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# For models that look at words without their punctuation: other ASCII bytes than letters and digits.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = 0x9E3779B97F4A7C13
_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_SHINGLE_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for later batches."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 2 * BLOCK_BYTES)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size > 2 * BLOCK_BYTES:
            return have[:n]
        _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, stem: int) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 2**64), len(data))
    whole = mixed((sums[ends] - sums[starts]) * inverse[starts])
    if not stem:
        return whole
    return np.stack((whole, mixed((sums[np.minimum(ends, starts + stem)] - sums[starts]) * inverse[starts] + np.uint64(stem))), axis=1)


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a binary array, and where each text's words begin and end.

    Returns (hashes, offsets): text i has the words ``hashes[offsets[i]:offsets[i + 1]]``.
    Null texts have none.  ``between`` marks the byte values that separate words.
    With ``stem``, a second column has the hashes of the words' first ``stem`` bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    none = np.zeros((0, 2) if stem else 0, dtype=np.uint64)
    if not n:
        return none, np.zeros(1, dtype=np.int64)
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    if at[-1] == at[0]:
        return none, np.zeros(n + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    # A text's first byte begins a word even when the text before it ends in one.
    first = np.zeros(len(data) + 1, dtype=bool)
    first[at] = True
    hashes, begins, low = [], [], 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data) and not (first[high] or between[data[high]]):  # end the block between words
            ahead = slice(high, high + BLOCK_BYTES)
            stops = np.flatnonzero(first[ahead][:len(data[ahead])] | between[data[ahead]])
            high = high + int(stops[0]) if len(stops) else min(high + BLOCK_BYTES, len(data))
        block = data[low:high]
        word = ~between[block]
        fresh = first[low:high]
        before = np.concatenate(([False], word[:-1]))
        after = np.concatenate((word[1:] & ~fresh[1:], [False]))
        starts = np.flatnonzero(word & (fresh | ~before))
        ends = np.flatnonzero(word & ~after) + 1
        hashes.append(_hashed(block, starts, ends, stem))
        begins.append(starts + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), at).astype(np.int64)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, repeats included, with their offsets.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    counts = np.diff(offsets)
    rolled = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        rolled += words[k:k + len(rolled)] * np.uint64(pow(_SHINGLE_BASE, k + 1, 2**64))
    full = np.maximum(counts - size + 1, 0)
    out_counts = np.where(counts == 0, 0, np.maximum(full, 1))
    out_offsets = np.concatenate(([0], np.cumsum(out_counts))).astype(np.int64)
    out = np.empty(out_offsets[-1], dtype=np.uint64)
    long_texts = full > 0
    source = np.repeat(offsets[:-1][long_texts] - out_offsets[:-1][long_texts], full[long_texts])
    target = np.flatnonzero(np.repeat(long_texts, out_counts))
    out[target] = rolled[source + target]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[offsets[i]:offsets[i + 1]]
        scale = np.array([pow(_SHINGLE_BASE, k + 1, 2**64) for k in range(len(own))], dtype=np.uint64)
        out[out_offsets[i]] = np.sum(own * scale, dtype=np.uint64) + np.uint64(len(own))
    return mixed(out), out_offsets


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` of the column's bytes, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
