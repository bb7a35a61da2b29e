"""Vectorized version of the bitmap filter in `fingerprints`, for buckets that contain many sets.

A 64-bit fingerprint cannot prune pairs that are allowed to differ in more than 64 elements. Each
set therefore also has a *bitmap*, built the same way, whose width is a power of two that grows with
the set size. XOR-folding a bitmap gives the bitmap of half the width, so any two are comparable.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS_PER_MEMBER = 1.5
_WORDS_PER_BATCH = 1 << 19


def bitmaps_of(hashes: pa.Array) -> pa.Array:
    """Build a bitmap, as bytes, for each list of distinct 64-bit hashes."""
    sizes = pc.list_value_length(hashes).to_numpy()
    widths = 2 ** np.ceil(np.log2(np.maximum(sizes * _BITS_PER_MEMBER / 64, 1))).astype(
        np.int64
    )
    offsets = np.append(0, np.cumsum(widths))
    bit_pos = hashes.flatten().to_numpy() & np.repeat(widths * 64 - 1, sizes)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words, np.repeat(offsets[:-1], sizes) + (bit_pos >> 6), 1 << (bit_pos & 63)
    )
    buffers = [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


class BitmapFilter:
    """Prunes dissimilar pairs of `sets`, a table with `size`, `print`, `bitmap` and `shareable`.

    The sets must be sorted by size and are identified by row index.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction) -> None:
        num, denom = threshold.as_integer_ratio()
        self._size = sets["size"].to_numpy()
        self._print = sets["print"].to_numpy().view(np.uint64)
        self._words = np.frombuffer(b"".join(sets["bitmap"].to_numpy()), np.uint64)
        self._width = pc.binary_length(sets["bitmap"]).to_numpy().astype(np.int64) // 8
        self._start = np.cumsum(self._width) - self._width
        # Per set: the maximum size of a match, and its share of a pair's allowed Hamming distance.
        self._reach = sets["shareable"].to_numpy() * (denom + num) // num - self._size
        self._slack = -(self._size * (num - denom) // (denom + num))

    def possible_pairs(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        """Yield batches of candidate pairs `(a, b)` from two sorted arrays of row indices.

        The candidates include every similar pair with `a < b`.
        """
        left = left[self._reach[left] >= self._size[left]]
        tolerance = np.minimum(self._slack, 64).astype(np.uint8)
        right_sizes = self._size[right]
        right_fingerprints = self._print[right]
        right_tolerance = tolerance[right]
        batch_size = _WORDS_PER_BATCH // (len(right) + 1) + 1
        for start in range(0, len(left), batch_size):
            batch = left[start : start + batch_size]
            span = slice(
                np.searchsorted(right, batch[0], "right"),
                np.searchsorted(right_sizes, self._reach[batch].max(), "right"),
            )
            hamming_dist = np.bitwise_count(
                self._print[batch, None] ^ right_fingerprints[span]
            )
            flat_indices = np.flatnonzero(
                hamming_dist <= tolerance[batch, None] + right_tolerance[span]
            )
            row, column = np.divmod(flat_indices, hamming_dist.shape[1])
            a, b = batch[row], right[span][column]
            is_candidate = (
                (a < b)
                & (self._size[b] <= self._reach[a])
                & (self._size[a] <= self._reach[b])
            )
            yield from self._by_bitmaps(a[is_candidate], b[is_candidate])

    def _by_bitmaps(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        # Group pairs by bitmap widths. Both are powers of two, so their sum identifies them.
        width_sums = self._width[left] + self._width[right]
        for width_sum in np.unique(width_sums):
            pairs = np.flatnonzero(width_sums == width_sum)
            batch_size = _WORDS_PER_BATCH // width_sum + 1
            for start in range(0, len(pairs), batch_size):
                a = left[pairs[start : start + batch_size]]
                b = right[pairs[start : start + batch_size]]
                narrow, wide = self._bitmaps(a), self._bitmaps(b)
                folded = np.bitwise_xor.reduce(
                    wide.reshape(len(b), -1, narrow.shape[1]), axis=1
                )
                hamming_dist = np.bitwise_count(narrow ^ folded).sum(axis=1)
                is_candidate = hamming_dist <= self._slack[a] + self._slack[b]
                if is_candidate.any():
                    yield a[is_candidate], b[is_candidate]

    def _bitmaps(self, same_width_indices: np.ndarray) -> np.ndarray:
        width = self._width[same_width_indices[0]]
        return self._words[self._start[same_width_indices, None] + np.arange(width)]
