"""Suffix sorting with hash-based comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search over the length
finds the longest common prefix (LCP) of two suffixes in logarithmic time. The next byte determines their
order. A mergesort uses this comparison, and its result is verified against the raw bytes. If a hash
collision produced the wrong order, the sort is retried with another base.
"""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from smeltery.llm.arrays import block_slices, mix64

HASH_BASES = tuple((mix64(np.arange(1, 9)) | np.uint64(1)).tolist())
# At 1,024 bytes and above, there are strings whose hashes modulo 2^64 collide for every base.
MAX_DEPTH = 1023
_VERIFY_BATCH_SIZE = 2**12


def powers(base: int, count: int) -> np.ndarray:
    """Return base^1 through base^count, modulo 2^64."""
    return _compute_powers(base, 1 << count.bit_length())[:count]


def prefix_hashes(data: np.ndarray, base: int) -> np.ndarray:
    """Return the polynomial hash of every prefix of `data`, from the empty prefix to the full array."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers(base, len(data)), out=hashes[1:])
    return np.cumsum(hashes, out=hashes)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bounds: np.ndarray,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts`, truncated to `lengths`, within each group defined by `bounds`.

    Returns the suffix array, as indices into `starts`, and the LCP array: the number of leading bytes each
    suffix shares with its predecessor, or -1 for the first in a group. The sort is stable.
    """
    for base in bases:
        order = _mergesort(_Suffixes(data, starts, lengths, base), bounds)
        left, right = order[:-1], order[1:]
        lcp, in_order = compare_bytes(
            data, starts[left], lengths[left], starts[right], lengths[right]
        )
        in_order[bounds[1:-1] - 1] = True
        if in_order.all():
            lcp = np.append(-1, lcp)
            lcp[bounds[:-1]] = -1
            return order, lcp
    raise ArithmeticError("the suffixes' hashes collided under every base")


def compare_bytes(
    data: np.ndarray,
    a: np.ndarray,
    a_lengths: np.ndarray,
    b: np.ndarray,
    b_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare substring pairs byte by byte. Return their LCP lengths and whether `a` sorts at or before `b`."""
    min_lengths = np.minimum(a_lengths, b_lengths)
    width = int(min_lengths.max(initial=0)) + 1
    padded = np.pad(data, (0, width))
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    lcp = np.empty(len(a), np.int64)
    for block in block_slices(len(a), _VERIFY_BATCH_SIZE):
        mismatches = windows[a[block]] != windows[b[block]]
        mismatches[np.arange(len(mismatches)), min_lengths[block]] = True
        lcp[block] = mismatches.argmax(axis=1)
    return lcp, (lcp == a_lengths) | (lcp < b_lengths) & (
        padded[a + lcp] < padded[b + lcp]
    )


class _Suffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._hashes = prefix_hashes(data, base)
        self._before = self._hashes[starts]
        self._scale = powers(base, len(data) + 1)[starts]

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether `a` sorts at or before `b` for each pair of suffixes."""
        lcp = self._common_extension(a, b)
        next_a, next_b = (
            self._data.take(self._starts[indices] + lcp, mode="clip")
            for indices in (a, b)
        )
        return (lcp == self._lengths[a]) | (lcp < self._lengths[b]) & (next_a < next_b)

    def _common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length. Repeated text is common, so test for a full match before binary searching."""
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        unequal = np.flatnonzero(~self._equal(a, b, lcp))
        a = a[unequal]
        b = b[unequal]
        limit = lcp[unequal]
        match_length = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe_length = np.minimum(match_length + (1 << bit), limit)
            match_length = np.where(
                self._equal(a, b, probe_length), probe_length, match_length
            )
        lcp[unequal] = match_length
        return lcp

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Compare substring hashes, scaling each by the other's base power to cancel the difference in offsets."""
        hash_a, hash_b = (
            self._hashes[self._starts[indices] + length] - self._before[indices]
            for indices in (a, b)
        )
        return hash_a * self._scale[b] == hash_b * self._scale[a]


def _mergesort(suffixes: _Suffixes, bounds: np.ndarray) -> np.ndarray:
    """Mergesort all groups at once, bottom-up, ranking each right-run suffix in the left run by binary search."""
    order = np.arange(bounds[-1])
    index_in_group = order - np.repeat(bounds[:-1], np.diff(bounds))
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        right = np.flatnonzero(index_in_group & width)
        left_start = right - index_in_group[right] % (2 * width)
        # Check the left run's last suffix first to skip the search for runs that are already in order.
        rank = np.where(
            suffixes.precedes(order[left_start + width - 1], order[right]), width, 0
        )
        pending = np.flatnonzero(rank == 0)
        for step in (width >> shift for shift in range(1, level + 1)):
            pivots = order[left_start[pending] + rank[pending] + step - 1]
            rank[pending] += step * suffixes.precedes(pivots, order[right[pending]])
        # Ranks only decrease within a run after a hash collision. Keep them monotonic so no suffix is lost.
        targets = np.maximum.accumulate(left_start + rank) + right - left_start - width
        merged = np.empty_like(order)
        merged[targets] = order[right]
        merged[np.delete(np.arange(len(order)), targets)] = np.delete(order, right)
        order = merged
    return order


@lru_cache(maxsize=3)
def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
