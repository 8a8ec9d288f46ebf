"""Find duplicate byte windows within a single task.

A window's anchor is its minimizer: the substring of a fixed, shorter length with the smallest hash (Schleimer
et al., "Winnowing", 2003). Identical windows have the same anchor at the same offset, and adjacent windows usually
share an anchor. Consecutive windows with the same anchor form a segment. Sorting only the suffixes at the anchors
and the reversed prefixes before them is therefore enough to compare all windows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from smeltery.llm.arrays import run_starts, unpack
from smeltery.llm.suffix_sort import (
    HASH_BASES,
    MAX_DEPTH,
    compare_bytes,
    powers,
    prefix_hashes,
    sort_suffixes,
)

_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `length` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 2 <= self.length <= MAX_DEPTH:
            raise ValueError(f"a window must have from 2 to {MAX_DEPTH} bytes")

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets: a power of two such that the anchor spans at least a third of a window."""
        return 1 << ((2 * self.length // 3).bit_length() - 1)

    def stretches(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Group the windows of each text into segments.

        Each segment has its `text` index, the `start` of its first window, its number of `windows`, the offset from
        that start to the anchor (`lead`) and the `anchor` hash. Segments of periodic text that repeat the bytes one
        anchor earlier are flagged `is_repeat` up front and merged, since they need no sorting.
        """
        data, bounds = unpack(texts)
        starts = range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE)
        batches = [self._stretches_from(data, bounds, start) for start in starts] or [
            np.zeros((6, 0), np.int64)
        ]
        return dict(
            zip(
                ("text", "start", "windows", "lead", "anchor", "is_repeat"),
                np.concatenate(batches, axis=1),
            )
        )

    def repeated(
        self, contents: pa.Array, leads: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the windows in each segment, and of those that also occur in an earlier segment of its group.

        Both masks are indexed by segment and anchor offset within the window. Two windows with the same offset are
        equal if their segments match for that many bytes before the anchor, and from there to the end of the window.
        """
        data, byte_bounds = unpack(contents)
        anchors = byte_bounds[:-1] + leads
        suffixes = sort_suffixes(data, anchors, byte_bounds[1:] - anchors, bounds)
        prefixes = sort_suffixes(data[::-1].copy(), len(data) - anchors, leads, bounds)
        offsets = np.arange(self.offsets)[:, None]
        is_present = (offsets <= leads) & (
            self.length - offsets <= byte_bounds[1:] - anchors
        )
        is_duplicate = np.zeros_like(is_present)
        for offset in np.flatnonzero(is_present.any(axis=1)):
            segment_ids = np.flatnonzero(is_present[offset])
            left = _prefix_equivalence_classes(*prefixes, offset)[segment_ids]
            right = _prefix_equivalence_classes(*suffixes, self.length - offset)[
                segment_ids
            ]
            window_keys = left * (len(leads) + 1) + right
            is_duplicate[offset, segment_ids] = pd.Index(window_keys).duplicated()
        return is_present.T, is_duplicate.T

    def _stretches_from(
        self, data: np.ndarray, bounds: np.ndarray, batch_start: int
    ) -> np.ndarray:
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.length - 1]
        anchor_bytes = self.length - self.offsets + 1
        prefixes = prefix_hashes(batch, HASH_BASES[0])
        hashes = prefixes[anchor_bytes:] - prefixes[:-anchor_bytes]
        hashes *= powers(pow(HASH_BASES[0], -1, 2**64), len(hashes))
        hashes *= np.uint64(HASH_BASES[1])

        # Pack the position into the low bits, so a window's minimum hash carries its position and ties break leftmost.
        position_mask = np.uint64(2**_POSITION_BITS - 1)
        min_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for level in range(self.offsets.bit_length() - 1):
            min_hashes = np.minimum(
                min_hashes[: -(1 << level)], min_hashes[1 << level :]
            )

        text_starts = (
            bounds[
                np.searchsorted(bounds, batch_start) : np.searchsorted(
                    bounds, batch_start + len(min_hashes)
                )
            ]
            - batch_start
        )
        start = np.sort(np.append(run_starts(min_hashes), text_starts))
        text_idx = np.searchsorted(bounds, batch_start + start, "right") - 1
        end = np.minimum(
            np.append(start[1:], len(min_hashes)),
            bounds[text_idx + 1] - batch_start - self.length + 1,
        )
        start, text_idx, end = (
            column[end > start] for column in (start, text_idx, end)
        )
        anchor = (min_hashes[start] & position_mask).astype(np.int64)

        period = np.diff(anchor, prepend=anchor[:1])
        size = end - start + self.length - 1
        prev_start = start - period
        in_bounds = prev_start >= np.maximum(bounds[text_idx] - batch_start, 0)
        candidates = np.flatnonzero(
            (period > 0) & in_bounds & (hashes[anchor] == hashes[anchor - period])
        )
        is_repeat = np.zeros(len(start), bool)
        if len(candidates):
            is_repeat[candidates] = (
                compare_bytes(
                    batch,
                    prev_start[candidates],
                    size[candidates],
                    start[candidates],
                    size[candidates],
                )[0]
                == size[candidates]
            )
        group_starts = run_starts(
            np.where(is_repeat, -1, np.arange(len(start))), text_idx
        )
        n_windows = np.add.reduceat(end - start, group_starts)
        start, text_idx, anchor = (
            start[group_starts],
            text_idx[group_starts],
            anchor[group_starts],
        )
        text_offset = batch_start + start - bounds[text_idx]
        anchor_hash = hashes[anchor].view(np.int64)
        return np.stack(
            [
                text_idx,
                text_offset,
                n_windows,
                anchor - start,
                anchor_hash,
                is_repeat[group_starts],
            ]
        )


def runs_by_row(
    mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, last column and length of each run of True values, splitting runs at multiples of `width`."""
    transitions = np.diff(mask.reshape(-1, width), axis=1, prepend=False, append=False)
    start, end = np.flatnonzero(transitions).reshape(-1, 2).T
    row, last_col = np.divmod(end - end // (width + 1) - 1, mask.shape[1])
    return row, last_col, end - start


def _prefix_equivalence_classes(
    order: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    """Return a class id for each suffix. Suffixes in the same group share an id if their first `depth` bytes match."""
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(lcp < depth)
    return classes
