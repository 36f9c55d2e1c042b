"""Anchor (minimizer) selection for matching identical windows in a corpus without shuffling every window.

A window's anchor is its fixed-length substring with the smallest hash, as in Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003). Identical windows have the same anchor, and
consecutive windows usually share one, so a single row can represent a run of windows.
"""

from collections.abc import Iterator

import numpy as np

from tallymap.llm.batches import is_run_start

_WINDOW_BATCH_SIZE = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class AnchorFinder:
    """Finds anchors using a rolling hash, for a fixed window size and anchor length."""

    def __init__(self, window: int, anchor_length: int) -> None:
        self._window = window
        self._anchor_length = anchor_length
        size = _WINDOW_BATCH_SIZE + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverse_powers = (
            np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64))
            * _HASH_BASE
        )
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64(2 ** size.bit_length() - 1)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        scaled_hashes = (
            prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        )
        return scaled_hashes * self._inverse_powers[: len(scaled_hashes)]

    def runs(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matrices with a column per run: anchor hash, first window offset, window count, anchor position count.

        Every window belongs to exactly one run. In periodic text the same anchor is repeatedly selected at new
        positions; those windows are merged into runs of typical length.
        """
        hashes_per_window = self._window - self._anchor_length + 1
        for offset in range(0, len(data) - self._window + 1, _WINDOW_BATCH_SIZE):
            hashes = self._hashes(
                data[offset : offset + _WINDOW_BATCH_SIZE + self._window - 1]
            )
            minimizers = _sliding_minimum(
                hashes & ~self._position_mask | self._positions[: len(hashes)],
                hashes_per_window,
            )
            change_points = np.flatnonzero(is_run_start(minimizers))
            anchors = hashes[minimizers[change_points] & self._position_mask].view(
                np.int64
            )
            run_starts = np.flatnonzero(
                is_run_start(anchors) | is_run_start(change_points // hashes_per_window)
            )
            window_counts = np.diff(change_points[run_starts], append=len(minimizers))
            position_counts = np.diff(run_starts, append=len(change_points))
            yield np.array(
                [
                    anchors[run_starts],
                    offset + change_points[run_starts],
                    window_counts,
                    position_counts,
                ]
            )
