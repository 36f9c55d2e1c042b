"""Find repeated windows in the byte strings of a single task.

The longest common prefix (LCP) values of adjacent suffixes are computed from the Burrows-Wheeler transform
(BWT) in increasing order, following Beller et al., "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). The search stops at the window size: adjacent suffixes whose LCP is still
unresolved at that point share a full window.
"""

from collections.abc import Sequence

import numpy as np

from tallymap.llm.batches import lengths_to_offsets, is_run_start, concat_ranges

_SEPARATOR = 256
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a circular text, sorted by at least the first `depth` symbols.

    Uses prefix doubling: each pass doubles the sorted depth and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -shift)
    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    ranks = np.empty(size, np.int32)
    tied = np.arange(size)
    sorted_depth = _SYMBOLS_PER_KEY
    while sorted_depth < depth and len(tied):
        run_start_mask = is_run_start(keys)
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * run_start_mask)
        tied = tied[~(run_start_mask & np.roll(run_start_mask, -1))]
        starts = suffix_array[tied]
        keys = ranks[starts].astype(np.int64) << 32 | ranks.take(
            starts + sorted_depth, mode="wrap"
        )
        order = np.argsort(keys, kind="stable")
        suffix_array[tied], keys, sorted_depth = (
            starts[order],
            keys[order],
            2 * sorted_depth,
        )
    return suffix_array


class _BackwardExtension:
    """Maps the suffix array intervals of strings to the intervals of all their one-symbol left extensions.

    Operates on runs of equal symbols in the BWT, since repetitive text produces few runs.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        self._step_back = np.empty(len(bwt), np.int32)
        self._step_back[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))

        run_start_mask = is_run_start(bwt)
        self._run_of = np.cumsum(run_start_mask, dtype=np.int32) - 1
        self._run_bounds = np.append(np.flatnonzero(run_start_mask), len(bwt)).astype(
            np.int32
        )

        run_symbols = bwt[run_start_mask]
        runs_by_symbol = np.argsort(run_symbols, kind="stable")
        repeat_indices = np.flatnonzero(~is_run_start(run_symbols[runs_by_symbol]))
        prev_runs = runs_by_symbol[repeat_indices - 1]
        next_runs = runs_by_symbol[repeat_indices]
        self._previous_alike = np.full(len(run_symbols), -1, np.int32)
        self._next_alike = np.full(len(run_symbols), len(run_symbols), np.int32)
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def __call__(
        self, left_bounds: np.ndarray, right_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_runs = self._run_of[left_bounds]
        last_runs = self._run_of[right_bounds]
        run_counts = last_runs - first_runs + 1
        run_ids = concat_ranges(first_runs, run_counts)
        interval_ids = np.repeat(np.arange(len(run_counts)), run_counts)
        first_indices = np.flatnonzero(
            self._previous_alike[run_ids] < first_runs[interval_ids]
        )
        last_indices = np.flatnonzero(
            self._next_alike[run_ids] > last_runs[interval_ids]
        )
        first_rows = np.maximum(
            self._run_bounds[run_ids[first_indices]],
            left_bounds[interval_ids[first_indices]],
        )
        last_rows = np.minimum(
            self._run_bounds[run_ids[last_indices] + 1] - 1,
            right_bounds[interval_ids[last_indices]],
        )
        # The new intervals are disjoint, so sorting the left and right bounds independently pairs them correctly.
        return np.sort(self._step_back[first_rows]), np.sort(self._step_back[last_rows])


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`, with a trailing zero."""
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    extend = _BackwardExtension(bwt)
    left_bounds = np.array([0])
    right_bounds = np.array([len(bwt) - 1])
    for length in range(max_lcp):
        left_bounds, right_bounds = extend(left_bounds, right_bounds)
        # Only intervals that end at a new boundary can produce more new boundaries.
        is_new = lcp[right_bounds + 1] == max_lcp
        if not is_new.any():
            break
        left_bounds = left_bounds[is_new]
        right_bounds = right_bounds[is_new]
        lcp[right_bounds + 1] = length
    return lcp


def find_repeated_windows(
    strings: Sequence[bytes], string_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start offset and end offset of each run of windows that occur more than once.

    `string_counts` holds the number of occurrences of each string.
    """
    lengths = np.array([len(string) + 1 for string in strings])
    offsets = lengths_to_offsets(lengths)
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16)
    symbols[offsets[1:] - 1] = _SEPARATOR

    suffix_array = sort_suffixes(symbols, window)
    shares_window = compute_lcp_array(symbols[suffix_array - 1], window) == window
    is_repeated = np.repeat(string_counts > 1, lengths)
    is_repeated[suffix_array[shares_window[:-1] | shares_window[1:]]] = True
    is_repeated &= np.arange(len(symbols)) < np.repeat(offsets[1:] - window, lengths)

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_indices = np.searchsorted(offsets, starts, side="right") - 1
    return (
        string_indices,
        starts - offsets[string_indices],
        stops - offsets[string_indices] + window - 1,
    )
