"""Word n-gram shingling, MinHash LSH banding, and exact set intersection sizes."""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import xxhash

from tallymap.llm.batches import sorted_distinct

# A set of bands is stored as a bitmask in a single long.
MAX_BANDS = 63

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLE_BATCH_SIZE = 2048

# Very long texts are split into words one chunk at a time.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,262144}\S*", re.DOTALL)


def hash_shingles(text: str, words_per_shingle: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct word n-grams, ignoring case and whitespace differences.

    A text with fewer than `words_per_shingle` words yields a single shingle. A text with no words yields none.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
    )
    shingles = word_hashes
    for offset in range(1, min(words_per_shingle, len(word_hashes))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return sorted_distinct(shingles)


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band that detect a pair at `threshold` with probability at least `recall`.

    More rows per band give fewer false positives but require more bands, so use as many as `max_hashes` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("Expected 0 < threshold <= 1 and 0 < recall < 1.")
    for rows_per_band in range(max_hashes, 0, -1):
        for bands in range(1, min(MAX_BANDS, max_hashes // rows_per_band) + 1):
            if 1 - (1 - threshold**rows_per_band) ** bands >= recall:
                return bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


class BandHasher:
    """Compute MinHash band hashes. Two sets collide in a band with probability `similarity ** rows_per_band`."""

    def __init__(self, bands: int, rows_per_band: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._multipliers = (
            rng.integers(2**32, size=(bands * rows_per_band, 1), dtype=np.uint32) | 1
        )
        self._combiners = (
            rng.integers(2**64, size=(bands, rows_per_band), dtype=np.uint64) | 1
        )

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
        hashes = (shingles >> 32).astype(np.uint32)
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        signature = np.min(
            [(self._multipliers * batch).min(axis=1) for batch in batches], axis=0
        )
        return (
            (signature.reshape(self._combiners.shape) * self._combiners)
            .sum(axis=1)
            .view(np.int64)
        )


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    common = np.intersect1d(
        *(sorted_distinct(np.concatenate(side)) for side in (left, right)),
        assume_unique=True,
    )

    def build_incidence_matrix(
        shingle_sets: Sequence[np.ndarray], columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(shingle_sets), len(columns)), np.float32)
        for row, shingles in zip(matrix, shingle_sets, strict=True):
            in_range = shingles[
                shingles.searchsorted(columns[0]) : shingles.searchsorted(
                    columns[-1], "right"
                )
            ]
            indices = columns.searchsorted(in_range)
            row[indices[columns[indices] == in_range]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _SHINGLE_BATCH_SIZE):
        columns = common[start : start + _SHINGLE_BATCH_SIZE]
        counts += (
            build_incidence_matrix(left, columns)
            @ build_incidence_matrix(right, columns).T
        )
    return counts
