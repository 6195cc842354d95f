"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    mix,
    concat_ranges,
    hash_words,
)
from haulcast.llm.workers import iter_text_slices

SKETCH_TYPE = "n_shingles long, digest binary, bands array<long>, signature array<long>"

# Sized so that the shingles-by-permutations matrix of one batch fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash sketching sized to meet them.

    A pair exactly at ``threshold`` can be missed by sharing no band or by being underestimated,
    each with probability at most ``miss_probability``. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    bits: int = 2
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold < 1:
            raise ValueError("The threshold must be at least 0.5 and below 1.")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability, 1 - self.threshold**self.band_rows)
        )

    @cached_property
    def permutations(self) -> int:
        """The number of permutations needed for all bands, rounded up to fill 64-bit words."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified on its full shingle sets."""
        trials = self.permutations
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        log_pmf = (
            math.log(math.comb(trials, n))
            + n * math.log(p_match)
            + (trials - n) * math.log1p(-p_match)
            for n in range(trials + 1)
        )
        cdf = accumulate(map(math.exp, log_pmf))
        return self._corrected(sum(prob <= self.miss_probability for prob in cdf))

    def reaches_threshold[Sizes](self, intersection: Sizes, union: Sizes) -> Sizes:
        """Check ``intersection / union >= threshold`` in exact arithmetic, on numbers or columns."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return intersection * denominator >= union * numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
        """
        return [
            shingles
            for batch in iter_text_slices(texts)
            for shingles in self._shingle_sets(batch)
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return ``shingle_sets`` as an Arrow list array."""
        sets = self.shingle_sets(texts)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, shingle set digest, band keys and packed signature."""
        sets = self.shingle_sets(texts)
        min_hashes = np.full((len(sets), self.permutations), 2**32 - 1, np.uint32)
        seeds = mix(np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        for row_mins, shingles in zip(min_hashes, sets):
            hashes = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                permuted += increments
                np.minimum(row_mins, permuted.min(axis=0), out=row_mins)
        min_hashes = mix(min_hashes + seeds)

        # Band keys use full hash values; b-bit values would collide by chance in a large corpus.
        banded = min_hashes[:, : self.bands * self.band_rows].reshape(
            len(sets), self.bands, -1
        )
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            "bands": to_list_array(banded.sum(axis=2).view(np.int64)),
            "signature": to_list_array(np.hstack(bit_planes).view(np.int64)),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate a packed signature's Jaccard similarity to each candidate from matching bits."""
        diff_planes = (
            (candidates ^ signature)
            .view(np.uint64)
            .reshape(-1, self.bits, self.permutations // 64)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.permutations - n_mismatches)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for chance low-bit collisions."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        padding = self.shingle_words - 1
        # Zero-pad between texts so that a short text still fills one complete shingle.
        starts = offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + padding * len(texts), np.uint64)
        padded[concat_ranges(starts, lengths)] = word_hashes
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = shingles * GOLDEN_GAMMA + padded[shift : shift + len(shingles)]
        shingles = mix(shingles)

        counts = np.maximum(lengths - padding, lengths > 0)
        sorted_rows = (
            np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
        )
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_rows
        ]
