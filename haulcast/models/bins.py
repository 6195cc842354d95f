"""A block's bin indices, packed into five bits each because every pass has to transfer them."""

import math
from collections.abc import Iterator

import numpy as np

_BITS_PER_BIN = 5
NUM_BINS = 2**_BITS_PER_BIN


class PackedBins:
    """One array of bin indices per feature, packed three features to a 16-bit word.

    The leading features are stored in pairs in the low bits, and the remaining third one per word
    in the high bits.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self.shape = bins.shape
        padded = np.pad(bins.astype(np.uint16), [(0, len(bins) % 2), (0, 0)])
        low_bins, high_bins = np.split(padded, [2 * math.ceil(len(padded) / 3)])
        self._words = low_bins[::2] << _BITS_PER_BIN | low_bins[1::2]
        self._words[: len(high_bins)] |= high_bins << 2 * _BITS_PER_BIN

    def __getitem__(self, column: int) -> np.ndarray:
        if (high_index := column - 2 * len(self._words)) >= 0:
            return self._words[high_index] >> 2 * _BITS_PER_BIN
        word = self._words[column // 2]
        return (word if column % 2 else word >> _BITS_PER_BIN) & (NUM_BINS - 1)

    def sums(self, groups: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by group, feature and bin.

        ``groups`` holds arrays of row indices, and ``weights`` is aligned with their concatenation.
        Features are processed in pairs using a 2D histogram, whose marginals give the sums for each.
        """
        cells_per_group = NUM_BINS * NUM_BINS
        num_cells = len(groups) * cells_per_group
        ones = np.ones(NUM_BINS)
        group_offsets = np.arange(
            0, num_cells, cells_per_group, np.min_scalar_type(num_cells)
        )
        row_offsets = np.repeat(
            group_offsets, [len(row_indices) for row_indices in groups]
        )
        marginals = []
        for pair in self._pairs(np.concatenate(groups)):
            histograms = np.bincount(row_offsets + pair, weights, num_cells).reshape(
                -1, NUM_BINS, NUM_BINS
            )
            marginals += [histograms @ ones, ones @ histograms]
        return np.stack(marginals[: self.shape[0]], axis=1)

    def _pairs(self, row_indices: np.ndarray) -> Iterator[np.ndarray]:
        words = [word.take(row_indices) for word in self._words]
        for word in words:
            yield word & (NUM_BINS * NUM_BINS - 1)
        for i in range(0, self.shape[0] - 2 * len(words), 2):
            yield words[i] >> 2 * _BITS_PER_BIN << _BITS_PER_BIN | words[
                i + 1
            ] >> 2 * _BITS_PER_BIN
