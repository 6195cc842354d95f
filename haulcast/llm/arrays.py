"""Vectorized NumPy helpers for text batches. Ragged arrays are stored as values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return 64-bit word hashes and each text's offsets into them."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    _, offset_buffer, byte_buffer = tokens.values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(tokens.values) + 1)
    lengths = np.diff(offsets)
    is_word = lengths > 0
    starts = offsets[:-1][is_word]
    lengths = lengths[is_word]

    # Words are read eight bytes at a time; the shift drops the bytes beyond a word's end.
    padded = byte_buffer.to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    bytes_left = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    hashes = np.add.reduceat(
        mix(mix(chunks) + bytes_left * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
