"""Blocking keys for finding lines within a small edit distance of each other.

A short line gets one key per deletion variant within its edit budget, so two similar short lines
always share a key. For a longer line, the hashes of its character n-grams or word bigrams are
sorted, and each window of three among the smallest hashes forms a key. As with a MinHash band, the
collision probability is roughly the cube of the features' Jaccard similarity, but each feature only
needs to be hashed once.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    encode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    overlay,
    replace,
    sequence,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from haulcast.llm.expressions import let

MAX_SHORT_LINE_LENGTH = 14

# Feature kind by minimum line length. Positive values are character n-gram sizes, which increase
# with length because unrelated long lines share too many short n-grams.
_DELETIONS, _WORD_PAIRS = 0, -1
_MIN_PROSE_LENGTH = 160
_FEATURES_BY_MIN_LENGTH = {
    0: _DELETIONS,
    MAX_SHORT_LINE_LENGTH + 1: 4,
    24: 6,
    56: 8,
    _MIN_PROSE_LENGTH: _WORD_PAIRS,
}

# Lines above this mean word length (e.g. scripts without spaces) also use character n-grams.
_LONGEST_MEAN_WORD, _UNSPACED_GRAM = 12, 5

_HASHES_PER_KEY = 3
_KEYS_PER_LINE = 32


def generate_blocking_keys(
    lines: DataFrame, passthrough_col: str, min_similarity: float
) -> DataFrame:
    """Return one row per 64-bit blocking ``key`` of each ``line``, along with ``passthrough_col``."""
    similarity = Fraction(str(min_similarity))
    line, kind, hashes = map(col, ["line", "kind", "hashes"])
    features = (
        when(kind == _DELETIONS, _deletion_hashes(line, similarity))
        .when(kind == _WORD_PAIRS, _bottom_k_hashes(_word_bigram_hashes(line)))
        .otherwise(_bottom_k_hashes(_char_ngram_hashes(line, kind)))
    )
    # Compute the length once: it scans the line, and a generator would repeat that per reference.
    with_length = lines.select(passthrough_col, line, F.length(line).alias("length"))
    feature_kinds = _feature_kinds(line, col("length"), similarity)
    with_kind = with_length.select(
        passthrough_col, line, explode_outer(feature_kinds).alias("kind")
    )
    with_hashes = with_kind.select(passthrough_col, kind, features.alias("hashes"))

    window_size = when(kind == _DELETIONS, 1).otherwise(_HASHES_PER_KEY)
    starts = sequence(lit(0), greatest(F.size(hashes) - window_size, lit(0)))
    windows = with_hashes.select("*", explode_outer(starts).alias("start"))
    key_parts = [
        when(window_size > i, get(hashes, col("start") + i))
        for i in range(_HASHES_PER_KEY)
    ]
    return windows.select(passthrough_col, xxhash64(*key_parts).alias("key"))


def is_prose(line: Column) -> Column:
    """Return whether a line has enough words to use word features instead of character features."""
    length = F.length(line)
    return (length >= _MIN_PROSE_LENGTH) & ~_is_unspaced(line, length)


def _is_unspaced(line: Column, length: Column) -> Column:
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return length > (n_spaces + 1) * _LONGEST_MEAN_WORD


def _feature_kinds(line: Column, length: Column, similarity: Fraction) -> Column:
    """Return the feature kinds for this line's length and for any longer line it could match."""
    ends = [*_FEATURES_BY_MIN_LENGTH, math.inf][1:]
    kinds = [
        when((length >= math.ceil(start * similarity)) & (length < end), kind)
        for (start, kind), end in zip(_FEATURES_BY_MIN_LENGTH.items(), ends)
    ]
    is_long = length >= math.ceil(_MIN_PROSE_LENGTH * similarity)
    unspaced_kind = when(is_long & _is_unspaced(line, length), _UNSPACED_GRAM)
    return array_compact(array(*kinds, unspaced_kind))


def _bottom_k_hashes(hashes: Column) -> Column:
    return F.slice(
        sort_array(array_distinct(hashes)), 1, _KEYS_PER_LINE + _HASHES_PER_KEY - 1
    )


def _word_bigram_hashes(line: Column) -> Column:
    def hash_bigrams(words: Column) -> Column:
        return transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))

    return let(split(line, " "), hash_bigrams)


def _char_ngram_hashes(line: Column, size: Column) -> Column:
    def hash_ngrams(utf16: Column) -> Column:
        starts = sequence(
            lit(1), greatest(F.length(utf16) - 2 * size + 1, lit(1)), lit(2)
        )
        return transform(starts, lambda pos: xxhash64(substring(utf16, pos, 2 * size)))

    # With two bytes per character, n-grams can be sliced by offset without scanning the line.
    return let(encode(concat(lit(" "), line, lit(" ")), "UTF-16BE"), hash_ngrams)


def _deletion_hashes(line: Column, similarity: Fraction) -> Column:
    def delete_up_to_one_char(text: Column) -> Column:
        positions = sequence(lit(1), F.length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    variants = array(line)
    for edits in range(1, int(MAX_SHORT_LINE_LENGTH * (1 - similarity)) + 1):
        next_variants = array_distinct(
            flatten(transform(variants, delete_up_to_one_char))
        )
        within_budget = F.length(line) >= math.ceil(edits / (1 - similarity))
        variants = when(within_budget, next_variants).otherwise(variants)
    return transform(variants, lambda text: xxhash64(text))
