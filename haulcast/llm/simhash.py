"""SimHash fingerprints of lines (Charikar, 2002) and near-duplicate search by Hamming distance."""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    split,
    when,
    xxhash64,
)

# Comparing a fingerprint with this many others costs about as much as shuffling it once more.
BUCKET_SIZE = 256

# Cap word weights so that one long word, such as a URL, cannot dominate a line's fingerprint.
MAX_WORD_WEIGHT = 31

# A 64-bit sum packs four counters for lines shorter than this many bytes, and two otherwise.
_NARROW_BYTES = 2**15


def compute_fingerprints(
    lines_df: DataFrame, key_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the key columns, passthrough columns and 64-bit ``fingerprint`` of each ``line``.

    The features are the line's distinct words, weighted by length to match their contribution to
    edit distance. Votes are aggregated map-side, so individual words are never shuffled.
    """
    is_narrow = octet_length("line") < _NARROW_BYTES
    narrow_df = _majority_vote_fingerprints(
        lines_df.filter(is_narrow), key_cols, passthrough_cols, width=16
    )
    return narrow_df.union(
        _majority_vote_fingerprints(
            lines_df.filter(~is_narrow), key_cols, passthrough_cols, width=32
        )
    )


def _majority_vote_fingerprints(
    lines_df: DataFrame,
    key_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    width: int,
) -> DataFrame:
    """Compute fingerprints for lines whose total weight fits in a counter of ``width - 1`` bits."""
    lane_mask = sum(1 << bit for bit in range(0, 64, width))
    words = explode(array_distinct(split("line", " "))).alias("word")
    weight = least(octet_length("word"), lit(MAX_WORD_WEIGHT))
    votes_df = lines_df.select("*", words).withColumns(
        {"hash": xxhash64("word"), "weight": weight}
    )
    hash_bits = [shiftright("hash", bit).bitwiseAND(lane_mask) for bit in range(width)]
    sums_df = votes_df.groupBy(*key_cols).agg(
        *[F.max(name).alias(name) for name in passthrough_cols],
        F.sum("weight").alias("weight"),
        *[
            F.sum(packed * votes_df.weight).alias(f"votes_{bit}")
            for bit, packed in enumerate(hash_bits)
        ],
    )

    # Bias each counter so that it sets the carry bit when it exceeds half of the total weight.
    carry_bit = width - 2
    sums_df = sums_df.withColumn(
        "head_start", (2**carry_bit - 1 - shiftright("weight", 1)) * lane_mask
    )
    carries = [
        shiftright(expr(f"votes_{bit} + head_start"), carry_bit) for bit in range(width)
    ]
    majority_bits = [
        shiftleft(carry.bitwiseAND(lane_mask), bit) for bit, carry in enumerate(carries)
    ]
    fingerprint = reduce(lambda acc, x: acc.bitwiseOR(x), majority_bits)
    return sums_df.select(
        *key_cols, *passthrough_cols, fingerprint.alias("fingerprint")
    )


def find_close_fingerprint_pairs(
    distinct_df: DataFrame, approx_count: int, max_bits: int
) -> DataFrame:
    """Return each fingerprint pair ``one < other`` within Hamming distance ``max_bits`` once.

    ``approx_count`` is the approximate number of fingerprints in ``distinct_df``.
    """
    masks = pigeonhole_masks(approx_count, max_bits)
    exploded_df = distinct_df.select(
        "fingerprint", explode(lit(masks).cast("array<long>"))
    )
    left, right, left_mask, right_mask = map(
        col, ["one", "other", "mask", "other_mask"]
    )
    diff_bits = left.bitwiseXOR(right)
    first_matching_mask = coalesce(
        *[when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks]
    )
    # Compare the masks outside the join key, because a single numeric key is radix-sorted.
    join_condition = (
        (left.bitwiseAND(left_mask) == right.bitwiseAND(right_mask))
        & (bit_count(diff_bits) <= max_bits)
        & (left < right)
        & (left_mask == first_matching_mask)
        & (right_mask == first_matching_mask)
    )
    pairs_df = exploded_df.toDF("one", "mask").join(
        exploded_df.toDF("other", "other_mask"), join_condition
    )
    return pairs_df.select("one", "other")


def estimate_hamming_radius(similarity: float) -> int:
    """Return the Hamming radius covering 98% of line pairs with this weighted word overlap."""
    p_flip = math.acos(similarity) / math.pi
    pmf = (
        math.comb(64, bits) * p_flip**bits * (1 - p_flip) ** (64 - bits)
        for bits in range(65)
    )
    return sum(cumulative < 0.98 for cumulative in itertools.accumulate(pmf))


def pigeonhole_masks(num_fingerprints: int, max_bits: int) -> list[int]:
    """Return masks such that any two close fingerprints match on at least one (Manku et al., 2007).

    Bits are assigned round-robin to blocks, of which at most ``max_bits`` can differ. Each mask
    excludes one combination of that many blocks. Larger inputs use more blocks, giving longer keys
    that keep the buckets small. The block count does not affect which pairs are found.
    """
    num_blocks = max_bits + 1
    while num_fingerprints > BUCKET_SIZE * 2 ** (
        64 * (num_blocks - max_bits) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    unsigned_masks = map(
        sum, itertools.combinations(block_masks, num_blocks - max_bits)
    )
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in unsigned_masks]
