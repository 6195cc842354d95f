"""Exact deduplication that keeps the most frequent texts out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The
canonical row of each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side.
The summary guarantees that all other digests are rare, so they are shuffled as usual. Only Spark
built-in functions run on the executors.

Texts are compared by SHA-256, and null is treated as empty. The row with the largest id is kept,
with null ids ranked lowest. If rows tie, exactly one is kept.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from haulcast.llm.corpus import pack_rows, text_or_empty
from haulcast.operators.merge import one_per_key
from haulcast.session import checkpoint

DEFAULT_NUM_COUNTERS = 16_384

# Log2 of the rows per initial summary, and summaries merged per task. These bound every group size.
_BLOCK_BITS = 20
_FAN_IN = 128


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the text digest for each row of ``docs``.

    At most ``counters`` canonical rows are broadcast, and no shuffled group holds more than
    ``1 / counters`` of the rows. Other columns are ignored. Empty input yields empty output.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    is_heavy_hitter = col("winner").isNotNull()

    by_digest = Window.partitionBy("digest")
    infrequent = joined.filter(~is_heavy_hitter).withColumns(
        {
            "winner": F.max("claim").over(by_digest),
            "group_size": count("*").over(by_digest),
        }
    )
    return infrequent.unionByName(joined.filter(is_heavy_hitter)).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.row_no") == col("winner.row_no")).alias("kept"),
        "digest",
    )


def remove_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Heavy-hitter duplicates are dropped map-side."""
    heavy_hitters = find_heavy_hitters(_compute_digests(docs), counters)
    joined = pack_rows(docs, digest=_text_digest()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    is_candidate = col("winner").isNull() | col("row.doc_id").eqNullSafe(
        col("winner.doc_id")
    )
    return one_per_key(
        joined.filter(is_candidate), ["digest"], [desc("row.doc_id")]
    ).select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the canonical row (``winner``) and exact count of each heavy hitter.

    A heavy hitter is a repeated digest that accounts for over ``1 / (counters + 1)`` of the rows.
    """
    block = shiftright("claim.row_no", _BLOCK_BITS)
    items = digests.select(block.alias("block"), xxhash64("digest").alias("item"))
    num_blocks, num_rows = (
        items.groupBy("block").count().agg(count("*"), F.sum("count")).first()
    )
    candidates = broadcast(misra_gries(items, num_blocks, counters))
    return checkpoint(
        digests.join(candidates, xxhash64("digest") == col("item"), "left_semi")
        .groupBy("digest")
        .agg(F.max("claim").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, (num_rows or 0) / (counters + 1)))
    )


def misra_gries(items: DataFrame, blocks: int, counters: int) -> DataFrame:
    """Summarise (block, item) rows into at most ``counters`` (item, weight) rows.

    Each block is summarised separately, and summaries are merged in a tree (Agarwal et al., 2012).
    A weight underestimates the item's count by at most ``rows / (counters + 1)``, so every item
    more frequent than that is present.
    """
    summaries = _merge_summaries(items.withColumn("weight", lit(1)), counters)
    while blocks > 1:
        blocks = math.ceil(blocks / _FAN_IN)
        parent_block = pmod(xxhash64("block"), lit(blocks))
        summaries = _merge_summaries(
            summaries.withColumn("block", parent_block), counters
        )
    return summaries.drop("block")


def _merge_summaries(weights: DataFrame, counters: int) -> DataFrame:
    """Sum item weights per block, then subtract the weight ranked ``counters + 1`` from each."""
    totals = (
        weights.repartition("block")
        .groupBy("block", "item")
        .agg(F.sum("weight").alias("sum"))
    )
    by_weight_desc = Window.partitionBy("block").orderBy(desc("sum"))
    is_first_evicted = row_number().over(by_weight_desc) == counters + 1
    ranked = totals.withColumn(
        "left_out", when(is_first_evicted, col("sum")).otherwise(0)
    )
    decremented = col("sum") - F.max("left_out").over(Window.partitionBy("block"))
    return ranked.select("block", "item", decremented.alias("weight")).filter(
        "weight > 0"
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's digest and ranking key (``claim``), checkpointed for stable row numbers."""
    rank_key = struct("doc_id", monotonically_increasing_id().alias("row_no"))
    return checkpoint(
        docs.select(_text_digest().alias("digest"), rank_key.alias("claim"))
    )
