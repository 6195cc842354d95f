"""Link near-duplicates in candidate groups (families) too large for one task, with no recall loss.

Three steps keep the cost close to linear:

1. Prune members with too many unique shingles to reach the similarity threshold, such as pages
   that share only a template. This is exact, since a unique shingle cannot match another member.
2. Partition the remaining members into blocks, and replicate the most representative ones to every
   block as anchors. Any number of variants of the same text are then linked through an anchor.
3. Compare across blocks only for members still outside the family's largest component.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from haulcast.llm.minhash import MinHash
from haulcast.llm.tiles import find_tile_links
from haulcast.llm.workers import make_text_udf
from haulcast.operators.joins import Lookup
from haulcast.session import staged

_MEMBER_KEYS = ["family", "key"]


@dataclass(frozen=True)
class BlockSize:
    """Size of each task's comparison block. Affects partitioning, never the resulting links."""

    members: int = 1_024
    shingles: int = 2**21
    anchors: int = 16

    def blocks(self, condition: Column | None = None) -> Column:
        """Aggregate the block count needed for all members, or for those matching ``condition``."""
        sizes = (
            col("n_shingles")
            if condition is None
            else when(condition, col("n_shingles"))
        )
        return ceil(greatest(count(sizes) / self.members, F.sum(sizes) / self.shingles))


def link_large_families(
    members_df: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    """Return (family, key, root) links that span the connected components within each family."""
    candidates_df = staged(
        _with_unique_shingle_count(members_df, minhash).filter(
            _can_reach_threshold(minhash, lit(0))
        )
    )
    anchor_window = Window.partitionBy("family").orderBy("private", "key")
    anchors_df = candidates_df.withColumn("rank", row_number().over(anchor_window))
    anchors_df = staged(
        anchors_df.filter(col("rank") <= block_size.anchors).drop("rank")
    )
    non_anchors_df = candidates_df.join(
        anchors_df.select(*_MEMBER_KEYS), _MEMBER_KEYS, "left_anti"
    )

    family_stats = Lookup.of(
        non_anchors_df.groupBy("family").agg(
            block_size.blocks().alias("blocks"), F.min("private").alias("fewest")
        )
    )
    non_anchors_df = family_stats.join_to(
        non_anchors_df, ["family"], spread_by=["key"], how="inner"
    )
    all_block_ids = explode(sequence(lit(0), coalesce("blocks", lit(1)) - 1))
    anchors_with_stats_df = family_stats.join_to(
        anchors_df, ["family"], spread_by=["key"]
    )
    blocks_df = _assign_tiles(
        anchors_with_stats_df, side=lit(0), block=all_block_ids
    ).union(
        _assign_tiles(
            non_anchors_df, side=lit(1), block=pmod(xxhash64("key"), "blocks")
        )
    )
    block_links_df = staged(find_tile_links(blocks_df, ["family", "block"], minhash))

    # Every remaining candidate match has at least ``fewest`` unique shingles, tightening the bound.
    remaining_df = non_anchors_df.filter(
        _can_reach_threshold(minhash, col("fewest"))
    ).join(block_links_df, _MEMBER_KEYS, "left")
    remaining_df = remaining_df.withColumn("root", coalesce("root", "key"))
    return block_links_df.union(_link_across_blocks(remaining_df, minhash, block_size))


def _with_unique_shingle_count(members_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Add ``private``, the number of shingles unique to each member within its family."""
    shingle_udf = make_text_udf(
        members_df.sparkSession, minhash.shingle_lists, "array<long>"
    )
    unique_counts_df = (
        members_df.select(
            "family", "node", explode(shingle_udf("text")).alias("shingle")
        )
        .groupBy("family", "shingle")
        .agg(count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1")
        .groupBy("family", "node")
        .agg(count("*").alias("private"))
    )
    return members_df.join(unique_counts_df, ["family", "node"], "left").fillna(
        0, ["private"]
    )


def _can_reach_threshold(minhash: MinHash, other_unique_count: Column) -> Column:
    n_shingles = col("n_shingles")
    return minhash.reaches_threshold(
        n_shingles - col("private"), n_shingles + other_unique_count
    )


def _link_across_blocks(
    members_df: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    """Compare members outside each family's largest component with all other family members."""
    component_sizes_df = members_df.groupBy("family", "root").count()
    largest_df = component_sizes_df.groupBy("family").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    members_df = Lookup.of(largest_df).join_to(
        members_df, ["family"], spread_by=["key"], how="inner"
    )
    is_outside = col("root") != col("main")
    block_counts_df = members_df.groupBy("family").agg(
        block_size.blocks(is_outside).alias("outer"),
        block_size.blocks(~is_outside).alias("inner"),
    )
    members_df = Lookup.of(block_counts_df.filter(col("outer") > 0)).join_to(
        members_df, ["family"], spread_by=["key"], how="inner"
    )

    # Outer blocks (outside the largest component) are numbered first and paired with every block.
    # Inner blocks are paired only with outer blocks.
    n_outer = col("outer")
    n_inner = col("inner")
    key_hash = xxhash64("key")
    block_id = when(is_outside, pmod(key_hash, n_outer)).otherwise(
        n_outer + pmod(key_hash, n_inner)
    )
    paired_block_ids = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles_df = _assign_tiles(
        members_df.withColumn("met", explode(paired_block_ids)),
        low=least(block_id, "met"),
        high=greatest(block_id, "met"),
        side=(block_id > col("met")).cast("int"),
        across=block_id != col("met"),
    )
    return find_tile_links(tiles_df, ["family", "low", "high"], minhash)


def _assign_tiles(members_df: DataFrame, **tile_columns: Column) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in tile_columns.items()]
    return members_df.select(*_MEMBER_KEYS, "signature", "text", *aliased_columns)
