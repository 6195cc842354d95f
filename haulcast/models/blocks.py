"""Training data as NumPy blocks on the executors, for iterative fits that make many passes."""

import gc
import pickle
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id, unwrap_udt

from haulcast.models.bins import PackedBins
from haulcast.session import checkpoint
from haulcast.sources.package import ship_package

BLOCK_ROWS = 2**16

# The JVM already sees blocks as bytes. A serialized level would decompress them on every pass.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_REUSED_BYTES = 30 * 2**20


class Block(NamedTuple):
    """Consecutive rows. ``columns`` has one array per feature, and ``key`` seeds random sampling."""

    key: tuple[int, int]
    columns: np.ndarray | PackedBins
    labels: np.ndarray
    is_validation: np.ndarray


def build_blocks(
    vectors_df: DataFrame, encode: Callable[[np.ndarray], np.ndarray | PackedBins]
) -> RDD:
    """Convert all rows to an RDD of encoded blocks, with at most one partition per core.

    Blocks follow the partitioning of ``vectors_df``, so they are the same on any cluster.
    """
    ship_package(vectors_df.sparkSession)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, table in enumerate(_rebatch_into_blocks(batches)):
            block = Block(
                (table["part"][0].as_py(), block_index),
                encode(to_column_major(table["features"])),
                table["label"].to_numpy() == 1,
                table["is_validation"].to_numpy(),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    features = feature_values().alias("features")
    input_df = vectors_df.select(
        spark_partition_id().alias("part"), features, "label", "is_validation"
    )
    blocks_df = checkpoint(input_df.mapInArrow(serialize_blocks, "block binary"))
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.coalesce(num_cores).rdd.map(lambda row: pickle.loads(row.block))


def sum_over_blocks(blocks: RDD, func: Callable[..., np.ndarray]) -> np.ndarray:
    """Apply ``func`` to every block and sum the results in one pass."""

    def apply_to_block(block: object) -> np.ndarray:
        _prepare_for_short_tasks()
        return func(block)

    return blocks.map(apply_to_block).sum()


def feature_values() -> Column:
    """Return the dense vector ``features`` as an array, without per-element conversion."""
    return unwrap_udt("features")["values"]


def to_column_major(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert per-row feature lists into one contiguous array per feature."""
    return pc.list_flatten(features).to_numpy().reshape(len(features), -1).T.copy()


@cache
def _prepare_for_short_tasks() -> None:
    """Once per worker, cut the GC and allocation overhead that would otherwise dominate a pass."""
    # Keep the garbage collection after each task from rescanning all imported modules.
    gc.freeze()
    # After freeing one large buffer, the allocator reuses smaller ones instead of mapping new pages.
    np.empty(_REUSED_BYTES, np.uint8)


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while len(table) >= BLOCK_ROWS:
            yield table[:BLOCK_ROWS]
            table = table[BLOCK_ROWS:]
        pending_batches = table.to_batches() if len(table) else []
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
