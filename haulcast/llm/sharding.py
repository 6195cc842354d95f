"""Uniform random shuffle into shards whose row counts differ by at most one.

Implements Gustedt (2008). Each partition is first permuted locally. A communication matrix,
sampled from the hypergeometric distribution induced by a uniform permutation, sets how many rows
each partition sends to each shard. After that single exchange, each shard is permuted again. Only
the matrix is computed outside Spark, and the executors run only built-in Spark functions.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    xxhash64,
)

from haulcast.llm.corpus import pack_rows
from haulcast.llm.expressions import create_literal_df
from haulcast.session import checkpoint

# Partitions are coalesced, without a shuffle, so the matrix has at most this many cells.
MAX_MATRIX_CELLS = 2**21

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
# NumPy's hypergeometric sampler only supports populations below this size.
_MAX_NUMPY_POPULATION = 10**9


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random zero-based ``shard`` and ``slot`` (consecutive within each shard).

    Every row gets a unique position, including duplicate and all-null rows. Existing ``shard`` and
    ``slot`` columns are replaced, and empty input gives empty output. The order is deterministic
    for a given seed and partitioning, even after executor loss.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(
            f"The number of shards must lie between 1 and {MAX_MATRIX_CELLS}."
        )
    indexed_df = pack_rows(
        df.coalesce(MAX_MATRIX_CELLS // num_shards), place=monotonically_increasing_id()
    )
    permuted_df = checkpoint(
        indexed_df.sortWithinPartitions(
            xxhash64(lit(f"before {seed}"), "place"), "place"
        )
        .select("row", monotonically_increasing_id().alias("place"))
        .withColumn("sender", shiftright("place", _POSITION_BITS))
    )
    sizes = dict(sorted(permuted_df.groupBy("sender").count().collect()))
    matrix = sample_communication_matrix(
        list(sizes.values()), num_shards, np.random.default_rng(seed)
    )

    boundaries = [
        {"sender": sender, "ends": ends}
        for sender, ends in zip(sizes, matrix.cumsum(1).tolist())
    ]
    boundaries_df = create_literal_df(
        df.sparkSession, boundaries, "sender: long, ends: array<long>"
    )
    position = col("place") % 2**_POSITION_BITS
    sharded_df = permuted_df.join(broadcast(boundaries_df), "sender").withColumn(
        "shard", size(F.filter("ends", lambda end: end <= position))
    )
    slotted_df = _with_slots(sharded_df, max(len(sizes), 1), seed)
    input_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return slotted_df.select(*input_columns, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new Parquet directory per shard. Reading files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    partition_sizes: list[int], num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard under a uniform permutation."""
    if not partition_sizes:
        return np.zeros((0, num_shards), np.int64)
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    return np.array(
        _allocate_shard_capacity(
            base_size + (np.arange(num_shards) < remainder), partition_sizes, rng
        )
    )


def sample_hypergeometric(
    num_good: int, num_bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of successes in ``draws`` without replacement, for any population size."""
    # By Hoeffding's bound, outcomes outside this radius have a total probability under 1e-31.
    mean = draws * num_good // max(num_good + num_bad, 1)
    radius = 6 * math.isqrt(draws) + 7
    lower = max(0, draws - num_bad, mean - radius)
    upper = min(num_good, draws, mean + radius)
    k = np.arange(lower, upper, dtype=float)
    log_ratios = np.log(
        (num_good - k) * (draws - k) / ((k + 1) * (num_bad - draws + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return lower + int(rng.choice(len(weights), p=weights / weights.sum()))


def _allocate_shard_capacity(
    capacities: np.ndarray, partition_sizes: list[int], rng: np.random.Generator
) -> list:
    """Recursively split shard capacities between the two halves of the partitions."""
    if len(partition_sizes) == 1:
        return [capacities]
    left = partition_sizes[: len(partition_sizes) // 2]
    right = partition_sizes[len(partition_sizes) // 2 :]
    if capacities.sum() < _MAX_NUMPY_POPULATION:
        allocated = rng.multivariate_hypergeometric(capacities, sum(left))
    else:
        allocated = np.zeros_like(capacities)
        remaining = int(capacities.sum())
        draws = sum(left)
        for shard, capacity in enumerate(capacities.tolist()):
            remaining -= capacity
            allocated[shard] = drawn = sample_hypergeometric(
                capacity, remaining, draws, rng
            )
            draws -= drawn
    return _allocate_shard_capacity(allocated, left, rng) + _allocate_shard_capacity(
        capacities - allocated, right, rng
    )


def _with_slots(sharded_df: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Assign slots in a new random order, ranking by bucket so no task holds a whole shard."""
    sort_key = xxhash64(lit(f"after {seed}"), "place")
    bucketed_df = sharded_df.withColumn("piece", pmod(sort_key, lit(num_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    # There is one bucket per matrix cell, which bounds the size of the broadcast.
    offsets_df = (
        bucketed_df.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", (running_count - col("count")).alias("start"))
    )
    rank = row_number().over(
        Window.partitionBy("shard", "piece").orderBy(sort_key, "place")
    )
    ranked_df = bucketed_df.withColumn("rank", rank).join(
        broadcast(offsets_df), ["shard", "piece"]
    )
    return ranked_df.withColumn("slot", col("start") + col("rank") - 1)
