"""Exact ranks, running totals and equal-count buckets over groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows, compute results within each partition, and add offsets from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from haulcast.operators.joins import Lookup, join_null_safe
from haulcast.session import checkpoint

_RANGE = "_range"
_POSITION = "_position"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running total as ``name`` and its group total as ``name_total``.

    ``order`` must be unique within each group, and amounts must be non-null integers.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order).withColumn(
            _RANGE, spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    running_group_window = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_window = Window.partitionBy(_RANGE, *group_cols)
    running_local_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_sums, offset_exprs = {}, {}
    for name, amount in amounts.items():
        local_sums[name] = F.sum(amount).over(running_local_window)
        local_sums[f"{name}_total"] = F.sum(amount).over(local_window)
        offset_exprs[f"_carried_{name}"] = F.sum(name).over(
            running_group_window
        ) - F.col(name)
        offset_exprs[f"_carried_{name}_total"] = F.sum(name).over(group_window) - F.col(
            name
        )

    # Only a partition's first and last groups can span partitions: at most two offset rows each.
    offsets = (
        partitioned.groupBy(_RANGE, *group_cols)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns({**offset_exprs, "_ranges": count("*").over(group_window)})
        .filter("_ranges > 1")
        .select(_RANGE, *group_cols, *offset_exprs)
    )
    joined = join_null_safe(
        partitioned.withColumns(local_sums),
        broadcast(offsets),
        [_RANGE, *group_cols],
        "left",
    )
    totals = {name: F.col(name) + zeroifnull(f"_carried_{name}") for name in local_sums}
    return joined.withColumns(totals).drop(_RANGE, *offset_exprs)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` over a window."""
    return _with_row_number_and_count(df, group_cols, order, name).drop(f"{name}_total")


def with_ntile(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    tie_breaker: str,
    num_buckets: int,
    name: str,
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Assign each group's rows to two or more equal-count buckets, like ``ntile`` over a window.

    Rows are ordered by ascending ``value``, nulls first, and then by ``tie_breaker``, which must be
    unique within the group. Only these two columns are sorted to find the bucket boundaries; the
    full rows are then compared with the boundaries without being sorted. ``projected_df`` is an
    optional materialized projection of ``df`` with just the columns needed to find the boundaries.
    """
    order = [value.alias("value"), F.col(tie_breaker).alias("tie_breaker")]
    sort_keys = (df if projected_df is None else projected_df).select(
        *group_cols, *order
    )
    ranked = _with_row_number_and_count(
        sort_keys, group_cols, ["value", "tie_breaker"], "place"
    )

    bucket_size = expr(f"place_total div {num_buckets}")
    remainder = F.col("place_total") % num_buckets
    boundaries = {}
    for i in range(1, num_buckets):
        is_bucket_start = (
            F.col("place") == i * bucket_size + least(lit(i), remainder) + 1
        )
        boundaries[f"_border_{i}"] = when(
            is_bucket_start, struct("value", "tie_breaker")
        )
    boundary_rows = ranked.withColumns(boundaries).filter(
        coalesce(*boundaries).isNotNull()
    )
    group_boundaries = boundary_rows.groupBy(*group_cols).agg(
        *[F.max(col).alias(col) for col in boundaries]
    )

    boundary_flags = [
        when(struct(*order) >= F.col(col), 1).otherwise(0) for col in boundaries
    ]
    joined = Lookup.of(group_boundaries).join_to(
        df, group_cols, spread_by=[tie_breaker]
    )
    return joined.withColumn(name, sum(boundary_flags, lit(1))).drop(*boundaries)


def get_top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1 in ``list_position``."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("list_position"), "*")


def _with_row_number_and_count(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the row number within each group as ``name`` and the group size as ``name_total``.

    Row numbers derive from positions in sorted range partitions, so rows are shuffled only once.
    """
    position_cols = {
        _RANGE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    partitioned = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    partitioned = checkpoint(partitioned.withColumns(position_cols))

    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("_rows").over(group_window.orderBy(_RANGE))
    offsets = (
        partitioned.groupBy(_RANGE, *group_cols)
        .agg(count("*").alias("_rows"), F.max(_POSITION).alias("_last"))
        .select(
            _RANGE,
            *group_cols,
            (cumulative_count - F.col("_last")).alias("_shift"),
            F.sum("_rows").over(group_window).alias(f"{name}_total"),
        )
    )
    joined = Lookup.of(offsets).join_to(
        partitioned, [_RANGE, *group_cols], spread_by=[_POSITION]
    )
    return joined.withColumn(name, F.col(_POSITION) + F.col("_shift")).drop(
        *position_cols, "_shift"
    )
