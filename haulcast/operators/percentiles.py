"""Exact percentiles per group, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from haulcast.operators.ordering import with_running_totals


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute cumulative counts per group and value, as input to the percentile aggregates below.

    ``ties`` is the number of rows with the value, ``place`` the number at or below it, and
    ``place_total`` the group size. ``extra_aggs`` are additional aggregates to compute per value.
    """
    value_counts = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("ties"), *extra_aggs
    )
    return with_running_totals(
        value_counts, group_cols, ["value"], {"place": col("ties")}
    )


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate cumulative counts to the lowest value with ``percent`` of rows at or below it."""
    return _value_at_rank(expr(f"({percent} * place_total + 99) div 100"))


def interpolated_percentile(percent: int) -> Column:
    """Aggregate cumulative counts to a percentile, linearly interpolated between adjacent ranks."""
    lower_rank = expr(f"({percent} * (place_total - 1)) div 100 + 1")
    lower = _value_at_rank(lower_rank)
    upper = coalesce(_value_at_rank(lower_rank + 1), lower)
    weight = percent * (F.max("place_total") - 1) % 100 / 100
    return lower + (upper - lower) * weight


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("place") >= rank, col("value")))
