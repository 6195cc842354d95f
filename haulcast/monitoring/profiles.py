"""Profile the curated history using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from haulcast.schemas import LABEL

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 500

# Sketches keep 2^15 hashes: exact up to that many assets, with a 0.6% standard error beyond.
SKETCH_BITS = 15


def profile_percentiles(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact non-null count and approximate p10, p50 and p90 per group and column."""
    profile_exprs = [
        f"named_struct('feature_name', '{name}', 'value_count', count({name}), 'cuts', "
        f"percentile_approx(double({name}), array(0.1, 0.5, 0.9), {PERCENTILE_ACCURACY}))"
        for name in columns
    ]
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({', '.join(profile_exprs)})").alias("profiles"))
        .select(*group_cols, inline("profiles"))
        .withColumns(
            {name: col("cuts")[i] for i, name in enumerate(["p10", "p50", "p90"])}
        )
        .drop("cuts")
    )


def estimate_depot_sizes(history: DataFrame) -> DataFrame:
    """Return each depot's snapshot date range and estimated distinct assets and failed assets."""
    asset_hash = xxhash64("asset_id")
    return history.groupBy("depot_location").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        _estimate_distinct_count(asset_hash).alias("assets"),
        _estimate_distinct_count(when(col(LABEL) == 1, asset_hash)).alias(
            "failed_assets"
        ),
    )


def _estimate_distinct_count(value: Column) -> Column:
    sketch = theta_sketch_agg(value, SKETCH_BITS)
    # A self-union trims the sketch to its nominal size, making it independent of row order.
    return theta_sketch_estimate(theta_union(sketch, sketch, SKETCH_BITS))
