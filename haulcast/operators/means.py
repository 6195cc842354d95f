"""Compute the means of multiple columns in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from haulcast.functions.arithmetic import exact_mean


def compute_feature_means(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``mean`` per group and ``feature_name``. Empty input returns no rows."""
    if not features:
        return compute_feature_means(
            df.limit(0).withColumn("none", lit(0)), ["none"], group_cols
        )
    means = [
        struct(
            lit(name).alias("feature_name"),
            exact_mean(name, df.schema[name].dataType).alias("mean"),
        )
        for name in features
    ]
    aggregated = df.groupBy(*group_cols).agg(
        count("*").alias("rows"), array(*means).alias("means")
    )
    return aggregated.filter("rows > 0").select(*group_cols, inline("means"))
