"""Feature definitions for each feature version."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, percentile_approx

from haulcast.features.splits import hash_split
from haulcast.functions.arithmetic import (
    moments,
    rounded_ratio,
    sample_deviation,
    round_for_comparison,
    safe_divide,
)
from haulcast.operators.joins import Lookup
from haulcast.operators.ordering import with_ntile
from haulcast.quality.rules import with_asset_class
from haulcast.session import checkpoint
from haulcast.sources.tables import TableSpec

QUINTILES = 5


class Ratio(NamedTuple):
    """A feature that divides one source column by another."""

    numerator: str
    divisor: str
    result_type: str


# Version 1 feature names, mapped to their source columns and precision.
FLAGS = {
    "open_recall_flag_num": "open_recall_flag",
    "critical_fault_flag_num": "critical_fault_code_flag",
}
RATIOS = {
    "unscheduled_repair_ratio": Ratio(
        "unscheduled_repair_count_last_12m",
        "total_maintenance_events_lifetime",
        "decimal(18,3)",
    ),
    "repair_cost_to_asset_value_ratio": Ratio(
        "avg_repair_cost_last_12m_usd", "purchase_cost_usd", "decimal(19,4)"
    ),
    "downtime_per_trip": Ratio(
        "downtime_hours_last_12m", "total_trips_last_90d", "decimal(18,3)"
    ),
    "fault_codes_per_age_year": Ratio(
        "active_fault_code_count", "asset_age_years", "decimal(18,3)"
    ),
}
RATIOS_V2 = {
    "lifetime_cost_ratio": Ratio(
        "total_maintenance_cost_lifetime_usd", "purchase_cost_usd", "decimal(19,4)"
    ),
}


def with_row_features(snapshots: DataFrame) -> DataFrame:
    """Add the version 1 row-level features, which are stateless and also work on streams."""
    flags = {
        name: col(source).eqNullSafe("Y").cast("int") for name, source in FLAGS.items()
    }
    return _with_ratios(snapshots.withColumns(flags), RATIOS)


def with_z_score(
    snapshots: DataFrame,
    input_col: str,
    cohort_keys: Sequence[str],
    output_col: str,
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Add the z-score of an integer column within its cohort.

    Cohort statistics use ``projected_df``, if given: a materialized copy of the required columns.
    """
    n = col("n")
    total = col("total")
    sum_of_squares = col("squares")
    stats_df = (
        (snapshots if projected_df is None else projected_df)
        .groupBy(*cohort_keys)
        .agg(*moments(input_col))
        .select(
            *cohort_keys,
            safe_divide(total.cast("double"), n).alias("_mean"),
            sample_deviation(n, total, sum_of_squares).alias("_deviation"),
        )
    )
    z_score = round_for_comparison(
        safe_divide(col(input_col) - col("_mean"), "_deviation")
    )
    joined_df = Lookup.of(stats_df).join_to(
        snapshots, cohort_keys, spread_by=["asset_id"]
    )
    return joined_df.withColumn(output_col, z_score.cast("decimal(18,3)")).drop(
        "_mean", "_deviation"
    )


def with_quintile(
    snapshots: DataFrame,
    input_col: str,
    cohort_keys: Sequence[str],
    output_col: str,
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Add the exact quintile within the cohort. Nulls and the largest values are in quintile 1."""
    return with_ntile(
        snapshots,
        cohort_keys,
        -col(input_col),
        "asset_id",
        QUINTILES,
        output_col,
        projected_df,
    )


def with_approximate_quintile(
    snapshots: DataFrame, input_col: str, output_col: str, accuracy: int = 2_000
) -> DataFrame:
    """Add an approximate quintile per snapshot date without sorting. Ties share a quintile."""
    sort_key = coalesce(-col(input_col).cast("double"), lit(float("-inf")))
    quantiles = [i / QUINTILES for i in range(1, QUINTILES)]
    cutoffs_df = snapshots.groupBy("snapshot_date").agg(
        percentile_approx(sort_key, quantiles, accuracy).alias("_cuts")
    )
    above_cutoff = [
        (sort_key > col("_cuts")[i]).cast("int") for i in range(len(quantiles))
    ]
    # Safe to broadcast: there is only one row of cutoffs per snapshot date.
    joined_df = snapshots.join(broadcast(cutoffs_df), "snapshot_date")
    return joined_df.select(
        *snapshots.columns, sum(above_cutoff, lit(1)).alias(output_col)
    )


def features_v1(history: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Add asset class, flags, ratios, fault z-score by type, maintenance quintile and split."""
    df = with_row_features(with_asset_class(history, asset_types))
    date_keys = ["snapshot_date"]
    type_keys = ["snapshot_date", "asset_type"]
    fault_col = "active_fault_code_count"
    recency_col = "days_since_last_maintenance"
    projected_df = checkpoint(
        history.select("asset_id", *type_keys, fault_col, recency_col)
    )
    df = with_z_score(
        df, fault_col, type_keys, "fault_codes_z_within_type", projected_df
    )
    df = with_quintile(
        df, recency_col, date_keys, "maintenance_recency_quintile", projected_df
    )
    return df.withColumn("data_split", hash_split())


def features_v2(history: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Add asset class, lifetime cost ratio, fault z-score by class and age quintile by type."""
    df = _with_ratios(with_asset_class(history, asset_types), RATIOS_V2)
    class_keys = ["snapshot_date", "asset_class"]
    type_keys = ["snapshot_date", "asset_type"]
    fault_col = "active_fault_code_count"
    age_col = "asset_age_years"
    projected_df = checkpoint(
        df.select("asset_id", "asset_class", *type_keys, fault_col, age_col)
    )
    df = with_z_score(
        df, fault_col, class_keys, "fault_codes_z_within_class", projected_df
    )
    return with_quintile(
        df, age_col, type_keys, "age_quintile_within_type", projected_df
    )


def _with_ratios(df: DataFrame, ratios: Mapping[str, Ratio]) -> DataFrame:
    return df.withColumns(
        {name: rounded_ratio(*ratio) for name, ratio in ratios.items()}
    )


@dataclass(frozen=True)
class FeatureVersion:
    """A versioned feature set: its builder (taking history and asset types) and added columns."""

    number: int
    build: Callable[[DataFrame, DataFrame], DataFrame]
    engineered: tuple[str, ...]

    @property
    def table(self) -> TableSpec:
        """The table spec for this version. Each version has its own, so rebuilds are isolated."""
        return TableSpec(
            "features",
            f"fleet_health_features_v{self.number}",
            f"Feature version {self.number}, one row per asset and snapshot date.",
            partition_by=("snapshot_date",),
        )


V1 = FeatureVersion(
    1,
    features_v1,
    (*FLAGS, *RATIOS, "fault_codes_z_within_type", "maintenance_recency_quintile"),
)
V2 = FeatureVersion(
    2,
    features_v2,
    (*RATIOS_V2, "fault_codes_z_within_class", "age_quintile_within_type"),
)
