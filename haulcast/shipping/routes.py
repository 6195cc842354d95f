"""Transit-time statistics for routes and their segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    inline,
    isnotnull,
    percentile_approx,
    struct,
)

from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.dates import utc_hour
from haulcast.operators.paths import find_shortest_paths
from haulcast.operators.percentiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    compute_cumulative_counts,
)
from haulcast.shipping.outcomes import ROUTE, lateness_aggregates

TRANSIT_PERCENTILES = {"p10_hours": 10, "p50_hours": 50, "p90_hours": 90}
LINK = ["from_hub", "to_hub"]


def profile_transit_times(shipments: DataFrame) -> DataFrame:
    """Compute exact transit-time percentiles and the late delivery rate for each route."""
    delivered = shipments.filter(isnotnull("transit_hours"))
    return (
        compute_cumulative_counts(
            delivered, ROUTE, "transit_hours", *lateness_aggregates()
        )
        .groupBy(*ROUTE)
        .agg(
            F.sum("ties").alias("shipment_count"),
            *[
                interpolated_percentile(p).alias(name)
                for name, p in TRANSIT_PERCENTILES.items()
            ],
            F.sum("timed").alias("timed"),
            F.sum("late").alias("late"),
        )
        .withColumn("late_share", safe_divide("late", "timed"))
    )


def profile_transit_times_approx(
    shipments: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate transit percentiles per route and carrier, within ``1 / accuracy`` rank error."""
    probabilities = [percent / 100 for percent in TRANSIT_PERCENTILES.values()]
    percentiles = percentile_approx("transit_hours", probabilities, accuracy)
    return (
        shipments.filter(isnotnull("transit_hours"))
        .groupBy(*ROUTE, "carrier_name")
        .agg(
            count("*").alias("shipment_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(TRANSIT_PERCENTILES)],
        )
    )


def find_most_punctual_carriers(shipments: DataFrame, min_timed: int) -> DataFrame:
    """Return the carrier with the lowest late rate on each route.

    Only carriers with at least ``min_timed`` non-null ``was_late`` values on the route qualify.
    """
    # Break ties by larger sample size, then by carrier name.
    sort_key = struct(
        "late_share", (-col("timed")).alias("fewer"), "carrier_name", "timed"
    )
    return (
        shipments.dropna(subset=[*ROUTE, "carrier_name"])
        .groupBy(*ROUTE, "carrier_name")
        .agg(*lateness_aggregates())
        .filter(col("timed") >= max(min_timed, 1))
        .withColumn("late_share", safe_divide("late", "timed"))
        .groupBy(*ROUTE)
        .agg(F.min(sort_key).alias("best"), count("*").alias("candidates"))
        .select(
            *ROUTE, "best.carrier_name", "best.timed", "best.late_share", "candidates"
        )
    )


def get_valid_legs(shipments: DataFrame) -> DataFrame:
    """Explode segments into legs, keeping those with both hubs and a positive travel time."""
    legs = shipments.select(inline("segments"))
    return legs.dropna(subset=LINK).filter(col("travel_minutes") > 0)


def compute_hourly_congestion(shipments: DataFrame) -> DataFrame:
    """Compute mean travel time, congestion and slowdown per segment and UTC departure hour."""
    hourly_stats = (
        get_valid_legs(shipments)
        .filter(isnotnull("departed_at"))
        .groupBy(*LINK, utc_hour("departed_at").alias("hour_of_day"))
        .agg(
            count("*").alias("leg_count"),
            F.sum("travel_minutes").alias("minutes"),
            avg(col("congestion_index").cast("double")).alias("mean_congestion"),
        )
    )
    link_window = Window.partitionBy(*LINK)
    baseline_minutes = F.sum("minutes").over(link_window) / F.sum("leg_count").over(
        link_window
    )
    mean_minutes = safe_divide("minutes", "leg_count")
    return hourly_stats.select(
        *LINK,
        "hour_of_day",
        "leg_count",
        mean_minutes.alias("mean_minutes"),
        "mean_congestion",
        (mean_minutes / baseline_minutes).alias("slowdown"),
    )


def find_fastest_paths(shipments: DataFrame, percent: int) -> DataFrame:
    """Find shortest paths between all hub pairs, weighting links by a travel-time percentile."""
    edges = (
        compute_cumulative_counts(get_valid_legs(shipments), LINK, "travel_minutes")
        .groupBy(*LINK)
        .agg(nearest_rank_percentile(percent))
        .toDF("source", "target", "cost")
    )
    return find_shortest_paths(edges).toDF(
        *ROUTE, "total_minutes", "link_count", "next_hub"
    )
