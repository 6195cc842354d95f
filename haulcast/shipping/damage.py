"""Damage and shortage analysis by handling path and handler."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, sqrt

from haulcast.functions.arithmetic import round_for_comparison, safe_divide
from haulcast.operators.joins import Lookup
from haulcast.session import checkpoint
from haulcast.shipping.outcomes import NO_DAMAGE, damage_aggregates

_PATH = ["handling_path"]


def compute_damage_per_path(shipments: DataFrame) -> DataFrame:
    """Compute each damage type's rate per handling path and its lift over the network rate."""
    case_counts = checkpoint(
        shipments.filter(isnotnull("damage_type"))
        .groupBy(*_PATH, "damage_type")
        .agg(count("*").alias("cases"))
    )
    per_path = Lookup.of(
        case_counts.groupBy(*_PATH).agg(F.sum("cases").alias("inspected"))
    )
    network_rate = safe_divide(F.sum("cases"), case_counts.agg(F.sum("cases")).scalar())
    per_type = Lookup.of(
        case_counts.groupBy("damage_type").agg(network_rate.alias("network_rate"))
    )

    damage = case_counts.filter(col("damage_type") != NO_DAMAGE)
    damage = per_path.join_to(damage, _PATH, spread_by=["damage_type"])
    return (
        per_type.join_to(damage, ["damage_type"], spread_by=_PATH)
        .withColumn("case_rate", safe_divide("cases", "inspected"))
        .withColumn("lift", safe_divide("case_rate", "network_rate"))
        .drop("network_rate")
    )


def compare_handler_damage(
    shipments: DataFrame, min_damaged: int, num_stddevs: float
) -> DataFrame:
    """Compare each handler's damage count with the expected count for their mix of paths.

    Counts are assumed Poisson, so the standard deviation is the square root of the expected count.
    """
    inspected = shipments.filter(isnotnull("was_damaged"))
    counts = checkpoint(
        inspected.groupBy("handler_id", *_PATH).agg(*damage_aggregates())
    )
    path_rates = counts.groupBy(*_PATH).agg(
        safe_divide(F.sum("damaged"), F.sum("inspected")).alias("rate")
    )
    expected = col("expected_damaged")
    is_outlier = col("damaged") > round_for_comparison(
        expected + num_stddevs * sqrt(expected)
    )
    return (
        Lookup.of(path_rates)
        .join_to(
            counts.filter(isnotnull("handler_id")), _PATH, spread_by=["handler_id"]
        )
        .groupBy("handler_id")
        .agg(
            F.sum("inspected").alias("inspected"),
            F.sum("damaged").alias("damaged"),
            F.sum(col("inspected") * col("rate")).alias("expected_damaged"),
        )
        .withColumn("needs_coaching", (col("damaged") >= min_damaged) & is_outlier)
    )
