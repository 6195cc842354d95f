"""Scorecards, risk scores and early warnings for carriers."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    isnotnull,
    lag,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from haulcast.functions.arithmetic import round_for_comparison, safe_divide
from haulcast.functions.dates import utc_day, utc_week
from haulcast.session import checkpoint
from haulcast.shipping.outcomes import (
    outcome_aggregates,
    damage_aggregates,
    lateness_aggregates,
)


@dataclass(frozen=True)
class RiskWeights:
    """The weight of each component in a carrier's risk score."""

    delay_risk: float = 0.5
    quality_risk: float = 0.3
    cost_variance: float = 0.2


@dataclass(frozen=True)
class WarningThresholds:
    """Weekly rates above which a warning is raised, given a sample of ``min_shipments`` or more."""

    late_share: float = 0.25
    damaged_share: float = 0.20
    min_shipments: int = 5


def build_monthly_scorecard(shipments: DataFrame) -> DataFrame:
    """Summarize volume, prior-month volume, on-time rate, damage and cost per carrier and month."""
    window = Window.partitionBy("carrier_name").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    previous_count = when(is_consecutive, lag("shipment_count").over(window)).otherwise(
        0
    )
    return (
        shipments.filter(isnotnull("carrier_name"))
        .groupBy(
            "carrier_name", trunc(utc_day("shipped_at"), "month").alias("month_start")
        )
        .agg(*outcome_aggregates())
        .select(
            "carrier_name",
            "month_start",
            "shipment_count",
            previous_count.alias("previous_count"),
            safe_divide(col("timed") - col("late"), "timed").alias("on_time_share"),
            safe_divide("damaged", "inspected").alias("damage_share"),
            safe_divide("billed", "quoted").alias("cost_ratio"),
        )
    )


def compute_risk_scores(
    shipments: DataFrame, weights: RiskWeights, escalate_from: float, min_shipments: int
) -> DataFrame:
    """Score each carrier as the weighted sum of its min-max normalized risk components."""
    carriers = checkpoint(
        shipments.filter(isnotnull("carrier_name"))
        .groupBy("carrier_name")
        .agg(*outcome_aggregates())
        .filter(col("shipment_count") >= min_shipments)
        .select(
            "carrier_name",
            "shipment_count",
            safe_divide("late", "timed").alias("delay_risk"),
            safe_divide("damaged", "inspected").alias("quality_risk"),
            safe_divide("misbilled", "quoted").alias("cost_variance"),
        )
    )
    components = asdict(weights)
    ranges = carriers.agg(
        *[struct(F.min(name), F.max(name)) for name in components]
    ).first()
    score = lit(0.0)
    for (name, weight), (min_value, max_value) in zip(components.items(), ranges):
        if min_value != max_value:
            score += weight * zeroifnull(
                (col(name) - min_value) / (max_value - min_value)
            )
    return carriers.withColumns(
        {"risk_score": score, "escalate": round_for_comparison(score) >= escalate_from}
    )


def get_deliveries(shipments: DataFrame) -> DataFrame:
    """Return delivered shipments with a known carrier and the outcomes used for warnings."""
    return shipments.dropna(subset=["carrier_name", "transit_hours"]).select(
        "shipment_id",
        "carrier_name",
        utc_week("delivered_at").alias("week_start"),
        "was_late",
        "was_damaged",
    )


def compute_weekly_warnings(
    deliveries: DataFrame, thresholds: WarningThresholds
) -> DataFrame:
    """Aggregate :func:`get_deliveries` output per carrier and week, and flag threshold breaches."""

    def exceeds_threshold(count_col: str, total_col: str, threshold: float) -> Column:
        return (col(total_col) >= max(thresholds.min_shipments, 1)) & (
            safe_divide(count_col, total_col) > threshold
        )

    late_warning = exceeds_threshold("late", "timed", thresholds.late_share)
    damage_warning = exceeds_threshold("damaged", "inspected", thresholds.damaged_share)
    return (
        deliveries.groupBy("carrier_name", "week_start")
        .agg(
            count("*").alias("delivered"), *lateness_aggregates(), *damage_aggregates()
        )
        .withColumn("warning", late_warning | damage_warning)
    )
