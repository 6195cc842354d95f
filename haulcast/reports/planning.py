"""Work queues, risk breakdowns and loss estimates for maintenance planning."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.dates import utc_day
from haulcast.functions.risk import CRITICAL, HIGH, MEDIUM
from haulcast.operators.ordering import with_row_number
from haulcast.session import checkpoint

# Maps each risk tier to its action and deadline in days after scoring.
TIER_ACTIONS = {
    CRITICAL: ("inspect_now", 0),
    HIGH: ("within_7_days", 7),
    MEDIUM: ("within_30_days", 30),
}
ROUTINE_ACTION = "standard_cycle"


def build_depot_queues(overview: DataFrame) -> DataFrame:
    """Rank scored assets by risk within each depot and add their tier's action and due date."""
    tier = col("risk_tier")
    actions = [when(tier == name, action) for name, (action, _) in TIER_ACTIONS.items()]
    deadlines = [when(tier == name, days) for name, (_, days) in TIER_ACTIONS.items()]
    tasks = overview.filter(isnotnull("model_version")).select(
        "asset_id",
        "depot_location",
        "risk_tier",
        "predicted_probability",
        coalesce(*actions, lit(ROUTINE_ACTION)).alias("action"),
        date_add(utc_day("scored_at"), coalesce(*deadlines)).alias("due_date"),
    )
    order_by = [desc_nulls_last("predicted_probability"), "asset_id"]
    return with_row_number(tasks, ["depot_location"], order_by, "depot_rank")


def with_size_rank(summary: DataFrame) -> DataFrame:
    """Add ``size_rank`` by descending ``asset_count``; groups of equal size share a rank."""
    groups = checkpoint(summary)
    # Group sizes that sum to n have fewer than sqrt(2n) distinct values, regardless of the number
    # of groups, so the global window and the broadcast stay small.
    window = Window.orderBy(desc("asset_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        groups.groupBy("asset_count")
        .count()
        .select(
            "asset_count",
            (zeroifnull(F.sum("count").over(window)) + 1).alias("size_rank"),
        )
    )
    return groups.join(broadcast(ranks), "asset_count").select(
        *summary.columns, "size_rank"
    )


def compute_tier_shares(overview: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each tier's asset count and share for the whole fleet and per dimension member."""
    members = [
        (lit("fleet"), lit(None)),
        *[(lit(name), col(name)) for name in dimensions],
    ]
    member = explode(create_map(*chain(*members))).alias("breakdown", "member")
    member_total = F.sum("asset_count").over(Window.partitionBy("breakdown", "member"))
    return (
        overview.select(member, "risk_tier")
        .groupBy("breakdown", "member", "risk_tier")
        .agg(count("*").alias("asset_count"))
        .withColumn("asset_share", safe_divide("asset_count", member_total))
    )


def estimate_losses(assets: DataFrame, scores: DataFrame) -> DataFrame:
    """Estimate the expected failures, downtime and repair cost per depot.

    Each asset's average downtime and repair cost over the last 12 months are weighted by its
    failure probability. Missing values are imputed with the depot mean.
    """
    probability = col("predicted_probability").cast("double")

    def expected_loss(loss: Column, fallback: Column) -> Column:
        known = F.sum(probability * loss)
        imputed = F.sum(when(loss.isNull(), probability)) * fallback
        return coalesce(known + imputed, known, imputed)

    events = col("downtime_events_last_12m")
    hours = when(events > 0, col("downtime_hours_last_12m").cast("double"))
    mean_hours = safe_divide(F.sum(hours), F.sum(when(hours.isNotNull(), events)))
    cost = col("avg_repair_cost_last_12m_usd").cast("double")
    return (
        assets.join(scores, "asset_id", "left")
        .groupBy("depot_location")
        .agg(
            count("*").alias("asset_count"),
            count(probability).alias("scored_assets"),
            F.sum(probability).alias("expected_failures"),
            expected_loss(safe_divide(hours, events), mean_hours).alias(
                "expected_downtime_hours"
            ),
            expected_loss(cost, avg(cost)).alias("expected_repair_cost_usd"),
        )
    )
