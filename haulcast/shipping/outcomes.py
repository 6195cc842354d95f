"""Shipment outcome columns and aggregates shared by all shipping jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from haulcast.functions.dates import hours_between

ROUTE = ["origin_hub", "destination_hub"]
NO_DAMAGE = "none"


def with_outcomes(shipments: DataFrame) -> DataFrame:
    """Add the outcome columns, using null for unknown outcomes.

    ``transit_hours`` and ``was_late`` require ``delivered_at >= shipped_at``, and ``was_late`` also
    requires ``promised_at``. ``was_damaged`` requires an inspection result. ``quoted_cents`` and
    ``billed_cents`` require a billed cost and a positive quote.
    """
    is_delivered = col("delivered_at") >= col("shipped_at")
    is_priced = isnotnull("billed_cost_usd") & (col("quoted_cost_usd") > 0)
    return shipments.withColumns(
        {
            "transit_hours": when(
                is_delivered, hours_between("shipped_at", "delivered_at")
            ),
            "was_late": when(is_delivered, col("delivered_at") > col("promised_at")),
            "was_damaged": col("damage_type") != NO_DAMAGE,
            "quoted_cents": when(is_priced, col("quoted_cost_usd") * 100).cast("long"),
            "billed_cents": when(is_priced, col("billed_cost_usd") * 100).cast("long"),
        }
    )


def lateness_aggregates() -> list[Column]:
    """Return aggregates for the ``timed`` (non-null ``was_late``) and ``late`` counts."""
    return [F.count("was_late").alias("timed"), count_if("was_late").alias("late")]


def damage_aggregates() -> list[Column]:
    """Return aggregates for the ``inspected`` and ``damaged`` counts."""
    return [
        F.count("was_damaged").alias("inspected"),
        count_if("was_damaged").alias("damaged"),
    ]


def cost_aggregates() -> list[Column]:
    """Return the ``quoted``, ``billed`` and ``misbilled`` (absolute difference) sums, in cents."""
    return [
        F.sum("quoted_cents").alias("quoted"),
        F.sum("billed_cents").alias("billed"),
        F.sum(F.abs(col("billed_cents") - col("quoted_cents"))).alias("misbilled"),
    ]


def outcome_aggregates() -> list[Column]:
    """Return ``shipment_count`` plus the lateness, damage and cost aggregates."""
    count = F.count("*").alias("shipment_count")
    return [count, *lateness_aggregates(), *damage_aggregates(), *cost_aggregates()]
