"""Rolling weekly delivery statistics and risk estimates per carrier and route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.dates import utc_day, utc_week
from haulcast.operators.joins import Lookup
from haulcast.session import checkpoint
from haulcast.shipping.outcomes import ROUTE, outcome_aggregates

_TOTALS = [
    "shipment_count",
    "timed",
    "late",
    "inspected",
    "damaged",
    "quoted",
    "billed",
]
_RISKS = {"late_risk": ("late", "timed"), "damage_risk": ("damaged", "inspected")}
_LEVELS = (
    ["week_start"],
    ["week_start", "carrier_name"],
    ["week_start", "carrier_name", *ROUTE],
)


def compute_route_stats(shipments: DataFrame, lookback_weeks: int) -> DataFrame:
    """Aggregate the preceding ``lookback_weeks`` of deliveries per week, carrier and route.

    ``days`` counts distinct delivery days, and ``via_hub`` is the latest delivery's first stop.
    """
    first_stop = get("segments", 0)["to_hub"].alias("via_hub")
    weekday_mask = bit_or(expr("shiftleft(1, weekday(delivered_on))"))
    weekly = (
        shipments.dropna(subset=["carrier_name", "transit_hours", *ROUTE])
        .withColumn("delivered_on", utc_day("delivered_at"))
        .groupBy(
            "carrier_name", *ROUTE, utc_week("delivered_at").alias("delivered_week")
        )
        .agg(
            *outcome_aggregates(),
            bit_count(weekday_mask).alias("days"),
            F.max(struct("delivered_at", first_stop)).alias("latest"),
        )
    )
    return checkpoint(
        weekly.withColumn("weeks_later", explode(sequence(lit(1), lit(lookback_weeks))))
        .withColumn("week_start", expr("date_add(delivered_week, 7 * weeks_later)"))
        .groupBy(*_LEVELS[-1])
        .agg(
            *[F.sum(name).alias(name) for name in [*_TOTALS, "days"]],
            F.max("latest")["via_hub"].alias("via_hub"),
        )
    )


def with_risks(
    offers: DataFrame, route_stats: DataFrame, prior_shipments: float
) -> DataFrame:
    """Add ``late_risk`` and ``damage_risk`` for each offer's week, carrier and route.

    Rates are smoothed hierarchically with a prior weight of ``prior_shipments``: route towards
    carrier, and carrier towards network. A level with no history falls back to its parent's rate.
    """

    def smoothed_rate(risk: str, weight: float) -> Column:
        count, total = (zeroifnull(name) for name in _RISKS[risk])
        return zeroifnull(safe_divide(count + weight * col(risk), total + weight))

    count_cols = [name for pair in _RISKS.values() for name in pair]
    offers = offers.withColumns(dict.fromkeys(_RISKS, lit(0.0)))
    for level, weight in zip(_LEVELS, (0, prior_shipments, prior_shipments)):
        totals = Lookup.of(
            route_stats.groupBy(*level).sum(*count_cols).toDF(*level, *count_cols)
        )
        joined = totals.join_to(offers, level, spread_by=[*ROUTE, "offer_id"])
        offers = joined.withColumns(
            {risk: smoothed_rate(risk, weight) for risk in _RISKS}
        ).drop(*count_cols)
    return offers
