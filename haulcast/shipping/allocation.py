"""Assign new shipments to carrier offers by expected cost, subject to each offer's capacity.

Each lane and day is allocated independently. Offers are ranked by expected cost for the average
parcel, including delay and damage penalties, and selected until capacity covers demand. The
heaviest parcels then get the lowest rates per kilogram, which is the cheapest way to fill those
slots. This takes two sorts and avoids a cross join of shipments and offers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.dates import utc_day
from haulcast.operators.ordering import with_row_number, with_running_totals
from haulcast.session import checkpoint
from haulcast.shipping.outcomes import ROUTE
from haulcast.shipping.standings import compute_route_stats, with_risks

_LANE_DAY = [*ROUTE, "ship_date"]
_OFFER_COLUMNS = [
    "offer_id",
    "carrier_name",
    "via_hub",
    "capacity",
    "base_rate",
    "rate_per_kg",
]

# Block size for the range join of slots to offers, which spreads a busy lane over many tasks.
_SLOTS_PER_BLOCK = 64


@dataclass(frozen=True)
class AllocationPolicy:
    """Parameters for scoring carriers and estimating their capacity.

    A late or damaged shipment costs its penalty times the quote. Each week's risks are estimated
    from deliveries in the preceding ``lookback_weeks`` and smoothed with a prior weight of
    ``prior_shipments``. On a lane without offers, a carrier's capacity is ``headroom`` times its
    average volume per delivery day there.
    """

    late_penalty: float = 0.5
    damage_penalty: float = 2.0
    lookback_weeks: int = 8
    prior_shipments: int = 20
    headroom: float = 1.25

    def __post_init__(self) -> None:
        if self.headroom < 1 or min(self.lookback_weeks, self.prior_shipments) < 1:
            raise ValueError("Headroom, lookback and prior must each be at least 1.")

    def expected_cost(self, weight: Column, quote: Column) -> Column:
        """Return an offer's price for a parcel plus the expected delay and damage penalties."""
        risk = self.late_penalty * col("late_risk") + self.damage_penalty * col(
            "damage_risk"
        )
        price = col("base_rate") + col("rate_per_kg") * zeroifnull(weight)
        return price + coalesce(quote, greatest(price, lit(1.0))) * risk


def assign_carriers(
    new_shipments: DataFrame,
    shipments: DataFrame,
    offers: DataFrame,
    policy: AllocationPolicy,
) -> DataFrame:
    """Return each new shipment with its assigned offer, or nulls if its lane is full that day."""
    bookings = checkpoint(
        new_shipments.select(
            "shipment_id",
            utc_day("shipped_at").alias("ship_date"),
            *ROUTE,
            col("carrier_name").alias("booked_carrier"),
            _positive_or_null("parcel.weight_kg").alias("weight"),
            _positive_or_null("quoted_cost_usd").alias("quote"),
        )
    )
    demand = (
        bookings.groupBy(*_LANE_DAY)
        .agg(
            count("*").alias("parcels"),
            avg("weight").alias("mean_weight"),
            avg("quote").alias("mean_quote"),
        )
        .withColumn("week_start", trunc("ship_date", "week"))
    )
    route_stats = compute_route_stats(shipments, policy.lookback_weeks)
    available_offers = _get_available_offers(demand, offers, route_stats, policy)
    scored_offers = with_risks(available_offers, route_stats, policy.prior_shipments)
    allocations = _allocate_slots(checkpoint(scored_offers), policy)

    heaviest_first = [desc_nulls_last("weight"), "shipment_id"]
    ranked = with_row_number(bookings, _LANE_DAY, heaviest_first, "place")
    ranked = ranked.withColumn("block", _slot_block(col("place")))
    same_block = [
        ranked[name] == col(f"offer.{name}") for name in [*_LANE_DAY, "block"]
    ]
    in_range = col("place").between(col("offer.first_place"), col("offer.last_place"))
    allocations = allocations.select(struct("*").alias("offer"))
    joined = ranked.join(allocations, [*same_block, in_range], "left")
    offer_fields = [
        *_OFFER_COLUMNS,
        "late_risk",
        "damage_risk",
        "mean_weight",
        "mean_quote",
    ]
    weight = coalesce("weight", "mean_weight")
    quote = coalesce("quote", "mean_quote")
    cost = policy.expected_cost(weight, quote)
    next_hub = when(isnotnull("carrier_name"), coalesce("via_hub", "destination_hub"))
    return joined.select(
        *bookings.columns, *[f"offer.{name}" for name in offer_fields]
    ).select(
        "shipment_id",
        "ship_date",
        *ROUTE,
        "booked_carrier",
        col("carrier_name").alias("assigned_carrier"),
        "offer_id",
        next_hub.alias("next_hub"),
        "late_risk",
        "damage_risk",
        cost.alias("expected_cost_usd"),
    )


def _get_available_offers(
    demand: DataFrame,
    offers: DataFrame,
    route_stats: DataFrame,
    policy: AllocationPolicy,
) -> DataFrame:
    """Return valid offers per lane and day with demand, falling back to past carrier volume."""
    rates = {"base_rate": "base_rate_usd", "rate_per_kg": "rate_per_kg_usd"}
    valid_offers = checkpoint(
        offers.filter(
            "capacity_parcels > 0 AND base_rate_usd >= 0 AND rate_per_kg_usd >= 0"
        )
        .filter("base_rate_usd + rate_per_kg_usd > 0")
        .distinct()
        .withColumnsRenamed(
            {"service_date": "ship_date", "capacity_parcels": "capacity"}
        )
        .withColumns(
            {name: col(source).cast("double") for name, source in rates.items()}
        )
        .join(demand, _LANE_DAY)
        .select(*demand.columns, *_OFFER_COLUMNS)
    )
    fallback_columns = {
        "offer_id": lit(None),
        "capacity": ceil(policy.headroom * safe_divide("shipment_count", "days")),
        "base_rate": zeroifnull("mean_quote")
        * coalesce(safe_divide("billed", "quoted"), lit(1.0)),
        "rate_per_kg": lit(0.0),
    }
    unmatched = demand.join(
        valid_offers.select(*_LANE_DAY).distinct(), _LANE_DAY, "left_anti"
    )
    fallback = unmatched.join(route_stats, [*ROUTE, "week_start"]).withColumns(
        fallback_columns
    )
    return valid_offers.unionByName(fallback.select(*valid_offers.columns))


def _allocate_slots(offers: DataFrame, policy: AllocationPolicy) -> DataFrame:
    """Assign slot ranges to the cheapest offers, returning one row per offer and ``block``."""
    cost = policy.expected_cost(col("mean_weight"), col("mean_quote"))
    costed = offers.withColumn("cost", cost)
    tiebreakers = ["carrier_name", "offer_id"]
    ranked = with_running_totals(
        costed, _LANE_DAY, ["cost", *tiebreakers], {"reach": col("capacity")}
    )
    remaining_demand = col("parcels") - (col("reach") - col("capacity"))
    selected = ranked.withColumn("used", least("capacity", remaining_demand))
    selected = checkpoint(selected.filter("used > 0"))

    order_by = ["rate_per_kg", "cost", *tiebreakers]
    allocations = with_running_totals(
        selected, _LANE_DAY, order_by, {"last_place": col("used")}
    )
    allocations = allocations.withColumn(
        "first_place", col("last_place") - col("used") + 1
    )
    blocks = sequence(_slot_block(col("first_place")), _slot_block(col("last_place")))
    return allocations.withColumn("block", explode(blocks))


def _slot_block(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_BLOCK)


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))
