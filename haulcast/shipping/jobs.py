"""Job entry points for route, parcel and carrier analytics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulcast.functions.dates import timestamp_literal
from haulcast.models.learners import VALIDATED_TREES, Learner, Logistic
from haulcast.schemas import to_ddl
from haulcast.shipping import allocation, carriers, damage, prediction, routes
from haulcast.shipping.allocation import AllocationPolicy
from haulcast.shipping.carriers import RiskWeights
from haulcast.shipping.outcomes import with_outcomes
from haulcast.sources.inputs import has_table, read_shipments, read_table
from haulcast.sources.tables import CARRIER_OFFERS

# By default, shipments dispatched at or after this time are treated as new and get predictions.
DEFAULT_CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)

# Travel-time percentile used as the link cost, so routing reflects slow days, not the average.
SLOW_DAY_PERCENT = 90


def route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact transit-time percentiles and the late delivery rate for each route."""
    return routes.profile_transit_times(_read(spark, data_dir))


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate transit-time percentiles for each route and carrier."""
    return routes.profile_transit_times_approx(_read(spark, data_dir))


def best_carrier_per_route(
    spark: SparkSession, data_dir: str, *, min_timed: int = 5
) -> DataFrame:
    """Select the carrier with the best on-time rate for each route."""
    return routes.find_most_punctual_carriers(_read(spark, data_dir), min_timed)


def segment_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the travel time and congestion of each route segment by hour of day."""
    return routes.compute_hourly_congestion(_read(spark, data_dir))


def fastest_routes(
    spark: SparkSession, data_dir: str, *, percent: int = SLOW_DAY_PERCENT
) -> DataFrame:
    """Find the fastest path between each pair of hubs at the given link travel-time percentile."""
    return routes.find_fastest_paths(_read(spark, data_dir), percent).drop("next_hub")


def transit_quantile_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the 10th, 50th and 90th percentiles of transit time for each new shipment."""
    return prediction.predict_transit_quantiles(_read(spark, data_dir), cutoff)


def sla_compliance_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Predict at dispatch how likely each new shipment is to miss its promised time."""
    return prediction.predict_late_probabilities(
        _read(spark, data_dir), cutoff, learner
    )


def damage_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    learner: Learner = VALIDATED_TREES,
) -> DataFrame:
    """Predict each new parcel's risk of damage or shortage and its sorting priority at its hub."""
    return prediction.rank_by_damage_risk(_read(spark, data_dir), cutoff, learner)


def damage_by_handling_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare damage and shortage rates by type and handling path with the network rate."""
    return damage.compute_damage_per_path(_read(spark, data_dir))


def handler_coaching(
    spark: SparkSession, data_dir: str, *, min_damaged: int = 3, deviations: float = 2.0
) -> DataFrame:
    """Flag handlers with significantly more damage than expected for their handling paths."""
    return damage.compare_handler_damage(
        _read(spark, data_dir), min_damaged, deviations
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's monthly on-time rate, damage rate, billed/quoted ratio and volume."""
    return carriers.build_monthly_scorecard(_read(spark, data_dir))


def carrier_risk_score(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: RiskWeights = RiskWeights(),
    escalate_from: float = 0.6,
    min_shipments: int = 20,
) -> DataFrame:
    """Score carriers on delay, quality and cost variance, and flag high risks for escalation."""
    return carriers.compute_risk_scores(
        _read(spark, data_dir), weights, escalate_from, min_shipments
    )


def carrier_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    policy: AllocationPolicy = AllocationPolicy(),
) -> DataFrame:
    """Assign a carrier and its route to each new shipment based on risk, price and capacity.

    Carrier risk is recomputed weekly from earlier deliveries on the same route. Capacity and rates
    come from ``carrier_offers``, falling back to historical volume when a lane and day has no
    offers. Shipments that exceed the available capacity are left unassigned.
    """
    shipments = _read(spark, data_dir)
    if has_table(spark, data_dir, CARRIER_OFFERS):
        offers = read_table(spark, data_dir, CARRIER_OFFERS)
    else:
        offers = spark.createDataFrame([], to_ddl(CARRIER_OFFERS.columns))
    new_shipments = shipments.filter(col("shipped_at") >= timestamp_literal(cutoff))
    return allocation.assign_carriers(new_shipments, shipments, offers, policy)


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_outcomes(read_shipments(spark, data_dir))
