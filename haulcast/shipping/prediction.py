"""Predict transit time, lateness and damage from features available at dispatch.

Each model trains on shipments before a cutoff and scores those shipped at or after it.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expm1,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
    zeroifnull,
)

from haulcast.functions.dates import hours_between, timestamp_literal, utc_day, utc_hour
from haulcast.models.encoding import Encoder, ModelInputs
from haulcast.models.learners import Learner
from haulcast.models.training import train
from haulcast.operators.joins import Lookup
from haulcast.operators.ordering import with_row_number
from haulcast.operators.percentiles import (
    interpolated_percentile,
    compute_cumulative_counts,
)
from haulcast.session import checkpoint
from haulcast.shipping.outcomes import ROUTE
from haulcast.shipping.routes import TRANSIT_PERCENTILES

_KEY = ["shipment_id"]
_BOOKING_NUMBERS = ["log_planned_hours", "weather_index"]
_BOOKING_CATEGORIES = ["carrier_name", "service_level", "time_of_day", *ROUTE]
_PARCEL_NUMBERS = ["length_cm", "width_cm", "height_cm", "weight_kg", "fragile"]

# Prior weight, in shipments, for shrinking a carrier's residual percentiles towards the network's.
_PRIOR_SHIPMENTS = 20

TRANSIT_INPUTS = ModelInputs(
    "booking", _KEY, "log_overrun", _BOOKING_NUMBERS, _BOOKING_CATEGORIES
)
LATENESS_INPUTS = ModelInputs(
    "booking", _KEY, "late_label", _BOOKING_NUMBERS, _BOOKING_CATEGORIES
)
DAMAGE_INPUTS = ModelInputs(
    "handling",
    _KEY,
    "damage_label",
    ["handling_count", "equipment_age_years", "weather_index", *_PARCEL_NUMBERS],
    ["handling_path", "carrier_name"],
)


def predict_transit_quantiles(shipments: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the 10th, 50th and 90th percentiles of transit time for each new shipment.

    A regression predicts the log ratio of actual to planned time. The carrier's residual
    percentiles define the prediction interval, so less consistent carriers get wider intervals.
    """
    train_df, scoring_df = _split_bookings(shipments, cutoff)
    log_planned_hours = zeroifnull("log_planned_hours")
    train_df, scoring_df = _with_predicted_overrun(
        train_df.withColumn("log_overrun", col("log_hours") - log_planned_hours),
        scoring_df,
    )
    residuals = train_df.selectExpr("carrier_name", "log_overrun - typical AS residual")
    overall, per_carrier = _compute_residual_percentiles(checkpoint(residuals))

    carrier_weight = zeroifnull(
        col("shipments") / (col("shipments") + _PRIOR_SHIPMENTS)
    )
    quantiles = []
    for i, name in enumerate(TRANSIT_PERCENTILES):
        offset = (
            carrier_weight * zeroifnull(col("cuts")[i])
            + (1 - carrier_weight) * overall[i]
        )
        hours = expm1(log_planned_hours + col("typical") + offset)
        quantiles.append(greatest(hours, lit(0.0)).alias(name))
    joined = per_carrier.join_to(scoring_df, ["carrier_name"], spread_by=_KEY)
    return joined.select(
        "shipment_id", col("transit_hours").alias("actual_hours"), *quantiles
    )


def predict_late_probabilities(
    shipments: DataFrame, cutoff: datetime, learner: Learner
) -> DataFrame:
    """Predict each new shipment's probability of missing its promised delivery time."""
    train_df, scoring_df = _split_bookings(shipments, cutoff)
    predictions = train(train_df, LATENESS_INPUTS, learner).predict(
        scoring_df, "late_probability"
    )
    return predictions.select(
        "shipment_id", "carrier_name", "was_late", "late_probability"
    )


def rank_by_damage_risk(
    shipments: DataFrame, cutoff: datetime, learner: Learner
) -> DataFrame:
    """Rank new parcels by predicted damage probability within each origin hub and ship date."""
    parcels = shipments.select("*", "parcel.*").withColumns(
        {
            "fragile": col("fragile").cast("int"),
            "damage_label": col("was_damaged").cast("int"),
        }
    )
    is_new = col("shipped_at") >= timestamp_literal(cutoff)
    columns = [
        *_KEY,
        DAMAGE_INPUTS.label,
        *DAMAGE_INPUTS.numbers,
        *DAMAGE_INPUTS.categories,
    ]
    model = train(
        checkpoint(parcels.filter(~is_new).select(*columns)), DAMAGE_INPUTS, learner
    )
    predictions = model.predict(parcels.filter(is_new), "damage_probability").select(
        "shipment_id",
        "origin_hub",
        utc_day("shipped_at").alias("ship_date"),
        "was_damaged",
        "damage_probability",
    )
    order_by = [desc("damage_probability"), "shipment_id"]
    return with_row_number(
        predictions, ["origin_hub", "ship_date"], order_by, "sort_priority"
    )


def _split_bookings(
    shipments: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build the training set (delivered before the cutoff) and the scoring set (shipped since)."""
    promised_hours = hours_between("shipped_at", "promised_at")
    bookings = checkpoint(
        shipments.select(
            *_KEY,
            *ROUTE,
            "carrier_name",
            "service_level",
            "weather_index",
            "transit_hours",
            "was_late",
            floor(utc_hour("shipped_at") / 4).cast("string").alias("time_of_day"),
            when(promised_hours >= 0, log1p(promised_hours)).alias(
                "log_promised_hours"
            ),
            log1p("transit_hours").alias("log_hours"),
            col("was_late").cast("int").alias("late_label"),
            (col("delivered_at") < timestamp_literal(cutoff)).alias("is_completed"),
            (col("shipped_at") >= timestamp_literal(cutoff)).alias("is_new"),
        )
    )
    is_completed = col("is_completed") & isnotnull("transit_hours")

    # Impute missing promised times with the mean over completed shipments on the same route.
    mean_log_hours = avg(coalesce("log_promised_hours", "log_hours")).alias(
        "log_usual_hours"
    )
    route_means = Lookup.of(
        bookings.filter(is_completed).groupBy(*ROUTE).agg(mean_log_hours)
    )
    imputed = route_means.join_to(bookings, ROUTE, spread_by=_KEY).withColumn(
        "log_planned_hours", coalesce("log_promised_hours", "log_usual_hours")
    )
    return imputed.filter(is_completed), imputed.filter("is_new")


def _with_predicted_overrun(
    train_df: DataFrame, scoring_df: DataFrame
) -> list[DataFrame]:
    """Fit on ``train_df`` and return both DataFrames with predicted log overrun as ``typical``."""
    encoder = Encoder.learn(train_df, TRANSIT_INPUTS)
    if not encoder.statistics.label_deviation:
        return [df.withColumn("typical", lit(0.0)) for df in (train_df, scoring_df)]
    regression = LinearRegression(
        labelCol=TRANSIT_INPUTS.label,
        predictionCol="typical",
        solver="normal",
        regParam=1e-4,
    )
    encoded = encoder.encode(train_df, out_of_fold=True)
    encoded = checkpoint(
        encoded.select("carrier_name", TRANSIT_INPUTS.label, "features")
    )
    model = regression.fit(encoded)
    return [model.transform(encoded), model.transform(encoder.encode(scoring_df))]


def _compute_residual_percentiles(residuals: DataFrame) -> tuple[list[float], Lookup]:
    """Return overall residual percentiles and a lookup of per-carrier percentiles and counts."""
    carrier_key = struct(lit(False).alias("is_network"), "carrier_name")
    network_key = struct(lit(True).alias("is_network"), lit("").alias("carrier_name"))
    group_keys = ["is_network", "carrier_name"]
    exploded = residuals.select(inline(array(carrier_key, network_key)), "residual")
    percentiles = array(
        *[interpolated_percentile(p) for p in TRANSIT_PERCENTILES.values()]
    )
    group_stats = Lookup.of(
        compute_cumulative_counts(exploded, group_keys, "residual")
        .groupBy(*group_keys)
        .agg(percentiles.alias("cuts"), F.sum("ties").alias("shipments"))
    )
    overall = group_stats.rows.filter("is_network").first()
    per_carrier = group_stats.narrowed(
        lambda df: df.filter("NOT is_network").drop("is_network")
    )
    return (overall.cuts if overall else [0.0] * len(TRANSIT_PERCENTILES)), per_carrier
