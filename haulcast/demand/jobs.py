"""Demand forecasting and inventory replenishment jobs."""

from contextlib import AbstractContextManager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, zeroifnull

from haulcast.clock import DEFAULT_NOW
from haulcast.demand import forecast, seasonal, series
from haulcast.demand.series import HORIZONS, LEAD_TIME_DAYS, SAFETY_FACTOR, SERIES_KEYS
from haulcast.operators.clustering import bounded_shuffles
from haulcast.session import staged
from haulcast.sources.inputs import read_postings, read_table
from haulcast.sources.tables import DEMAND, TableSpec
from haulcast.sources.warehouse import Warehouse

FORECASTS = TableSpec(
    "predictions",
    "demand_forecasts",
    "Demand forecasts per SKU and center, and per center, kept by the day they start from.",
    partition_by=("origin_date",),
)
DAILY_PLANS = TableSpec(
    "predictions",
    "daily_demand_plans",
    "Daily demand per SKU and center without and with a promotion, kept by the plan's origin.",
    {
        "sku_id": "bigint",
        "center_name": "string",
        "demand_date": "date",
        "regular_units": "double",
        "promoted_units": "double",
        "season_factor": "double",
        "origin_date": "date",
    },
    partition_by=("origin_date",),
)


def demand_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled daily demand table with its features and 7, 14 and 30-day targets."""
    with _size_shuffles_for_postings(spark, data_dir):
        return series.build_training_table(read_postings(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast and store 7, 14 and 30-day demand per SKU and center, with center subtotals."""
    postings = read_postings(spark, data_dir)
    origin = series.last_demand_date(postings)
    with _size_shuffles_for_postings(spark, data_dir):
        forecasts = forecast.forecast_series(postings, origin)
    table = Warehouse(spark, warehouse_dir).table(FORECASTS)
    table.replace_periods(forecast.with_center_totals(forecasts))
    return table.read().filter(col("origin_date") == origin)


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 30 days and return their forecasts with actuals and a naive baseline."""
    postings = read_postings(spark, data_dir)
    origin = date_sub(series.last_demand_date(postings), max(HORIZONS))
    join_keys = [*SERIES_KEYS, "horizon_days"]
    with _size_shuffles_for_postings(spark, data_dir):
        forecasts = forecast.forecast_series(postings, origin)
    return (
        forecasts.join(
            forecast.sum_demand_around_origin(postings, origin), join_keys, "left"
        )
        .fillna(0, ["actual_units", "naive_units"])
        .select(
            *join_keys, "origin_date", "actual_units", "naive_units", "forecast_units"
        )
    )


def seasonal_demand_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build and store a 30-day demand plan from weekday, seasonal and promotion effects.

    The plan starts after ``origin`` and is fitted only on data up to that date. ``origin`` defaults
    to 30 days before the last posting, so each planned day can be compared with ``actual_units``.
    """
    postings = read_postings(spark, data_dir)
    if origin is None:
        last_date = postings.agg(F.max("demand_date")).first()[0] or DEFAULT_NOW.date()
        origin = last_date - timedelta(seasonal.PLAN_DAYS)
    table = Warehouse(spark, warehouse_dir).table(DAILY_PLANS)
    with _size_shuffles_for_postings(spark, data_dir):
        plan_df = seasonal.build_daily_plan(postings, origin)
    table.replace_periods(plan_df.withColumn("origin_date", lit(origin)), [origin])

    join_keys = [*SERIES_KEYS, "demand_date"]
    in_plan_range = col("demand_date").between(
        origin, origin + timedelta(seasonal.PLAN_DAYS)
    )
    actuals_df = series.aggregate_daily_demand(postings.filter(in_plan_range))
    joined_df = table.read([origin]).join(actuals_df, join_keys, "left")
    actual_units = zeroifnull("demand").alias("actual_units")
    return joined_df.select(
        *join_keys, actual_units, "regular_units", "promoted_units", "season_factor"
    )


def safety_stock_triggers(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_time_days: float = LEAD_TIME_DAYS,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Recommend safety stock and a reorder point per SKU and center, and flag stock below it."""
    postings = read_postings(spark, data_dir)
    with _size_shuffles_for_postings(spark, data_dir):
        return staged(
            series.compute_stock_levels(postings, lead_time_days, safety_factor)
        )


def replenishment_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    cover_days: int = 14,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Recommend order quantities per SKU and center to cover ``cover_days`` of demand.

    ``cover_days`` is the time until the following order arrives. Unknown stock gives a null order.
    """
    if cover_days not in HORIZONS:
        raise ValueError(
            f"Demand is forecast for {HORIZONS} days, not for {cover_days}."
        )
    postings = read_postings(spark, data_dir)
    with _size_shuffles_for_postings(spark, data_dir):
        forecasts = forecast.forecast_series(
            postings, series.last_demand_date(postings)
        )
        stock_levels = staged(
            series.compute_stock_levels(postings, cover_days, safety_factor)
        )
    return series.compute_order_quantities(
        stock_levels, forecasts.filter(col("horizon_days") == cover_days)
    )


def _size_shuffles_for_postings(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[None]:
    """Size shuffle partitions by the posting count, a proxy for the daily aggregate row count."""
    return bounded_shuffles(spark, read_table(spark, data_dir, DEMAND).count())
