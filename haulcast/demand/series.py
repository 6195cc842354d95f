"""Daily demand time series and the stock levels derived from them.

Postings are aggregated by day before any window function runs, so a series contributes at most one
row per calendar day to a task, regardless of its posting count.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    struct,
    weekday,
    when,
    zeroifnull,
)

from haulcast.functions.arithmetic import (
    moments,
    sample_deviation,
    round_for_comparison,
)
from haulcast.operators.clustering import repartition_by_load
from haulcast.session import staged

SERIES_KEYS = ["sku_id", "center_name"]
HORIZONS = (7, 14, 30)
HISTORY_DAYS = 730

LEAD_TIME_DAYS = 7
# Safety stock in standard deviations of lead-time demand; gives a 95% cycle service level.
SAFETY_FACTOR = 1.65


def last_demand_date(postings: DataFrame) -> Column:
    """Return the latest demand date as a literal to enable predicate pushdown."""
    return lit(postings.agg(F.max("demand_date")).first()[0]).cast("date")


def clip_to_history_window(postings: DataFrame, origin: Column) -> DataFrame:
    """Clip postings to the 730-day window ending on ``origin``.

    Older postings are moved to the window's start date with a null quantity, so their series are
    retained and begin on that date.
    """
    start_date = date_sub(origin, HISTORY_DAYS - 1)
    return postings.filter(col("demand_date") <= origin).withColumns(
        {
            "quantity": when(col("demand_date") >= start_date, col("quantity")),
            "demand_date": greatest("demand_date", start_date),
        }
    )


def aggregate_daily_demand(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate postings by series and date into ``demand``, ``promoted`` and ``extra_aggs``."""
    return postings.groupBy(*SERIES_KEYS, "demand_date").agg(
        F.sum(zeroifnull("quantity")).alias("demand"),
        (count_if("on_promotion") > 0).alias("promoted"),
        *extra_aggs,
    )


def fill_date_gaps(daily_df: DataFrame, end_date: Column) -> DataFrame:
    """Fill missing dates with zero demand from each series' first date through ``end_date``.

    Also adds the series' ``age`` in days and the running totals ``demand_so_far`` and
    ``promoted_so_far``, which are computed on the sparse rows before exploding. ``daily_df`` is
    read twice; the first pass sizes the partitions for the added rows.
    """
    start_dates_df = daily_df.groupBy(*SERIES_KEYS).agg(
        F.min("demand_date").alias("start")
    )
    [row_count] = start_dates_df.agg(F.sum(datediff(end_date, "start") + 1)).first()
    daily_df = repartition_by_load(daily_df, SERIES_KEYS, row_count or 0)
    running_window = _series_window().rowsBetween(Window.unboundedPreceding, 0)
    next_date = coalesce(
        lead("demand_date").over(_series_window()), date_add(end_date, 1)
    )
    spans_df = daily_df.withColumns(
        {
            "days_covered": datediff(next_date, "demand_date"),
            "days_before": datediff(
                "demand_date", F.min("demand_date").over(running_window)
            ),
            "demand_so_far": F.sum("demand").over(running_window),
            "promoted_so_far": F.sum(promoted_demand()).over(running_window),
        }
    )
    has_posting = col("offset") == 0
    return spans_df.withColumn(
        "offset", expr("explode(sequence(0, days_covered - 1))")
    ).select(
        *SERIES_KEYS,
        date_add("demand_date", "offset").alias("demand_date"),
        when(has_posting, col("demand")).otherwise(0).alias("demand"),
        (has_posting & col("promoted")).alias("promoted"),
        (col("days_before") + col("offset") + 1).alias("age"),
        "demand_so_far",
        "promoted_so_far",
    )


def promoted_demand() -> Column:
    """Return the day's demand if it was on promotion, otherwise 0."""
    return when(col("promoted"), col("demand")).otherwise(0)


def trailing_sum(days: int, cumulative_col: str = "demand_so_far") -> Column:
    """Sum the gap-filled ``days`` ending on the current row. Cost is independent of ``days``."""
    return col(cumulative_col) - lag(cumulative_col, days, 0).over(_series_window())


def forward_sum(days: int, cumulative_col: str = "demand_so_far") -> Column:
    """Sum the gap-filled ``days`` after the current row, or return null if too few remain."""
    return lead(cumulative_col, days).over(_series_window()) - col(cumulative_col)


def build_training_table(postings: DataFrame) -> DataFrame:
    """Build gap-filled daily demand with calendar features, trailing sums and the three targets."""
    return fill_date_gaps(
        staged(aggregate_daily_demand(postings)), last_demand_date(postings)
    ).select(
        *SERIES_KEYS,
        "demand_date",
        "demand",
        "promoted",
        (weekday("demand_date") + 1).alias("day_of_week"),
        month("demand_date").alias("month_of_year"),
        *[trailing_sum(days).alias(f"past_{days}") for days in (7, 30)],
        *[forward_sum(days).alias(f"next_{days}") for days in HORIZONS],
    )


def compute_stock_levels(
    postings: DataFrame, lead_time_days: float, safety_factor: float
) -> DataFrame:
    """Compute safety stock and the reorder point per series, and flag stock below that point."""
    last_date = last_demand_date(postings)
    stock_record = struct("demand_date", "posting_id", "on_hand_units")
    with_stock_df = postings.withColumn(
        "stock", when(isnotnull("on_hand_units"), stock_record)
    )
    daily_df = aggregate_daily_demand(
        clip_to_history_window(with_stock_df, last_date), F.max("stock").alias("stock")
    )
    # No gap filling is needed: days without postings affect only the day count, not the sums.
    stats_df = daily_df.groupBy(*SERIES_KEYS).agg(
        (datediff(last_date, F.min("demand_date")) + 1).alias("days"),
        *moments("demand"),
        F.max("stock")["on_hand_units"].alias("on_hand_units"),
    )
    mean = col("total").cast("double") / col("days")
    stddev = zeroifnull(sample_deviation(col("days"), col("total"), col("squares")))
    safety_stock = safety_factor * stddev * math.sqrt(lead_time_days)
    reorder_point = lead_time_days * mean + safety_stock
    return stats_df.select(
        *SERIES_KEYS,
        mean.alias("mean_daily"),
        stddev.alias("stddev_daily"),
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        "on_hand_units",
        (col("on_hand_units") < round_for_comparison(reorder_point)).alias("reorder"),
    )


def compute_order_quantities(
    stock_levels: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute the whole units to order per series to cover forecast demand plus safety stock."""
    shortfall = col("forecast_units") + col("safety_stock") - col("on_hand_units")
    order_units = when(shortfall < 0, 0).otherwise(
        ceil(round_for_comparison(shortfall))
    )
    return forecasts.join(stock_levels, SERIES_KEYS).select(
        *SERIES_KEYS,
        "origin_date",
        "forecast_units",
        "safety_stock",
        "on_hand_units",
        order_units.alias("order_units"),
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("demand_date")
