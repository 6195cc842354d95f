"""Global ridge regression that forecasts demand 7, 14 and 30 days ahead for all series.

Each day of each series is a training example. The model uses the 90-day demand rate as a baseline
and fits the residual on shorter and longer rates, the same month last year, recent promotions and
30 days of inactivity. Each horizon interval (days 1-7, 8-14, 15-30) is predicted separately and
floored at zero, so the cumulative forecast never decreases as the horizon grows.
"""

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from haulcast.demand import series
from haulcast.demand.series import (
    HORIZONS,
    SERIES_KEYS,
    forward_sum,
    trailing_sum,
    promoted_demand,
)
from haulcast.operators.regression import fit_ridge
from haulcast.session import checkpoint

RATE_DAYS = (7, 30, 90, 365)
PROMOTION_DAYS = (7, 30)

# The 365-day sum minus the 335-day sum gives last year's demand for the upcoming 30 days.
_TRAILING_SUM_DAYS = (*RATE_DAYS, 335)
_HORIZON_INTERVALS = {
    f"days_{start + 1}_to_{end}": (start, end)
    for start, end in pairwise((0, *HORIZONS))
}


def forecast_series(postings: DataFrame, origin: Column) -> DataFrame:
    """Return ``forecast_units`` per series and horizon, using only postings up to ``origin``."""
    daily_df = checkpoint(
        series.aggregate_daily_demand(series.clip_to_history_window(postings, origin))
    )
    features = _inputs()
    coefficients = fit_ridge(
        _examples(daily_df, origin), list(features), list(_HORIZON_INTERVALS), "weight"
    )

    interval_units = []
    for interval, (start, end) in _HORIZON_INTERVALS.items():
        terms = [coef * col(name) for name, coef in coefficients[interval].items()]
        interval_units.append(
            greatest(sum(terms, col("rate_90")), lit(0.0)) * (end - start)
        )
    forecasts = [
        struct(
            lit(horizon).alias("horizon_days"),
            origin.alias("origin_date"),
            total.alias("forecast_units"),
        )
        for horizon, total in zip(HORIZONS, accumulate(interval_units))
    ]
    scoring_df = _trailing_sums_at_origin(daily_df, origin).withColumns(features)
    return scoring_df.select(*SERIES_KEYS, inline(array(*forecasts)))


def with_center_totals(forecasts: DataFrame) -> DataFrame:
    """Add a subtotal row with null ``sku_id`` for each center and horizon."""
    center_keys = ["center_name", "horizon_days", "origin_date"]
    grouped = forecasts.groupingSets(
        [["sku_id", *center_keys], center_keys], "sku_id", *center_keys
    )
    return grouped.agg(F.sum("forecast_units").alias("forecast_units"))


def sum_demand_around_origin(postings: DataFrame, origin: Column) -> DataFrame:
    """Sum demand per series over each horizon after the origin (actual) and up to it (naive).

    Only postings within the longest horizon are read, so series with none in range are omitted.
    """
    day_offset = datediff("demand_date", origin)

    def sum_demand_between(start: int, end: int) -> Column:
        return zeroifnull(F.sum(when(day_offset.between(start, end), col("quantity"))))

    periods = [
        struct(
            lit(horizon).alias("horizon_days"),
            sum_demand_between(1, horizon).alias("actual_units"),
            sum_demand_between(1 - horizon, 0).alias("naive_units"),
        )
        for horizon in HORIZONS
    ]
    max_horizon = max(HORIZONS)
    in_range = col("demand_date").between(
        date_sub(origin, max_horizon), date_add(origin, max_horizon)
    )
    totals_df = (
        postings.filter(in_range)
        .groupBy(*SERIES_KEYS)
        .agg(array(*periods).alias("periods"))
    )
    return totals_df.select(*SERIES_KEYS, inline("periods"))


def _inputs() -> dict[str, Column]:
    """Build the feature expressions from the trailing sums and the series' ``age`` in days."""

    def daily_rate(sum_col: str, days: int) -> Column:
        # A new series starts on a day with demand, so divide by at least 7 days to limit the bias.
        return col(sum_col) / least(greatest("age", lit(7)), lit(days))

    features = {f"rate_{days}": daily_rate(f"past_{days}", days) for days in RATE_DAYS}
    for days in PROMOTION_DAYS:
        features[f"promoted_rate_{days}"] = daily_rate(f"promoted_past_{days}", days)
    for rate in ("rate_90", "rate_365"):
        features[f"silent_{rate}"] = when(
            col("past_30") == 0, features[rate]
        ).otherwise(0.0)
    seasonal_effect = (col("past_365") - col("past_335")) / 30 - features["rate_365"]
    features["season_a_year_ago"] = when(col("age") >= 365, seasonal_effect).otherwise(
        0.0
    )
    return features


def _examples(daily_df: DataFrame, origin: Column) -> DataFrame:
    """Build features, targets and sample weights for days with a complete 30-day target window."""
    windowed_df = series.fill_date_gaps(daily_df, origin).select(
        "age",
        *[trailing_sum(n).alias(f"past_{n}") for n in _TRAILING_SUM_DAYS],
        *[
            trailing_sum(n, "promoted_so_far").alias(f"promoted_past_{n}")
            for n in PROMOTION_DAYS
        ],
        *[forward_sum(n).alias(f"next_{n}") for n in HORIZONS],
    )
    labelled_df = windowed_df.filter(isnotnull(f"next_{HORIZONS[-1]}")).withColumn(
        "next_0", lit(0)
    )
    targets = {
        interval: (col(f"next_{end}") - col(f"next_{start}")) / (end - start)
        - col("rate_90")
        for interval, (start, end) in _HORIZON_INTERVALS.items()
    }
    # Demand variance grows with its level, so down-weight high-volume series.
    weight = 1 / (1 + F.abs("rate_90"))
    return labelled_df.withColumns(_inputs()).withColumns({**targets, "weight": weight})


def _trailing_sums_at_origin(daily_df: DataFrame, origin: Column) -> DataFrame:
    """Compute the trailing sums of :func:`_examples` at the origin only, without a window."""
    days_ago = datediff(origin, "demand_date")

    def sum_last_n_days(amount: Column, days: int) -> Column:
        return F.sum(when(days_ago < days, amount).otherwise(0))

    return daily_df.groupBy(*SERIES_KEYS).agg(
        (F.max(days_ago) + 1).alias("age"),
        *[
            sum_last_n_days(col("demand"), days).alias(f"past_{days}")
            for days in _TRAILING_SUM_DAYS
        ],
        *[
            sum_last_n_days(promoted_demand(), n).alias(f"promoted_past_{n}")
            for n in PROMOTION_DAYS
        ],
    )
