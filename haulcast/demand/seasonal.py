"""Multiplicative daily demand model: level * weekday * seasonality * promotion uplift.

Weekday and promotion effects are estimated network-wide, yearly seasonality per SKU and the level
per series. Promotions are only recorded on postings, so each is assumed to cover its SKU's whole
calendar week; counting only days with postings would overstate the uplift. All estimates are
aggregations over series and weeks, and only the eight network-wide factors reach the driver.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sin,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from haulcast.demand.series import (
    SERIES_KEYS,
    aggregate_daily_demand,
    clip_to_history_window,
)
from haulcast.functions.arithmetic import safe_divide
from haulcast.operators.joins import Lookup
from haulcast.session import checkpoint

PLAN_DAYS = 30
# Half-life, in days, of the exponential decay applied to weeks when estimating a series' level.
LEVEL_HALF_LIFE = 90
# Prior amplitudes of the annual and semiannual harmonics, which control per-SKU shrinkage.
HARMONIC_AMPLITUDES = (0.25, 0.06)

_DAYS_PER_YEAR = 365.25
_MIN_SEASONAL_FACTOR = 0.05
# Expected series lifetime in days. Controls how soon an inactive series counts as discontinued.
_SERIES_LIFETIME = 1_500
# Pseudo-count, in units of demand, that shrinks network-wide factors toward 1 on sparse data.
_PRIOR_UNITS = 50


def build_daily_plan(postings: DataFrame, origin: date) -> DataFrame:
    """Forecast daily regular and promoted demand per series for the 30 days after ``origin``."""
    daily_df = checkpoint(
        aggregate_daily_demand(clip_to_history_window(postings, lit(origin)))
    )
    weekday_factors = _estimate_weekday_factors(daily_df, origin)
    weekly_df = checkpoint(_aggregate_weekly_demand(daily_df, origin, weekday_factors))
    uplift = _estimate_promotion_uplift(weekly_df)
    weekly_df = weekly_df.withColumn(
        "days", col("days") * when(col("promoted"), uplift).otherwise(1)
    )

    seasonality = Lookup.of(_fit_seasonality(weekly_df))
    levels_df = _estimate_levels(
        seasonality.join_to(weekly_df, ["sku_id"], spread_by=["center_name"]), origin
    )
    plan_dates = [origin + timedelta(offset) for offset in range(1, PLAN_DAYS + 1)]
    plan_df = seasonality.join_to(
        levels_df, ["sku_id"], spread_by=["center_name"]
    ).withColumn("demand_date", explode(lit(plan_dates)))
    season_factor = _seasonal_factor(col("demand_date"))
    regular_units = (
        col("level") * lit(weekday_factors)[F.weekday("demand_date")] * season_factor
    )
    return plan_df.select(
        *SERIES_KEYS,
        "demand_date",
        regular_units.alias("regular_units"),
        (regular_units * uplift).alias("promoted_units"),
        season_factor.alias("season_factor"),
    )


def _estimate_weekday_factors(daily_df: DataFrame, origin: date) -> list[float]:
    """Estimate network-wide demand per weekday relative to the daily average, Monday first."""
    weekday_df = daily_df.groupBy(F.weekday("demand_date")).agg(
        F.sum("demand"), F.min("demand_date")
    )
    rows = weekday_df.collect()
    units = {weekday: max(total, 0) for weekday, total, _ in rows}
    start_date = min((day for _, _, day in rows), default=origin)
    weekdays = [
        (start_date + timedelta(day)).weekday()
        for day in range((origin - start_date).days + 1)
    ]
    daily_mean = sum(units.values()) / len(weekdays)
    return [
        (units.get(weekday, 0) + _PRIOR_UNITS)
        / (daily_mean * weekdays.count(weekday) + _PRIOR_UNITS)
        for weekday in range(7)
    ]


def _aggregate_weekly_demand(
    daily_df: DataFrame, origin: date, weekday_factors: list[float]
) -> DataFrame:
    """Build gap-filled weekly series with demand, promotion flag and weekday-weighted ``days``."""
    weekly_df = daily_df.groupBy(
        *SERIES_KEYS, trunc("demand_date", "week").alias("week")
    ).agg(F.sum("demand").alias("demand"), count("*").alias("posted_days"))
    promotions_df = daily_df.filter("promoted").select(
        "sku_id", trunc("demand_date", "week").alias("week"), "promoted"
    )
    date_ranges_df = daily_df.groupBy(*SERIES_KEYS).agg(
        F.min("demand_date").alias("first_day"), F.max("demand_date").alias("last_day")
    )
    all_weeks = sequence(
        trunc("first_day", "week"), lit(origin), expr("INTERVAL 7 DAYS")
    )
    day_weights = [
        when(date_add("week", day).between(col("first_day"), origin), factor).otherwise(
            0.0
        )
        for day, factor in enumerate(weekday_factors)
    ]
    return (
        date_ranges_df.withColumn("week", explode(all_weeks))
        .join(weekly_df, [*SERIES_KEYS, "week"], "left")
        .join(promotions_df.distinct(), ["sku_id", "week"], "left")
        .fillna({"demand": 0, "posted_days": 0, "promoted": False})
        .withColumn("days", sum(day_weights))
    )


def _with_expected_demand(weekly_df: DataFrame) -> DataFrame:
    """Keep weeks up to each series' last posting and add ``expected`` demand at its mean rate."""
    window = Window.partitionBy(*SERIES_KEYS)
    rate = greatest(F.sum("demand").over(window) / F.sum("days").over(window), lit(0.0))
    return weekly_df.filter("week <= last_day").withColumn(
        "expected", rate * col("days")
    )


def _estimate_promotion_uplift(weekly_df: DataFrame) -> float:
    units = greatest(F.sum("demand"), lit(0))
    ratio = (units + _PRIOR_UNITS) / (F.sum("expected") + _PRIOR_UNITS)
    ratios = dict(
        _with_expected_demand(weekly_df).groupBy("promoted").agg(ratio).collect()
    )
    return ratios[True] / ratios[False] if len(ratios) == 2 else 1.0


def _fourier_terms(date_col: Column) -> list[tuple[Column, float]]:
    """Return each harmonic's cosine and sine terms for a date, paired with its prior amplitude."""
    angle = unix_date(date_col) * (2 * math.pi / _DAYS_PER_YEAR)
    return [
        (trig_fn(angle * harmonic), amplitude)
        for harmonic, amplitude in enumerate(HARMONIC_AMPLITUDES, start=1)
        for trig_fn in (cos, sin)
    ]


def _fit_seasonality(weekly_df: DataFrame) -> DataFrame:
    """Fit Fourier ``amplitudes`` per SKU, with stronger shrinkage for noisier demand."""
    residual = col("demand") - col("expected")
    expected = col("expected")
    dispersion = greatest(avg(safe_divide(residual * residual, expected)), lit(1.0))
    amplitudes = [
        F.sum(residual * term)
        / (F.sum(expected * term * term) + dispersion / prior_amplitude**2)
        for term, prior_amplitude in _fourier_terms(date_add("week", 3))
    ]
    active_df = _with_expected_demand(weekly_df).filter(expected > 0)
    return active_df.groupBy("sku_id").agg(array(*amplitudes).alias("amplitudes"))


def _seasonal_factor(date_col: Column) -> Column:
    amplitudes = col("amplitudes")
    terms = [
        zeroifnull(amplitudes[i]) * term
        for i, (term, _) in enumerate(_fourier_terms(date_col))
    ]
    return greatest(sum(terms, lit(1.0)), lit(_MIN_SEASONAL_FACTOR))


def _estimate_levels(weekly_df: DataFrame, origin: date) -> DataFrame:
    """Estimate each series' recent deseasonalized daily rate, scaled by P(still active)."""
    weight = F.pow(0.5, datediff(lit(origin), "week") / LEVEL_HALF_LIFE)
    effective_days = col("days") * _seasonal_factor(date_add("week", 3))
    # A new series starts on a day with demand, so divide by at least 7 days to limit the bias.
    rate = F.sum(weight * col("demand")) / greatest(
        F.sum(weight * effective_days), lit(7.0)
    )

    inactive_days = datediff(lit(origin), F.max("last_day"))
    active_days = datediff(F.max("last_day"), F.min("first_day")) + PLAN_DAYS
    postings_per_day = F.sum("posted_days") / active_days
    gap_prob = exp(-postings_per_day * inactive_days)
    active_prob = gap_prob / (
        gap_prob + (1 - gap_prob) / (postings_per_day * _SERIES_LIFETIME)
    )
    return weekly_df.groupBy(*SERIES_KEYS).agg(
        (greatest(rate, lit(0.0)) * active_prob).alias("level")
    )
