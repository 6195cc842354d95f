"""Demand forecasts are coherent, beat a naive baseline, and do not leak future data."""

from datetime import timedelta

import pyarrow.compute as pc
import pytest

from haulcast.demand import jobs
from haulcast.sources.tables import DEMAND
from haulcast.sources.warehouse import Warehouse
from tests.support import (
    AUGUST,
    JUNE,
    assert_same_rows,
    at,
    write_source_file,
    sample,
    collect_sorted_rows,
)

SERIES_KEY = ["sku_id", "center_name"]


def make_postings(*entries: tuple[int, int, int | None]) -> list[tuple]:
    """Build demand postings for one center from ``(sku, days before the last day, quantity)``."""
    return [
        (
            posting_id,
            sku,
            "North",
            AUGUST - timedelta(days_ago),
            quantity,
            None,
            None,
            at("2026-08-01"),
        )
        for posting_id, (sku, days_ago, quantity) in enumerate(entries)
    ]


def test_forecasts_track_recent_demand_and_sum_to_center_totals(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        forecasts_df = jobs.demand_forecast(
            spark, small_dir, warehouse_dir=str(tmp_path)
        ).toPandas()
    assert Warehouse(spark, str(tmp_path)).table(jobs.FORECASTS).read().count() == len(
        forecasts_df
    )

    series_df = forecasts_df.dropna()
    centers_df = forecasts_df[forecasts_df.sku_id.isna()]
    units_df = series_df.pivot(
        index=SERIES_KEY, columns="horizon_days", values="forecast_units"
    )
    assert (
        (0 <= units_df[7])
        & (units_df[7] <= units_df[14])
        & (units_df[14] <= units_df[30])
    ).all()
    center_key = ["center_name", "horizon_days"]
    center_totals = series_df.groupby(center_key).forecast_units.sum().to_dict()
    assert centers_df.set_index(center_key).forecast_units.to_dict() == pytest.approx(
        center_totals
    )

    postings_df = sample(small_dir, DEMAND).to_pandas().drop_duplicates("posting_id")
    is_recent = postings_df.demand_date > postings_df.demand_date.max() - timedelta(90)
    recent_demand = (
        postings_df.assign(units=postings_df.quantity * is_recent)
        .groupby(SERIES_KEY)
        .units.sum()
    )
    assert len(units_df) == len(recent_demand)
    assert units_df[30].corr(recent_demand) > 0.9
    assert units_df[30].sum() == pytest.approx(recent_demand.sum() / 3, rel=0.15)


def test_forecast_beats_naive_baseline(spark, small_dir):
    backtest_df = jobs.demand_forecast_backtest(spark, small_dir).toPandas()
    forecast_error = (backtest_df.forecast_units - backtest_df.actual_units).abs().sum()
    assert (
        forecast_error
        < 0.9 * (backtest_df.naive_units - backtest_df.actual_units).abs().sum()
    )


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    def run_backtest(name: str, future_quantity: int):
        past = [(1, days_ago, 2 + days_ago % 3) for days_ago in range(30, 120)] + [
            (3, 100, 4)
        ]
        future = [(1, 0, future_quantity), (1, 29, future_quantity), (2, 5, 1)]
        return jobs.demand_forecast_backtest(
            spark,
            write_source_file(tmp_path / name, DEMAND, make_postings(*past, *future)),
        )

    baseline_df = run_backtest("calm", 1)
    spike_df = run_backtest("spiking", 500)
    assert_same_rows(baseline_df.drop("actual_units"), spike_df.drop("actual_units"))
    assert collect_sorted_rows(
        spike_df, "sku_id", "horizon_days", "actual_units", "naive_units"
    ) == [
        (1, 7, 500, 20),
        (1, 14, 500, 41),
        (1, 30, 1000, 90),
        *[(3, horizon, 0, 0) for horizon in (7, 14, 30)],
    ]


def test_forecast_handles_new_discontinued_and_returns_only_series(spark, tmp_path):
    new = (1, 0, 14)
    discontinued = (2, 900, 50)
    returns_only = (3, 3, -9)
    null_quantity = (4, 1, None)
    data_dir = write_source_file(
        tmp_path, DEMAND, make_postings(new, discontinued, returns_only, null_quantity)
    )
    weekly_df = jobs.demand_forecast(spark, data_dir).where("horizon_days = 7")
    assert_same_rows(
        weekly_df.select("sku_id", "forecast_units"),
        [(1, 14.0), (2, 0.0), (3, 0.0), (4, 0.0), (None, 14.0)],
    )


def test_orders_replenish_stock_to_forecast_demand(spark, tmp_path):
    stock_by_sku = {1: 12, 2: 500, 3: None}
    postings = make_postings(
        *[(sku, days_ago, 3) for sku in stock_by_sku for days_ago in range(20)]
    )
    postings_with_stock = [(*row[:6], stock_by_sku[row[1]], row[7]) for row in postings]
    orders_df = jobs.replenishment_orders(
        spark, write_source_file(tmp_path, DEMAND, postings_with_stock)
    )
    assert collect_sorted_rows(orders_df, "sku_id", "order_units") == [
        (1, 14 * 3 - 12),
        (2, 0),
        (3, None),
    ]


def test_daily_plan_captures_weekday_seasonal_and_promotion_effects(spark, large_dir):
    plan_df = jobs.seasonal_demand_plan(spark, large_dir).toPandas()
    postings_df = sample(large_dir, DEMAND).to_pandas().drop_duplicates("posting_id")
    origin = postings_df.demand_date.max() - timedelta(30)
    history_df = postings_df[postings_df.demand_date <= origin]

    def sum_demand(key: list[str] | str, start_offset: int, end_offset: int):
        in_window = history_df.demand_date.between(
            origin + timedelta(start_offset), origin + timedelta(end_offset)
        )
        return (
            history_df.assign(quantity=history_df.quantity * in_window)
            .groupby(key)
            .quantity.sum()
        )

    assert len(plan_df) == 30 * history_df.groupby(SERIES_KEY).ngroups
    assert (plan_df[["regular_units", "promoted_units", "season_factor"]] >= 0).all(
        axis=None
    )
    daily_df = plan_df.groupby("demand_date").sum(numeric_only=True)
    assert daily_df.regular_units.corr(daily_df.actual_units) > 0.8
    assert 1.4 < plan_df.promoted_units.sum() / plan_df.regular_units.sum() < 3

    totals_df = plan_df.groupby(SERIES_KEY).sum(numeric_only=True)
    naive_error = (sum_demand(SERIES_KEY, -29, 0) - totals_df.actual_units).abs().sum()
    assert (
        totals_df.regular_units - totals_df.actual_units
    ).abs().sum() < 0.8 * naive_error
    prior_year_share = sum_demand("sku_id", -364, -335) / sum_demand("sku_id", -729, 0)
    assert plan_df.groupby("sku_id").season_factor.mean().corr(prior_year_share) > 0.3


def test_daily_plan_ignores_data_after_forecast_origin(
    spark, tiny_dir, tmp_path, warehouse
):
    postings = sample(tiny_dir, DEMAND)
    truncated_postings = postings.filter(pc.field("demand_date") <= JUNE)
    plans = [
        jobs.seasonal_demand_plan(
            spark, data_dir, origin=JUNE, warehouse_dir=warehouse.root
        )
        for data_dir in (
            tiny_dir,
            write_source_file(tmp_path, DEMAND, truncated_postings),
        )
    ]
    assert_same_rows(*(plan_df.drop("actual_units") for plan_df in plans))
    assert warehouse.table(jobs.DAILY_PLANS).periods() == [JUNE]
    assert (
        jobs.seasonal_demand_plan(
            spark, write_source_file(tmp_path / "none", DEMAND, [])
        ).count()
        == 0
    )
