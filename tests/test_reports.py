"""Tests for the planning and model-quality reports against hand-calculated results."""

from itertools import count

from haulcast.models.evaluation_jobs import cohort_performance
from haulcast.reports.jobs import depot_exposure
from haulcast.sources import tables
from tests.support import (
    JUNE,
    assert_same_rows,
    make_asset_snapshot,
    at,
    write_source_file,
    is_held_out,
)


def test_depot_exposure_uses_per_asset_cost_and_downtime(spark, tmp_path):
    def make_snapshot_with_costs(asset_id, depot, cost=None, hours=None, events=None):
        last_12m_metrics = {
            "avg_repair_cost_last_12m_usd": cost,
            "downtime_hours_last_12m": hours,
            "downtime_events_last_12m": events,
        }
        return make_asset_snapshot(asset_id, depot_location=depot, **last_12m_metrics)

    snapshots = [
        make_snapshot_with_costs("dear", "North", 9_000, 60, 2),
        make_snapshot_with_costs("cheap", "North", 1_000, 12, 6),
        make_snapshot_with_costs("unknown", "North", None, 5, 0),
        make_snapshot_with_costs("unscored", "North", 2_000),
        make_snapshot_with_costs("alone", "South"),
    ]
    write_source_file(tmp_path, tables.HISTORY, snapshots)
    scores = {"dear": 0.8, "cheap": 0.1, "unknown": 0.5, "alone": 0.3}
    data_dir = write_source_file(
        tmp_path,
        tables.SCORES,
        [(asset_id, "v1", scores[asset_id]) for asset_id in scores],
    )
    expected_hours = 0.8 * 30 + 0.1 * 2 + 0.5 * 9
    expected_cost = 0.8 * 9_000 + 0.1 * 1_000 + 0.5 * 4_000
    assert_same_rows(
        depot_exposure(spark, data_dir),
        [
            ("North", 4, 3, 1.4, expected_hours, expected_cost),
            ("South", 1, 1, 0.3, None, None),
        ],
    )


def test_cohort_performance_evaluates_holdout_set_by_asset_type(spark, tmp_path):
    holdout_ids = filter(is_held_out, map(str, count()))
    train_id = next(
        asset_id for asset_id in map(str, count()) if not is_held_out(asset_id)
    )
    cases = [
        (next(holdout_ids), "Tractor", 1, 0.9),
        (next(holdout_ids), "Tractor", 1, 0.2),
        (next(holdout_ids), "Tractor", 0, 0.6),
        (next(holdout_ids), "Tractor", 0, 0.7),
        (next(holdout_ids), "Trailer", 0, 0.1),
        (train_id, "Trailer", 1, 0.9),
    ]
    snapshots = [
        make_asset_snapshot(asset_id, asset_type=asset_type, failure_within_30d=label)
        for asset_id, asset_type, label, _ in cases
    ]
    write_source_file(tmp_path, tables.HISTORY, snapshots)
    outputs = [
        (asset_id, JUNE, "v1", score, at("2026-06-02"))
        for asset_id, _, _, score in cases
    ]
    actual_df = cohort_performance(
        spark, write_source_file(tmp_path, tables.MODEL_OUTPUTS, outputs)
    )
    assert_same_rows(
        actual_df.select("asset_type", "row_count", "accuracy", "precision", "recall"),
        [("Tractor", 4, 0.25, 1 / 3, 0.5), ("Trailer", 1, 1.0, None, None)],
    )
