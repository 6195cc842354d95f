"""Tests for threshold boundary conditions and caller-supplied threshold overrides."""

from datetime import timedelta

import pytest

from haulcast.demand.jobs import safety_stock_triggers
from haulcast.features.jobs import temporal_split
from haulcast.models.evaluation_jobs import model_recall_gate, recall_cutoffs
from haulcast.monitoring.jobs import check_feature_drift
from haulcast.scoring.jobs import retier_scores
from haulcast.shipping.carriers import RiskWeights
from haulcast.shipping.jobs import carrier_risk_score, handler_coaching
from haulcast.sources import tables
from tests.support import (
    AUGUST,
    JULY,
    JUNE,
    make_asset_snapshot,
    at,
    write_source_file,
    collect_sorted_rows,
)

NOON = at("2026-06-01 12:00")


def make_shipments(*groups: tuple[int, dict]) -> list[dict]:
    """Build shipment rows with sequential IDs from ``(row count, column values)`` pairs."""
    rows = [values for count, values in groups for _ in range(count)]
    return [
        {"shipment_id": n, "shipped_at": NOON, **values}
        for n, values in enumerate(rows)
    ]


def test_drift_is_flagged_only_above_threshold(spark, tmp_path):
    write_source_file(tmp_path, tables.DRIFT_LOG, [])
    write_source_file(tmp_path, tables.BASELINE, [("total_trips_last_90d", 100.0)])
    data_dir = write_source_file(
        tmp_path, tables.HISTORY, [make_asset_snapshot("a", total_trips_last_90d=115)]
    )
    assert collect_sorted_rows(check_feature_drift(spark, data_dir), "drift_flag") == [
        (False,)
    ]
    lower_threshold_df = check_feature_drift(spark, data_dir, threshold_pct=14.99)
    assert collect_sorted_rows(lower_threshold_df, "drift_flag") == [(True,)]


def test_score_at_threshold_gets_higher_tier(spark, tmp_path):
    data_dir = write_source_file(
        tmp_path, tables.SCORES, [("a", "v1", "0.70000"), ("b", "v1", "0.69999")]
    )
    retiered_df = retier_scores(spark, data_dir, critical=0.9, high=0.7, medium=0.1)
    assert collect_sorted_rows(retiered_df, "asset_id", "new_tier") == [
        ("a", "High"),
        ("b", "Medium"),
    ]


def test_label_window_may_end_on_first_day_of_next_split(spark, tmp_path):
    days = [JUNE, JUNE + timedelta(1), JULY + timedelta(1), JULY + timedelta(2), AUGUST]
    data_dir = write_source_file(
        tmp_path, tables.HISTORY, [make_asset_snapshot("a", day) for day in days]
    )
    split_df = temporal_split(spark, data_dir, validation_start=JULY, test_start=AUGUST)
    expected_splits = ["train", "gap", "validation", "gap", "test"]
    assert collect_sorted_rows(split_df, "snapshot_date", "data_split") == list(
        zip(days, expected_splits)
    )


def test_recall_exactly_at_minimum_passes_gate(spark, tmp_path):
    # The first id hashes into the validation split and the second into the test split.
    snapshot_keys = [
        (asset_id, JUNE + timedelta(n))
        for asset_id in ("A000000009", "A000000021")
        for n in range(20)
    ]
    write_source_file(
        tmp_path,
        tables.HISTORY,
        [make_asset_snapshot(*key, failure_within_30d=1) for key in snapshot_keys],
    )
    model_outputs = [
        (*key, version, 0.9 if index % 20 < true_positives else 0.1, NOON)
        for version, true_positives in {"enough": 17, "equal": 17, "short": 16}.items()
        for index, key in enumerate(snapshot_keys)
    ]
    data_dir = write_source_file(tmp_path, tables.MODEL_OUTPUTS, model_outputs)
    gate_results = collect_sorted_rows(
        model_recall_gate(spark, data_dir), "model_version", "chosen", "meets_floor"
    )
    assert gate_results == [
        ("enough", True, True),
        ("equal", False, True),
        ("short", False, False),
    ]
    cutoffs = collect_sorted_rows(
        recall_cutoffs(spark, data_dir), "model_version", "cutoff"
    )
    assert cutoffs == [("enough", 0.9), ("equal", 0.9), ("short", 0.1)]


def test_stock_at_reorder_point_does_not_trigger_reorder(spark, tmp_path):
    demand_rows = [
        (1, 1, "North", JUNE, 20, None, None, NOON),
        (2, 1, "North", JUNE + timedelta(6), 0, None, 53, NOON),
    ]
    data_dir = write_source_file(tmp_path, tables.DEMAND, demand_rows)

    def get_reorder_decisions(**options):
        triggers_df = safety_stock_triggers(spark, data_dir, **options)
        return collect_sorted_rows(triggers_df, "reorder_point", "reorder")

    assert get_reorder_decisions() == [(pytest.approx(53), False)]
    assert get_reorder_decisions(lead_time_days=28, safety_factor=1) == [
        (pytest.approx(120), True)
    ]


def test_damage_at_two_standard_deviations_does_not_trigger_coaching(spark, tmp_path):
    # Ten paths, each with a 10% damage rate: handler 1 has three damaged parcels vs. one expected.
    groups = []
    for path in map(str, range(10)):
        handler_damage, other_damage = (
            ("torn", "none") if path < "3" else ("none", "torn")
        )
        groups.append(
            (1, {"handling_path": path, "damage_type": handler_damage, "handler_id": 1})
        )
        groups.append((1, {"handling_path": path, "damage_type": other_damage}))
        groups.append((8, {"handling_path": path, "damage_type": "none"}))
    data_dir = write_source_file(tmp_path, tables.SHIPMENTS, make_shipments(*groups))
    assert collect_sorted_rows(handler_coaching(spark, data_dir)) == [
        (1, 10, 3, pytest.approx(1), False)
    ]
    assert collect_sorted_rows(
        handler_coaching(spark, data_dir, deviations=1.9), "needs_coaching"
    ) == [(True,)]


def test_equal_cost_variances_add_no_carrier_risk(spark, tmp_path):
    damaged = {"carrier_name": "rough", "quoted_cost_usd": 3.3, "billed_cost_usd": 4.4}
    undamaged = {
        "carrier_name": "careful",
        "quoted_cost_usd": 0.03,
        "billed_cost_usd": 0.04,
    }
    damaged["damage_type"], undamaged["damage_type"] = "wet", "none"
    data_dir = write_source_file(
        tmp_path, tables.SHIPMENTS, make_shipments((20, damaged), (21, undamaged))
    )

    def get_risk_scores(**options):
        return collect_sorted_rows(
            carrier_risk_score(spark, data_dir, **options), "risk_score", "escalate"
        )

    assert get_risk_scores() == [(0.0, False), (0.3, False)]
    assert get_risk_scores(escalate_from=0.3) == [(0.0, False), (0.3, True)]
    assert get_risk_scores(weights=RiskWeights(0.2, 0.6, 0.2)) == [
        (0.0, False),
        (0.6, True),
    ]
