"""Curation is idempotent and applies caller-supplied quality rules."""

from datetime import timedelta

import pytest

from haulcast.clock import DEFAULT_NOW
from haulcast.ingest import gate
from haulcast.ingest.jobs import backfill_snapshots, curate_shipments, curate_snapshots
from haulcast.quality.jobs import run_quality_checks
from haulcast.quality.rules import INVALID_BRAKE_WEAR, ROW_RULES, Rule
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.sources import tables
from haulcast.streaming.jobs import stream_ingest_snapshots
from tests.support import (
    AUGUST,
    JULY,
    JUNE,
    make_asset_snapshot,
    at,
    write_source_file,
    collect_sorted_rows,
)

UNSCORED_ASSET_RULE = Rule(
    "unscored", "NOT asset_id_is_listed", "NULL", "fleet_failure_scores.asset_id"
)


@pytest.fixture
def data_dir(tmp_path):
    write_source_file(tmp_path, tables.ASSET_TYPES, [("Tractor", "Road")])
    write_source_file(tmp_path, tables.SCORES, [("a", "v1"), ("b", "v1")])
    landing_rows = [
        make_asset_snapshot("a"),
        make_asset_snapshot("a", JULY, brake_wear_pct=120),
        make_asset_snapshot("b", JULY),
        make_asset_snapshot("c", JULY),
    ]
    return write_source_file(tmp_path, tables.LANDING, landing_rows)


def test_rerun_and_backfill_preserve_data(spark, small_dir, warehouse):
    def curate_and_collect(offset_minutes: int) -> list:
        now = DEFAULT_NOW + timedelta(minutes=offset_minutes)
        curate_snapshots(spark, small_dir, warehouse_dir=warehouse.root, now=now)
        output_tables = map(warehouse.table, [tables.HISTORY, tables.QUARANTINE])
        return [collect_sorted_rows(table.read()) for table in output_tables]

    assert curate_and_collect(0) == curate_and_collect(5)
    totals_df = backfill_snapshots(spark, small_dir, warehouse_dir=warehouse.root)
    assert len(set(collect_sorted_rows(totals_df, "snapshot_date"))) == 11


@pytest.mark.parametrize(
    "job", [curate_snapshots, backfill_snapshots, stream_ingest_snapshots]
)
def test_custom_rules_exclude_invalid_snapshots(spark, data_dir, warehouse, job):
    rules = [*ROW_RULES, INVALID_BRAKE_WEAR, UNSCORED_ASSET_RULE]
    job(spark, data_dir, warehouse_dir=warehouse.root, rules=rules)
    curated_df = warehouse.table(tables.HISTORY).read()
    assert curated_df.columns == list(tables.HISTORY.columns)
    assert collect_sorted_rows(curated_df, *SNAPSHOT_KEY) == [("a", JUNE), ("b", JULY)]


def test_logged_violation_excludes_asset_from_violation_date_onward(
    spark, tmp_path, data_dir, warehouse
):
    run_quality_checks(
        spark, data_dir, warehouse_dir=warehouse.root, rules=[INVALID_BRAKE_WEAR]
    )
    write_source_file(tmp_path, tables.LANDING, [make_asset_snapshot("a", AUGUST)])
    curated_df = curate_snapshots(spark, data_dir, warehouse_dir=warehouse.root)
    assert collect_sorted_rows(curated_df, *SNAPSHOT_KEY) == [
        ("a", JUNE),
        ("b", JULY),
        ("c", JULY),
    ]


def test_shipments_are_deduplicated_and_quarantined_by_stricter_rule(
    spark, tmp_path, warehouse
):
    def make_shipment(shipment_id: int, quote: int) -> dict:
        return {
            "shipment_id": shipment_id,
            "shipped_at": at("2026-07-01"),
            "quoted_cost_usd": quote,
        }

    def curate_and_collect(min_quote: int) -> list:
        rules = [Rule("cheap", f"quoted_cost_usd < {min_quote}", "quoted_cost_usd")]
        curate_shipments(
            spark, str(tmp_path), warehouse_dir=warehouse.root, rules=rules
        )
        return collect_sorted_rows(
            warehouse.table(gate.curated_table_spec(tables.SHIPMENTS)).read(),
            "shipment_id",
        )

    write_source_file(
        tmp_path,
        tables.SHIPMENTS,
        [make_shipment(1, 0), make_shipment(2, 5), make_shipment(2, 5)],
    )
    assert curate_and_collect(1) == [(2,)]
    write_source_file(tmp_path, tables.SHIPMENTS, [make_shipment(3, 50)])
    assert curate_and_collect(10) == [(3,)]
    assert collect_sorted_rows(
        warehouse.table(gate.quarantine_table_spec(tables.SHIPMENTS)).read()
    ) == [
        (1, "cheap", "0.00", DEFAULT_NOW),
        (2, "cheap", "5.00", DEFAULT_NOW),
    ]
