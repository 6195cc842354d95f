"""Jobs that monitor feature drift and prediction distributions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from haulcast.clock import DEFAULT_NOW
from haulcast.monitoring import distribution, drift, profiles
from haulcast.monitoring.drift import MONITORED_FEATURES, THRESHOLD_PCT
from haulcast.operators.ordering import get_top_n
from haulcast.schemas import MEASURES
from haulcast.sources.inputs import (
    read_current_assets,
    read_history,
    read_model_outputs,
    read_table,
    read_merge_target,
    build_run_id,
)
from haulcast.sources.tables import (
    BASELINE,
    DISTRIBUTION_LOG,
    DRIFT_LOG,
    HISTORY,
    SCORES,
)
from haulcast.sources.warehouse import Warehouse


def refresh_feature_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MONITORED_FEATURES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest snapshot's means into the drift baseline. Run this at training time."""
    warehouse = Warehouse(spark, warehouse_dir)
    baseline = read_merge_target(warehouse, data_dir, BASELINE)
    current_assets = read_current_assets(spark, data_dir)
    table = warehouse.table(BASELINE)
    table.replace(drift.upsert_baseline(baseline, current_assets, features))
    return table.read()


def check_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_pct: float = THRESHOLD_PCT,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Compare the latest snapshot with every baseline mean, then log and return the checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = build_run_id(
        warehouse, data_dir, [HISTORY, BASELINE], "drift", now, float(threshold_pct)
    )
    return drift.check_latest_snapshot(warehouse, data_dir, threshold_pct, now, run_id)


def latest_drift_checks(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List the latest drift log entries."""
    order = [
        desc_nulls_last("checked_at"),
        asc_nulls_last("feature_name"),
        desc("check_id"),
    ]
    return get_top_n(read_table(spark, data_dir, DRIFT_LOG), order, count).drop(
        "check_id"
    )


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether the model needs retraining based on each feature's latest drift check."""
    return drift.get_latest_checks(read_table(spark, data_dir, DRIFT_LOG))


def drift_trend(
    spark: SparkSession, data_dir: str, *, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Compare each measure's mean in every snapshot with its mean in the first snapshot."""
    return drift.compute_drift_since_first_snapshot(
        read_history(spark, data_dir), MEASURES, threshold_pct
    )


def drift_by_cohort(
    spark: SparkSession, data_dir: str, *, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Break down drift in the monitored features by region and asset type."""
    history = read_table(spark, data_dir, HISTORY)
    cohort_cols = ["region", "asset_type"]
    return drift.compute_cohort_drift(history, cohort_cols, threshold_pct=threshold_pct)


def log_prediction_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Log the asset count and mean failure probability for each risk tier."""
    warehouse = Warehouse(spark, warehouse_dir)
    scores = read_table(spark, data_dir, SCORES)
    run_id = build_run_id(warehouse, data_dir, [SCORES], "distribution", now)
    return distribution.log_distribution(
        warehouse.table(DISTRIBUTION_LOG), scores, now, run_id
    )


def latest_prediction_distribution(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List the latest risk tier sizes and mean scores across scoring runs."""
    entries = distribution.summarize_distribution_per_run(
        read_model_outputs(spark, data_dir)
    )
    order = [desc("logged_at"), desc("snapshot_date"), "model_version", "risk_tier"]
    return get_top_n(entries, order, count)


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count asset transitions between risk tiers across consecutive scoring runs."""
    return distribution.count_tier_transitions(read_model_outputs(spark, data_dir))


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate measure percentiles per snapshot and asset type to detect shifts that means miss."""
    history = read_history(spark, data_dir)
    return profiles.profile_percentiles(
        history, ["snapshot_date", "asset_type"], MEASURES
    )


def approx_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of assets and failed assets per depot across all snapshots."""
    return profiles.estimate_depot_sizes(read_table(spark, data_dir, HISTORY))
