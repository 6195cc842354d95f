"""Detect feature drift by comparing feature means with a baseline."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, first, isnotnull, lit, when
from pyspark.sql.types import NumericType

from haulcast.functions.arithmetic import percent_change, stored_mean
from haulcast.functions.dates import timestamp_literal
from haulcast.operators.means import compute_feature_means
from haulcast.operators.merge import get_latest_per_key, one_per_key, upsert
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.sources.inputs import read_current_assets, read_table, bootstrap_table
from haulcast.sources.tables import BASELINE, DRIFT_LOG
from haulcast.sources.warehouse import Table, Warehouse

MONITORED_FEATURES = ("active_fault_code_count", "days_since_last_maintenance")
THRESHOLD_PCT = 15.0


def get_monitored_features(baseline: DataFrame, df: DataFrame) -> list[str]:
    """Return the numeric columns of ``df`` that are listed in the baseline."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    monitored = baseline.filter(col("feature_name").isin(numeric_cols)).select(
        "feature_name"
    )
    return sorted(row.feature_name for row in monitored.collect())


def upsert_baseline(
    baseline: DataFrame, df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Upsert feature means into the baseline. A feature with no values gets a null mean."""
    feature_names = df.sparkSession.tvf.explode(lit(list(features))).toDF(
        "feature_name"
    )
    means = feature_names.join(
        compute_feature_means(df, features), "feature_name", "left"
    )
    updates = means.selectExpr("feature_name", "mean.value AS baseline_mean")
    return upsert(baseline, updates, ["feature_name"])


def compute_drift(
    baseline: DataFrame, df: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Compute drift per baseline row. Missing or non-numeric features get a null current mean."""
    means = compute_feature_means(df, get_monitored_features(baseline, df))
    return _flag_drift(
        _select_baseline_means(baseline).join(means, "feature_name", "left"),
        [],
        threshold_pct,
    )


def compute_drift_per_snapshot(
    baseline: DataFrame,
    means: DataFrame,
    dates: list[date],
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Compute drift per baseline row and snapshot date from precomputed feature ``means``."""
    snapshot_date = explode(lit(dates).cast("array<date>"))
    expected = _select_baseline_means(baseline).withColumn(
        "snapshot_date", snapshot_date
    )
    joined = expected.join(means, ["snapshot_date", "feature_name"], "left")
    return _flag_drift(joined, ["snapshot_date"], threshold_pct)


def compute_drift_since_first_snapshot(
    history: DataFrame, features: Sequence[str], threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Compare each snapshot's feature means with those of the earliest snapshot."""
    feature_window = Window.partitionBy("feature_name").orderBy("snapshot_date")
    means = compute_feature_means(history, features, ["snapshot_date"])
    with_baseline = means.withColumn("baseline", first("mean").over(feature_window))
    return _flag_drift(with_baseline, ["snapshot_date"], threshold_pct)


def compute_cohort_drift(
    history: DataFrame,
    cohort_cols: Sequence[str],
    features: Sequence[str] = MONITORED_FEATURES,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Compute each cohort's drift between the earliest and latest snapshots.

    ``history`` may contain duplicates; only these two snapshots are deduplicated.
    """
    min_date, max_date = history.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    is_first, is_last = (
        col("snapshot_date") == lit(day) for day in (min_date, max_date)
    )
    deduplicated = one_per_key(history.filter(is_first | is_last), SNAPSHOT_KEY)
    cohort_means = (
        compute_feature_means(deduplicated, features, [*cohort_cols, "snapshot_date"])
        .groupBy(*cohort_cols, "feature_name")
        .agg(
            F.max(when(is_first, col("mean"))).alias("baseline"),
            F.max(when(is_last, col("mean"))).alias("mean"),
        )
    )
    return _flag_drift(
        cohort_means.filter(isnotnull("mean")), cohort_cols, threshold_pct
    )


def log_checks(
    drift_log: Table, checks: DataFrame, now: datetime, run_id: str
) -> DataFrame:
    """Append a run's checks to the drift log and return the stored rows without ``check_id``."""
    drift_log.append(checks.withColumn("checked_at", timestamp_literal(now)), run_id)
    return drift_log.read_run(run_id).drop("check_id")


def check_latest_snapshot(
    warehouse: Warehouse,
    data_dir: str,
    threshold_pct: float,
    now: datetime,
    run_id: str,
) -> DataFrame:
    """Compare the latest snapshot in ``data_dir`` with its baseline and log the checks."""
    baseline = read_table(warehouse.spark, data_dir, BASELINE)
    checks = compute_drift(
        baseline, read_current_assets(warehouse.spark, data_dir), threshold_pct
    )
    return log_checks(
        bootstrap_table(warehouse, data_dir, DRIFT_LOG), checks, now, run_id
    )


def get_latest_checks(drift_log: DataFrame) -> DataFrame:
    """Return each feature's latest check, with ``retrain`` true on all rows if any is flagged."""
    checks = drift_log.select(
        "feature_name", "check_id", "checked_at", "pct_change", "drift_flag"
    )
    latest = get_latest_per_key(checks, ["feature_name"], ["checked_at", "check_id"])
    return latest.withColumn("retrain", latest.agg(count_if("drift_flag") > 0).scalar())


def _select_baseline_means(baseline: DataFrame) -> DataFrame:
    return baseline.select(
        "feature_name", stored_mean(col("baseline_mean")).alias("baseline")
    )


def _flag_drift(
    means: DataFrame, group_cols: Sequence[str], threshold_pct: float
) -> DataFrame:
    """Flag absolute percent changes from ``baseline`` to ``mean`` strictly above the threshold."""
    changes = means.select(
        *group_cols,
        "feature_name",
        col("baseline.value").alias("baseline_mean"),
        col("mean.value").alias("current_mean"),
        percent_change(col("mean"), col("baseline")).alias("pct_change"),
    )
    return changes.withColumn("drift_flag", F.abs("pct_change") > threshold_pct)
