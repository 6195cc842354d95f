"""Data quality check and audit jobs for fleet data."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulcast.clock import DEFAULT_NOW
from haulcast.functions.hashing import fingerprint
from haulcast.operators.constraints import find_orphan_keys
from haulcast.quality import audits
from haulcast.quality.rules import (
    ROW_RULES,
    Rule,
    log_violations,
    count_recent_violations,
    find_violations,
    with_lookup_flags,
)
from haulcast.schemas import SNAPSHOT_KEY, SOURCE_COLUMNS
from haulcast.session import checkpoint, side_by_side
from haulcast.sources.inputs import read_table, bootstrap_table
from haulcast.sources.tables import (
    ASSET_TYPES,
    HISTORY,
    LANDING,
    QUARANTINE,
    REVIEWS,
    SCORES,
    TableSpec,
)
from haulcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_quality_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    rules: Sequence[Rule] = ROW_RULES,
) -> DataFrame:
    """Quarantine landing table violations and return the last hour's counts per rule."""
    quarantine = bootstrap_table(Warehouse(spark, warehouse_dir), data_dir, QUARANTINE)
    violations = quality_violations(spark, data_dir, rules=rules)
    log_violations(quarantine, violations, now, again=True)
    return count_recent_violations(quarantine.read(), now)


def quality_violations(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """List every violation in the landing table with its detail, without logging it."""
    landing = with_lookup_flags(read_table(spark, data_dir, LANDING), rules, data_dir)
    return find_violations(landing, read_table(spark, data_dir, ASSET_TYPES), rules)


def percentage_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values outside 0 to 100 in the landing table's five percentage columns."""
    return audits.find_out_of_range_percentages(read_table(spark, data_dir, LANDING))


def key_violations(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List unique key and non-null asset type violations in the landing and curated tables.

    Each table is written to the warehouse only if it has no violations. A ``version_count`` of 1
    means the key's rows are exact duplicates; a higher count means they conflict.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def validate_and_write(spec: TableSpec) -> DataFrame:
        df = read_table(spark, data_dir, spec)
        violations = checkpoint(audits.find_key_violations(df))
        if violations.isEmpty():
            warehouse.table(spec).replace_periods(df)
        else:
            log.warning("%s breaks its constraints and is not stored.", spec.name)
        return violations.select(lit(spec.name).alias("table_name"), "*")

    landing_result, curated_result = side_by_side(
        spark, validate_and_write, [LANDING, HISTORY]
    )
    return landing_result.unionByName(curated_result)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the asset ids in scores and reviews that are missing from the curated history."""
    history = read_table(spark, data_dir, HISTORY)
    score_orphans, review_orphans = (
        find_orphan_keys(read_table(spark, data_dir, spec), history, "asset_id").select(
            lit(spec.name).alias("child_table"), "*"
        )
        for spec in (SCORES, REVIEWS)
    )
    return score_orphans.unionByName(review_orphans)


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 fingerprint of the source columns for each landing row."""
    landing = read_table(spark, data_dir, LANDING)
    digest = fingerprint(SOURCE_COLUMNS).alias("fingerprint")
    return landing.select(*SNAPSHOT_KEY, "loaded_at", digest)


def asset_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List asset additions, removals and master data changes between curated snapshots."""
    return audits.detect_master_data_changes(read_table(spark, data_dir, HISTORY))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed rows, violations of each rule and the pass rate per extract and depot."""
    landing = read_table(spark, data_dir, LANDING)
    return audits.build_depot_scorecard(
        landing, read_table(spark, data_dir, ASSET_TYPES)
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each source column per extract and asset type."""
    landing = read_table(spark, data_dir, LANDING)
    return audits.compute_completeness(
        landing, ["snapshot_date", "asset_type"], list(SOURCE_COLUMNS)
    )


def quarantine_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate each quarantined asset's latest extract to show which assets are now clean."""
    return audits.get_quarantine_status(
        read_table(spark, data_dir, QUARANTINE),
        read_table(spark, data_dir, LANDING),
        read_table(spark, data_dir, ASSET_TYPES),
    )
