"""Read-only data quality audits for the landing and curated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    unhex,
    when,
)

from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.hashing import fingerprint
from haulcast.operators.merge import one_per_key
from haulcast.quality import rules
from haulcast.schemas import PERCENTAGES, SNAPSHOT_KEY, SOURCE_COLUMNS

# Asset master data columns, which are not expected to change between snapshots.
MASTER_COLUMNS = [
    "asset_type",
    "asset_subtype_model",
    "manufacturer",
    "region",
    "depot_location",
    "in_service_date",
    "purchase_cost_usd",
]


def find_out_of_range_percentages(
    df: DataFrame, columns: Sequence[str] = PERCENTAGES
) -> DataFrame:
    """Return one row for each value in ``columns`` that is outside the range 0 to 100."""
    invalid_rows = df.filter(
        " OR ".join(rules.outside_percent_range(name) for name in columns)
    )
    unpivoted = invalid_rows.unpivot(
        SNAPSHOT_KEY, list(columns), "column_name", "bad_value"
    )
    return unpivoted.filter(rules.outside_percent_range("bad_value"))


def find_key_violations(snapshots: DataFrame) -> DataFrame:
    """Return keys with duplicate rows or a null asset type, with their distinct version counts."""
    # Compare versions by fingerprint to shuffle only the hash instead of the full row.
    return (
        snapshots.groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("asset_type")).alias("null_type_rows"),
            count_distinct(unhex(fingerprint(SOURCE_COLUMNS))).alias("version_count"),
        )
        .filter("row_count > 1 OR null_type_rows > 0")
    )


def detect_master_data_changes(
    history: DataFrame, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Return the assets added, removed or changed between consecutive snapshots."""
    # The calendar has one row per snapshot date, so its global window and broadcast stay small.
    date_window = Window.orderBy("snapshot_date")
    calendar = (
        history.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", lag("snapshot_date").over(date_window))
        .withColumn("next_date", lead("snapshot_date").over(date_window))
    )

    asset_window = Window.partitionBy("asset_id").orderBy("snapshot_date")
    changed_columns = [
        when(~col(name).eqNullSafe(lag(name).over(asset_window)), name)
        for name in columns
    ]
    snapshot_diffs = one_per_key(history, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        lag("snapshot_date").over(asset_window).alias("last_seen"),
        lead("snapshot_date").over(asset_window).alias("next_seen"),
        concat_ws(",", *changed_columns).alias("differing"),
    )
    events = snapshot_diffs.join(broadcast(calendar), "snapshot_date").selectExpr(
        "asset_id",
        """stack(3,
            snapshot_date, previous_date, 'added', NULL, NOT (last_seen <=> previous_date),
            snapshot_date, previous_date, 'changed', differing,
                last_seen = previous_date AND differing <> '',
            next_date, snapshot_date, 'removed', NULL, NOT (next_seen <=> next_date)
        ) AS (snapshot_date, previous_date, change_type, changed_columns, happened)""",
    )
    return events.filter("happened").drop("happened")


def build_depot_scorecard(landing: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Count landed rows, violations of each rule and clean rows per snapshot date and depot."""
    conditions = {
        "landed_rows": lit(True),
        "missing_type_rows": rules.MISSING_TYPE.is_broken(),
        "unknown_type_rows": rules.UNKNOWN_TYPE.is_broken(),
        "invalid_utilization_rows": rules.INVALID_UTILIZATION.is_broken(),
    }
    group_by = ["snapshot_date", "depot_location"]
    enriched = rules.with_asset_class(landing, asset_types)
    row_flags = enriched.select(
        *group_by, *[expr.alias(name) for name, expr in conditions.items()]
    )
    # A unique key has one depot. Subtracting unique keys counts the duplicates without a join back.
    unique_keys = (
        enriched.groupBy(*SNAPSHOT_KEY)
        .agg(
            first("depot_location").alias("depot_location"),
            (count("*") == 1).alias("is_sole"),
            bool_and(~rules.violates_any(rules.ROW_RULES)).alias("is_clean"),
        )
        .filter("is_sole")
    )
    return (
        row_flags.unionByName(unique_keys, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(
            *[count_if(name).alias(name) for name in conditions],
            (count_if("landed_rows") - count_if("is_sole")).alias("duplicate_rows"),
            count_if("is_clean").alias("clean_rows"),
        )
        .withColumn("pass_rate", safe_divide("clean_rows", "landed_rows"))
    )


def compute_completeness(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the null count and non-null ratio of each column per group."""
    map_entries = ", ".join(f"'{name}', count(`{name}`)" for name in columns)
    group_counts = df.groupBy(*group_by).agg(
        count("*").alias("row_count"), F.expr(f"map({map_entries})").alias("counts")
    )
    column_counts = group_counts.select(
        "*", explode("counts").alias("column_name", "filled")
    )
    return column_counts.select(
        *group_by,
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        safe_divide("filled", "row_count").alias("filled_share"),
    )


def get_quarantine_status(
    quarantine: DataFrame, landing: DataFrame, asset_types: DataFrame
) -> DataFrame:
    """Return each quarantined asset's status in its latest extract: clean, failing or absent."""
    quarantined_assets = (
        quarantine.dropna(subset=["asset_id"])
        .groupBy("asset_id")
        .agg(
            count("*").alias("violation_count"),
            F.max("quarantined_at").alias("last_quarantined_at"),
        )
    )
    latest = (
        rules.summarize_quality_per_key(landing, asset_types)
        .groupBy("asset_id")
        .agg(
            F.max("snapshot_date").alias("latest_snapshot"),
            max_by("clean", "snapshot_date").alias("clean"),
        )
    )
    status = (
        when(col("clean"), "clean").when(~col("clean"), "failing").otherwise("absent")
    )
    return (
        quarantined_assets.join(latest, "asset_id", "left")
        .withColumn("status", status)
        .drop("clean")
    )
