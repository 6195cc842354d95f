"""Specs for the tables maintained by the streaming jobs."""

from haulcast.sources.tables import REVIEWS, RUN_ID_COLUMN, TableSpec

_SNAPSHOT_KEY = {"asset_id": "string", "snapshot_date": "date"}

LANDED_FILES = TableSpec(
    "raw",
    "landed_extract_files",
    "The extract files whose rows have been added to the landing table.",
    {"file_name": "string"},
    partition_by=(RUN_ID_COLUMN,),
)
ARRIVALS = TableSpec(
    "raw",
    "snapshot_arrivals",
    "How many landing rows of each key each batch of the ingest stream has received.",
    {**_SNAPSHOT_KEY, "landed_rows": "bigint"},
    partition_by=("snapshot_date", RUN_ID_COLUMN),
)
SNAPSHOT_QUARANTINE = TableSpec(
    "monitoring",
    "snapshot_quarantine",
    "The violations among the rows that have arrived, by snapshot date.",
    {**_SNAPSHOT_KEY, "rule_violated": "string", "detail": "string"},
    partition_by=("snapshot_date", RUN_ID_COLUMN),
)

SNAPSHOT_SUMS = TableSpec(
    "monitoring",
    "snapshot_sums",
    "The number and the exact sum of the curated readings of each snapshot and numeric column.",
    {
        "snapshot_date": "date",
        "feature_name": "string",
        "readings": "bigint",
        "total": "decimal(32,4)",
    },
)
SNAPSHOT_DRIFT = TableSpec(
    "monitoring",
    "snapshot_drift",
    "The current drift check of each snapshot and baseline feature.",
    {
        "snapshot_date": "date",
        "feature_name": "string",
        "baseline_mean": "double",
        "current_mean": "double",
        "pct_change": "double",
        "drift_flag": "boolean",
    },
)

ARRIVAL_SCORES = TableSpec(
    "predictions",
    "arrival_scores",
    "The failure probability of every row that the alert stream has scored.",
    {**_SNAPSHOT_KEY, "predicted_probability": "double"},
    partition_by=("snapshot_date", RUN_ID_COLUMN),
)
CRITICAL_ALERTS = TableSpec(
    "predictions",
    "critical_alerts",
    "One safety alert per asset and snapshot that was scored Critical.",
    {**_SNAPSHOT_KEY, "predicted_probability": "double", "model_version": "string"},
    partition_by=("snapshot_date", RUN_ID_COLUMN),
)

LATEST_VERDICTS = TableSpec(
    "predictions",
    "standing_verdicts",
    "Per batch and asset, the number of reviews and the latest decided one. Fold them to read.",
    {
        "asset_id": "string",
        "review_count": "bigint",
        "review_id": "bigint",
        "reviewer_override_class": "smallint",
        "reviewed_at": "timestamp",
    },
    partition_by=(RUN_ID_COLUMN,),
)
DEFERRED_REVIEWS = TableSpec(
    "monitoring",
    "waiting_reviews",
    "Streamed reviews that are set aside until their asset is curated.",
    REVIEWS.columns,
    partition_by=(RUN_ID_COLUMN,),
)

CARRIER_WEEKS = TableSpec(
    "monitoring",
    "carrier_weeks",
    "Lateness and damage per carrier and week, with the early warning.",
    {
        "carrier_name": "string",
        "week_start": "date",
        "delivered": "bigint",
        "timed": "bigint",
        "late": "bigint",
        "inspected": "bigint",
        "damaged": "bigint",
        "warning": "boolean",
    },
)
