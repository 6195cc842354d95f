"""Layer, schema and storage layout definitions for tables shared across jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from haulcast.schemas import SNAPSHOT_COLUMNS

# Tables that support appends partition by this column to keep each run's rows separate.
RUN_ID_COLUMN = "run_id"


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Omit ``columns`` when the job that builds the table determines its schema. ``serial`` names a
    surrogate key column generated on append. Sorting by ``sort_by`` lets readers skip row groups
    when they filter on those columns. A table with a ``key`` supports upserts without a full
    rewrite; see ``sources/changes.py``.
    """

    layer: str
    name: str
    description: str
    columns: Mapping[str, str] | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    serial: str | None = None
    key: tuple[str, ...] = ()


EXTRACT_LINES = TableSpec(
    "raw",
    "fleet_extract_lines",
    "The lines of the CSV files of one fleet extract. Line 1 of each file is its header.",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)
LANDING = TableSpec(
    "raw",
    "fleet_health_snapshot",
    "Typed but unchecked fleet extracts, meant to hold each asset once per snapshot date.",
    SNAPSHOT_COLUMNS,
    partition_by=("snapshot_date", RUN_ID_COLUMN),
)
DEMAND = TableSpec(
    "raw",
    "sku_demand",
    "Demand postings per SKU and distribution center. Postings of one day add up.",
    {
        "posting_id": "bigint",
        "sku_id": "bigint",
        "center_name": "string",
        "demand_date": "date",
        "quantity": "int",
        "on_promotion": "boolean",
        "on_hand_units": "int",
        "posted_at": "timestamp",
    },
)
SHIPMENTS = TableSpec(
    "raw",
    "shipments",
    "Parcels with their booking, handling, inspection and the legs driven.",
    {
        "shipment_id": "bigint",
        "carrier_name": "string",
        "origin_hub": "string",
        "destination_hub": "string",
        "service_level": "string",
        "shipped_at": "timestamp",
        "promised_at": "timestamp",
        "delivered_at": "timestamp",
        "quoted_cost_usd": "decimal(10,2)",
        "billed_cost_usd": "decimal(10,2)",
        "handling_path": "string",
        "handling_count": "int",
        "handler_id": "bigint",
        "equipment_age_years": "decimal(4,1)",
        "weather_index": "decimal(3,1)",
        "damage_type": "string",
        "claim_note": "string",
        "parcel": (
            "struct<length_cm:int,width_cm:int,height_cm:int,"
            "weight_kg:decimal(7,1),fragile:boolean>"
        ),
        "segments": (
            "array<struct<from_hub:string,to_hub:string,departed_at:timestamp,"
            "travel_minutes:int,congestion_index:decimal(3,1)>>"
        ),
    },
)
CARRIER_OFFERS = TableSpec(
    "raw",
    "carrier_offers",
    "The capacity that carriers offer on a lane for one day, and its rates.",
    {
        "offer_id": "bigint",
        "carrier_name": "string",
        "origin_hub": "string",
        "destination_hub": "string",
        "via_hub": "string",
        "service_date": "date",
        "capacity_parcels": "int",
        "base_rate_usd": "decimal(10,2)",
        "rate_per_kg_usd": "decimal(6,2)",
    },
)

ASSET_TYPES = TableSpec(
    "curated",
    "dim_asset_type",
    "The known asset types and the class of each.",
    {"asset_type": "string", "asset_class": "string"},
)
HISTORY = TableSpec(
    "curated",
    "fleet_health",
    "The asset snapshots that passed the quality rules.",
    SNAPSHOT_COLUMNS,
    partition_by=("snapshot_date", RUN_ID_COLUMN),
    sort_by=("asset_type", "region"),
)

MODEL_CARDS = TableSpec(
    "models",
    "model_card",
    "Data, settings, measured performance, purpose and sign-off of each model version.",
    {
        "model_id": "bigint",
        "project_name": "string",
        "model_version": "string",
        "algorithm": "string",
        "training_data_summary": "string",
        "hyperparameters": "string",
        "performance_metrics": "string",
        "intended_use": "string",
        "known_limitations": "string",
        "trained_at": "timestamp",
        "approved_by": "string",
        "risk_classification": "string",
    },
    partition_by=(RUN_ID_COLUMN,),
    serial="model_id",
)
SIGNOFFS = TableSpec(
    "models",
    "model_signoffs",
    "Approvers' sign-offs of model versions, as they were submitted.",
    {
        "signoff_id": "bigint",
        "project_name": "string",
        "model_version": "string",
        "approver_name": "string",
        "risk_classification": "string",
        "signed_at": "timestamp",
    },
)

MODEL_OUTPUTS = TableSpec(
    "predictions",
    "model_outputs",
    "Unrounded failure probabilities per asset, snapshot and model version.",
    {
        "asset_id": "string",
        "snapshot_date": "date",
        "model_version": "string",
        "raw_score": "double",
        "scored_at": "timestamp",
    },
    partition_by=(RUN_ID_COLUMN,),
)
SCORES = TableSpec(
    "predictions",
    "fleet_failure_scores",
    "The standing 30-day failure score of each asset.",
    {
        "asset_id": "string",
        "model_version": "string",
        "predicted_probability": "decimal(6,5)",
        "predicted_class": "smallint",
        "risk_tier": "string",
        "top_contributing_feature": "string",
        "scored_at": "timestamp",
    },
    key=("asset_id",),
)
REVIEWS = TableSpec(
    "predictions",
    "human_review_feedback",
    "People's verdicts on predictions, many per asset.",
    {
        "review_id": "bigint",
        "asset_id": "string",
        "reviewer_name": "string",
        "model_predicted_class": "smallint",
        "reviewer_override_class": "smallint",
        "override_reason": "string",
        "reviewed_at": "timestamp",
    },
    partition_by=(RUN_ID_COLUMN,),
)

QUARANTINE = TableSpec(
    "monitoring",
    "dq_quarantine",
    "Every violation of a quality rule. It bars the asset from its date on, or always if undated.",
    {
        "quarantine_id": "bigint",
        "asset_id": "string",
        "rule_violated": "string",
        "detail": "string",
        "quarantined_at": "timestamp",
        "snapshot_date": "date",
    },
    partition_by=(RUN_ID_COLUMN,),
    serial="quarantine_id",
)
BASELINE = TableSpec(
    "monitoring",
    "feature_baseline",
    "The monitored features and their means at training time.",
    {"feature_name": "string", "baseline_mean": "double"},
)
DRIFT_LOG = TableSpec(
    "monitoring",
    "feature_drift_log",
    "Every comparison of a feature's mean with its baseline.",
    {
        "check_id": "bigint",
        "feature_name": "string",
        "baseline_mean": "double",
        "current_mean": "double",
        "pct_change": "double",
        "drift_flag": "boolean",
        "checked_at": "timestamp",
    },
    partition_by=(RUN_ID_COLUMN,),
    serial="check_id",
)
DISTRIBUTION_LOG = TableSpec(
    "monitoring",
    "prediction_distribution_log",
    "The size and mean probability of each risk tier over time.",
    {
        "log_id": "bigint",
        "risk_tier": "string",
        "asset_count": "bigint",
        "avg_probability": "decimal(6,5)",
        "logged_at": "timestamp",
    },
    partition_by=(RUN_ID_COLUMN,),
    serial="log_id",
)

BY_NAME = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
