"""Asset snapshot schema and column groups."""

from collections.abc import Mapping

# The source columns of a fleet extract with their types, in file order.
SOURCE_COLUMNS = {
    "asset_id": "string",
    "asset_type": "string",
    "asset_subtype_model": "string",
    "manufacturer": "string",
    "region": "string",
    "depot_location": "string",
    "in_service_date": "date",
    "asset_age_years": "decimal(6,2)",
    "purchase_cost_usd": "decimal(12,2)",
    "current_odometer_miles": "decimal(12,0)",
    "current_engine_hours": "decimal(12,0)",
    "fuel_type": "string",
    "avg_daily_miles_last_30d": "decimal(10,1)",
    "avg_daily_hours_last_30d": "decimal(8,2)",
    "utilization_rate_pct": "decimal(5,1)",
    "total_trips_last_90d": "int",
    "total_idle_hours_last_30d": "decimal(8,1)",
    "load_factor_pct": "decimal(5,1)",
    "route_type": "string",
    "total_maintenance_events_lifetime": "int",
    "scheduled_maintenance_count_last_12m": "int",
    "unscheduled_repair_count_last_12m": "int",
    "days_since_last_maintenance": "decimal(8,0)",
    "days_since_last_major_repair": "decimal(8,0)",
    "avg_repair_cost_last_12m_usd": "decimal(12,2)",
    "total_maintenance_cost_lifetime_usd": "decimal(14,2)",
    "last_maintenance_type": "string",
    "open_recall_flag": "string",
    "active_fault_code_count": "int",
    "critical_fault_code_flag": "string",
    "engine_temp_avg_last_30d_f": "decimal(6,1)",
    "oil_pressure_avg_psi": "decimal(6,1)",
    "battery_voltage_avg": "decimal(5,2)",
    "brake_wear_pct": "decimal(5,1)",
    "tire_tread_depth_mm": "decimal(5,2)",
    "vibration_index": "decimal(5,2)",
    "telematics_data_completeness_pct": "decimal(5,1)",
    "driver_assigned_count_last_90d": "int",
    "weather_exposure_index": "decimal(5,2)",
    "cargo_weight_avg_lbs": "decimal(10,0)",
    "inspection_pass_rate_pct_last_12m": "decimal(5,1)",
    "downtime_events_last_12m": "int",
    "downtime_hours_last_12m": "decimal(10,1)",
    "failure_within_30d": "smallint",
    "days_to_next_failure_or_censor": "decimal(6,0)",
}
AUDIT_COLUMNS = {"load_batch_id": "bigint", "loaded_at": "timestamp"}
SNAPSHOT_COLUMNS = {**SOURCE_COLUMNS, **AUDIT_COLUMNS, "snapshot_date": "date"}
SNAPSHOT_KEY = ["asset_id", "snapshot_date"]

LABEL = "failure_within_30d"
LABEL_HORIZON_DAYS = 30

# Known only after the snapshot, so excluded from model features to avoid target leakage.
OUTCOME_COLUMNS = [LABEL, "days_to_next_failure_or_censor"]

FLAG_COLUMNS = ["open_recall_flag", "critical_fault_code_flag"]
MEASURES = [
    name
    for name, dtype in SOURCE_COLUMNS.items()
    if dtype not in ("string", "date") and name not in OUTCOME_COLUMNS
]
PERCENTAGES = [name for name in MEASURES if "_pct" in name]
CATEGORIES = [
    name
    for name, dtype in SOURCE_COLUMNS.items()
    if dtype == "string" and name != "asset_id"
]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a ``{name: type}`` mapping."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
