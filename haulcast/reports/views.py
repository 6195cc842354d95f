"""Definitions of the five report views.

Each view is defined once as a Spark SQL template with placeholders for its inputs. Jobs bind the
placeholders to DataFrames, and ``publish`` substitutes catalog names.
"""

from collections.abc import Iterable

from haulcast.sources import catalog
from haulcast.sources.changes import compact_changes
from haulcast.sources.tables import DRIFT_LOG, HISTORY, QUARANTINE, SCORES, TableSpec
from haulcast.sources.warehouse import Warehouse

VIEW_LAYER = "bi"

# Dividing the exact sum keeps 25 decimal places, whereas avg() would round to nine before the cast.
MEAN_PROBABILITY = "try_divide(sum(CAST(predicted_probability AS decimal(8,5))), count(predicted_probability))"

ASSET_RISK_OVERVIEW = """
    SELECT asset_id, asset_type, manufacturer, region, depot_location, route_type,
           asset_age_years, utilization_rate_pct, active_fault_code_count,
           critical_fault_code_flag, open_recall_flag, unscheduled_repair_count_last_12m,
           days_since_last_maintenance, downtime_hours_last_12m,
           total_maintenance_cost_lifetime_usd, predicted_probability, predicted_class, risk_tier,
           model_version, scored_at, failure_within_30d AS actual_failure_within_30d
    FROM {current_assets} LEFT JOIN {scores} USING (asset_id)
"""
RISK_TIER_SUMMARY = f"""
    SELECT region, asset_type, risk_tier, count(*) AS asset_count,
           CAST({MEAN_PROBABILITY} AS decimal(6,4)) AS avg_predicted_probability
    FROM {{overview}}
    GROUP BY ALL
"""
MODEL_QUALITY_BACKTEST = """
    WITH verdicts AS (
        SELECT model_version, predicted_class = 1 AS alerted,
               actual_failure_within_30d = 1 AS failed,
               predicted_class = actual_failure_within_30d AS correct
        FROM {overview}
    )
    SELECT model_version, count(*) AS scored_assets,
           try_divide(count_if(correct), count(*)) AS accuracy,
           try_divide(count_if(alerted AND failed), count_if(alerted)) AS precision,
           try_divide(count_if(alerted AND failed), count_if(failed)) AS recall
    FROM verdicts
    GROUP BY ALL
"""
DATA_QUALITY_SUMMARY = """
    SELECT rule_violated, count(*) AS violation_count, max(quarantined_at) AS last_seen
    FROM {quarantine}
    GROUP BY ALL
"""
DRIFT_MONITOR = "SELECT * EXCEPT (check_id) FROM {drift_log}"


def publish(warehouse: Warehouse, tables: Iterable[TableSpec]) -> list[str]:
    """Register the tables in the catalog, create the report views, and return the view names.

    ``tables`` must include the history, scores, quarantine and drift log.
    """

    def qualified_name(spec: TableSpec) -> str:
        return warehouse.catalog_name(spec.layer, spec.name)

    for spec in tables:
        compact_changes(warehouse, spec)
        warehouse.table(spec).publish(qualified_name(spec))

    history = qualified_name(HISTORY)
    latest_date_sql = f"(SELECT max(snapshot_date) FROM {history})"
    inputs = {
        "current_assets": f"(SELECT * FROM {history} WHERE snapshot_date = {latest_date_sql})",
        "scores": qualified_name(SCORES),
        "overview": warehouse.catalog_name(VIEW_LAYER, "vw_asset_risk_overview"),
        "quarantine": qualified_name(QUARANTINE),
        "drift_log": f"(SELECT {', '.join(DRIFT_LOG.columns)} FROM {qualified_name(DRIFT_LOG)})",
    }
    views = {
        "vw_asset_risk_overview": ASSET_RISK_OVERVIEW,
        "vw_risk_tier_summary": RISK_TIER_SUMMARY,
        "vw_model_quality_backtest": MODEL_QUALITY_BACKTEST,
        "vw_data_quality_summary": DATA_QUALITY_SUMMARY,
        "vw_drift_monitor": DRIFT_MONITOR,
    }
    catalog.ensure_database(
        warehouse.spark, inputs["overview"], f"{warehouse.root}/{VIEW_LAYER}"
    )
    for view, definition in views.items():
        name = warehouse.catalog_name(VIEW_LAYER, view)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {definition.format(**inputs)}"
        )
    return list(views)
