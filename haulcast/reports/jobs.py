"""Jobs that produce and publish the reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from haulcast.operators.clustering import cluster_by_snapshot
from haulcast.reports import planning, views
from haulcast.session import checkpoint, side_by_side
from haulcast.sources import tables
from haulcast.sources.inputs import read_current_assets, read_history, read_table
from haulcast.sources.warehouse import Warehouse

PUBLISHED_TABLES = (
    tables.LANDING,
    tables.HISTORY,
    tables.ASSET_TYPES,
    tables.SCORES,
    tables.REVIEWS,
    tables.QUARANTINE,
    tables.BASELINE,
    tables.DRIFT_LOG,
)


def asset_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every current asset with its condition, its stored score if any, and its outcome."""
    return spark.sql(
        views.ASSET_RISK_OVERVIEW,
        current_assets=read_current_assets(spark, data_dir),
        scores=read_table(spark, data_dir, tables.SCORES),
    )


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current assets and average their risk by region, type and tier, ranked by size."""
    summary = spark.sql(
        views.RISK_TIER_SUMMARY, overview=asset_risk_overview(spark, data_dir)
    )
    return planning.with_size_rank(summary)


def model_quality_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored predictions against actual failures; unscored assets have a null version."""
    return spark.sql(
        views.MODEL_QUALITY_BACKTEST, overview=asset_risk_overview(spark, data_dir)
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time violation count and latest violation time for each quality rule."""
    quarantine = read_table(spark, data_dir, tables.QUARANTINE)
    return spark.sql(views.DATA_QUALITY_SUMMARY, quarantine=quarantine)


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every logged drift check for the dashboard's trend chart."""
    return spark.sql(
        views.DRIFT_MONITOR, drift_log=read_table(spark, data_dir, tables.DRIFT_LOG)
    )


def sample_scores(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return the first ``count`` scores by asset id as a deterministic spot check after scoring."""
    scores = read_table(spark, data_dir, tables.SCORES)
    preview = scores.select(
        "asset_id", "risk_tier", "predicted_probability", "scored_at"
    )
    return preview.orderBy("asset_id").limit(count)


def maintenance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each depot's assets by failure risk, with the action and due date of their tier."""
    return planning.build_depot_queues(asset_risk_overview(spark, data_dir))


def risk_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk tier distribution for the whole fleet and by region, asset type and depot."""
    overview = asset_risk_overview(spark, data_dir)
    return planning.compute_tier_shares(
        overview, ["region", "asset_type", "depot_location"]
    )


def depot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each depot's failures, downtime and repair cost in the next 30 days."""
    scores = read_table(spark, data_dir, tables.SCORES)
    return planning.estimate_losses(read_current_assets(spark, data_dir), scores)


def publish_report_layers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the tables by layer, publish them with the report views, and return their row counts.

    This also migrates tables from a legacy system; the warehouse's own tables are published in
    place. Consumers can then query them by catalog name, e.g. ``curated.fleet_health``.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def write_table(spec: tables.TableSpec) -> None:
        if spec is tables.HISTORY:
            df = cluster_by_snapshot(read_history(spark, data_dir))
        else:
            df = read_table(spark, data_dir, spec)
        warehouse.table(spec).replace(df)

    in_place = warehouse.lies_in(data_dir)
    existing = [
        spec for spec in PUBLISHED_TABLES if in_place and warehouse.table(spec).exists()
    ]
    side_by_side(
        spark, write_table, [spec for spec in PUBLISHED_TABLES if spec not in existing]
    )
    view_names = views.publish(warehouse, PUBLISHED_TABLES)

    objects = [(spec.layer, spec.name, "table") for spec in PUBLISHED_TABLES]
    objects += [(views.VIEW_LAYER, name, "view") for name in view_names]
    counts = [
        spark.table(warehouse.catalog_name(layer, name)).agg(
            lit(layer).alias("layer"),
            lit(name).alias("object_name"),
            lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
        for layer, name, kind in objects
    ]
    return checkpoint(reduce(DataFrame.unionByName, counts))
