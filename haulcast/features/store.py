"""Build and store feature tables, and detect when a stored table is stale."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.features.engineering import FeatureVersion
from haulcast.operators.clustering import cluster_by_snapshot
from haulcast.operators.constraints import validate_primary_key
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.sources.inputs import read_history, read_table
from haulcast.sources.tables import ASSET_TYPES, HISTORY
from haulcast.sources.warehouse import Warehouse


def require_snapshot_key(features: DataFrame) -> None:
    """Validate that asset and snapshot date form a unique, non-null primary key."""
    validate_primary_key(features, SNAPSHOT_KEY)


def compute_features(
    spark: SparkSession, data_dir: str, version: FeatureVersion
) -> DataFrame:
    """Compute a version's features over the full curated history."""
    history = read_history(spark, data_dir, wide=True)
    return version.build(history, read_table(spark, data_dir, ASSET_TYPES))


def rebuild_features(
    warehouse: Warehouse, data_dir: str, version: FeatureVersion, *columns: str
) -> DataFrame:
    """Recompute a version's features and overwrite its table with ``columns`` (default: all)."""
    revisions = _source_revisions(warehouse.spark, data_dir)
    features = compute_features(warehouse.spark, data_dir, version).select(
        *(columns or ["*"])
    )
    table = warehouse.table(version.table)
    table.replace(
        cluster_by_snapshot(features), check=require_snapshot_key, built_from=revisions
    )
    return table.read()


def read_stored_features(
    spark: SparkSession, data_dir: str, version: FeatureVersion
) -> DataFrame | None:
    """Read the feature table from the warehouse ``data_dir``, or return None if it may be stale."""
    table = Warehouse(spark, data_dir).table(version.table)
    built_from = table.built_from()
    return (
        table.read()
        if built_from and built_from == _source_revisions(spark, data_dir)
        else None
    )


def _source_revisions(spark: SparkSession, data_dir: str) -> str | None:
    """Return the source table revisions, or None for raw files, whose changes are not tracked."""
    sources = [
        Warehouse(spark, data_dir).table(spec) for spec in (HISTORY, ASSET_TYPES)
    ]
    if not all(table.exists() for table in sources):
        return None
    return " ".join(table.revision() for table in sources)
