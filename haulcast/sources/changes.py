"""Merge-on-read upserts for updating a few rows of a keyed table without rewriting it.

Changed rows are appended to a separate change log and override the base table on read. The log is
tied to the current table version, so replacing the table, from any writer, acts as compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haulcast.operators.merge import get_latest_per_key, upsert
from haulcast.sources.tables import RUN_ID_COLUMN, TableSpec
from haulcast.sources.warehouse import Table, Warehouse


def get_pending_changes(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the change log for the table's current version."""
    name = f"{spec.name}_changes/after_{warehouse.table(spec).version()}"
    description = f"Changed rows of {spec.name}."
    return warehouse.table(
        TableSpec(spec.layer, name, description, partition_by=(RUN_ID_COLUMN,))
    )


def append_changes(warehouse: Warehouse, spec: TableSpec, updates: DataFrame) -> None:
    """Log ``updates``, one row per key. Omitted columns keep their stored values."""
    change_log = get_pending_changes(warehouse, spec)
    change_log.append(updates.withColumn("change_no", lit(change_log.version())))


def read_with_changes(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the base table and apply the latest change for each key."""
    base_df = warehouse.table(spec).read()
    if spec.key and (change_log := get_pending_changes(warehouse, spec)).exists():
        latest = get_latest_per_key(change_log.read(), spec.key, ["change_no"])
        return upsert(base_df, latest.drop("change_no"), spec.key)
    return base_df


def compact_changes(warehouse: Warehouse, spec: TableSpec) -> None:
    """Rewrite the table with its pending changes, if it has any."""
    if spec.key and get_pending_changes(warehouse, spec).exists():
        warehouse.table(spec).replace(read_with_changes(warehouse, spec))
