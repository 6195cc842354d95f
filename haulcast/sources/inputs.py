"""Read job input tables with their declared schemas.

``data_dir`` holds each table as a Parquet file or directory named ``<name>.parquet``. It may also
be a warehouse root, whose tables then take precedence; this lets jobs read upstream outputs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from haulcast.clock import run_id
from haulcast.operators.clustering import cluster_by_snapshot, repartition_by_load
from haulcast.operators.merge import one_per_key, without_copies
from haulcast.schemas import SNAPSHOT_KEY, to_ddl
from haulcast.sources.changes import get_pending_changes, read_with_changes
from haulcast.sources.files import Folder
from haulcast.sources.tables import DEMAND, HISTORY, MODEL_OUTPUTS, SHIPMENTS, TableSpec
from haulcast.sources.warehouse import Table, Warehouse

BOOTSTRAP_RUN_ID = "adopted"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read all rows of a table, including duplicates."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.table(spec).exists():
        return read_source_parquet(spark, data_dir, spec)
    df = read_with_changes(warehouse, spec)
    missing_cols = {
        name: dtype for name, dtype in spec.columns.items() if name not in df.columns
    }
    null_cols = {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    return df.withColumns(null_cols).select(*spec.columns)


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether the table exists as source Parquet or in the warehouse."""
    source_paths = Folder(spark, str(data_dir)).matching(f"{spec.name}.parquet")
    return bool(source_paths) or Warehouse(spark, data_dir).table(spec).exists()


def get_revision(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return a revision ID for the data ``read_table`` would read, using only metadata."""
    warehouse = Warehouse(spark, data_dir)
    if (table := warehouse.table(spec)).exists():
        return (get_pending_changes(warehouse, spec) if spec.key else table).revision()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(f"{data_dir}/{spec.name}.parquet")
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def build_run_id(
    warehouse: Warehouse,
    data_dir: str,
    inputs: Sequence[TableSpec],
    step: str,
    now: datetime,
    *settings: object,
) -> str:
    """Build a run ID shared only by retries with the same time, settings and input revisions."""
    # Runs in a trial warehouse are never retried, so input revisions are not needed.
    tracked_inputs = [] if warehouse.is_trial else inputs
    revisions = [
        get_revision(warehouse.spark, data_dir, spec) for spec in tracked_inputs
    ]
    return run_id(step, now, *revisions, *settings)


def read_source_parquet(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read ``<name>.parquet`` directly, even if the table also exists in the warehouse."""
    return spark.read.schema(to_ddl(spec.columns)).parquet(
        f"{data_dir}/{spec.name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's source Parquet files as a stream."""
    reader = spark.readStream.schema(to_ddl(spec.columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A non-glob streaming path must be a directory, so match a single file with a glob.
    is_file = Folder(spark, str(data_dir)).has_file(f"{spec.name}.parquet")
    path = f"{data_dir}/{spec.name}{'[.]' if is_file else '.'}parquet"
    return reader.parquet(path).selectExpr(*spec.columns)


def read_merge_target(
    warehouse: Warehouse, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read the merge target from the warehouse, falling back to ``data_dir`` on the first run."""
    if warehouse.table(spec).exists():
        return read_with_changes(warehouse, spec)
    return read_table(warehouse.spark, data_dir, spec)


def bootstrap_table(warehouse: Warehouse, data_dir: str, spec: TableSpec) -> Table:
    """Return a warehouse table, seeding it from ``data_dir`` if it is new and input exists."""
    spark = warehouse.spark
    table = warehouse.table(spec)
    if not table.exists() and has_table(spark, data_dir, spec):
        df = read_table(spark, data_dir, spec)
        if spec is HISTORY:
            df = cluster_by_snapshot(without_copies(df, SNAPSHOT_KEY))
        table.replace(df, BOOTSTRAP_RUN_ID)
    return table


def read_history(
    spark: SparkSession, data_dir: str, *, wide: bool = False
) -> DataFrame:
    """Read the curated history with one row per asset and snapshot date.

    Set ``wide`` when using most columns: an extra pass over the keys avoids shuffling them all.
    """
    df = read_table(spark, data_dir, HISTORY)
    # Every job writing the warehouse history enforces unique keys; source files may not.
    in_warehouse = Warehouse(spark, data_dir).table(HISTORY).exists()
    deduplicate = without_copies if wide else one_per_key
    return df if in_warehouse else deduplicate(df, SNAPSHOT_KEY)


def read_current_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest curated snapshot with one row per asset."""
    history_df = read_table(spark, data_dir, HISTORY)
    if (table := Warehouse(spark, data_dir).table(HISTORY)).exists():
        return history_df.filter(
            col("snapshot_date") == max(table.periods(), default=None)
        )
    latest_date = history_df.agg(F.max("snapshot_date")).scalar()
    return one_per_key(
        history_df.filter(col("snapshot_date") == latest_date), ["asset_id"]
    )


def read_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read model outputs, deduplicated by asset, snapshot date and model version."""
    outputs_df = read_table(spark, data_dir, MODEL_OUTPUTS)
    return outputs_df.dropDuplicates([*SNAPSHOT_KEY, "model_version"])


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated demand postings."""
    # posting_id is the key. Adding the string column lets Spark use hash instead of sort
    # aggregation, and adding the date enables predicate pushdown on it.
    dedup_cols = ["posting_id", "center_name", "demand_date"]
    postings_df = read_table(spark, data_dir, DEMAND)
    return repartition_by_load(
        postings_df, dedup_cols, postings_df.count()
    ).dropDuplicates(dedup_cols)


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated shipments."""
    # shipment_id is the key. Adding the timestamp enables predicate pushdown on it.
    return one_per_key(
        read_table(spark, data_dir, SHIPMENTS), ["shipment_id", "shipped_at"]
    )
