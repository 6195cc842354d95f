"""Schema evolution for stored snapshots: add source columns while keeping older data readable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from haulcast.sources.tables import RUN_ID_COLUMN, TableSpec
from haulcast.sources.warehouse import Warehouse

SNAPSHOT_ARCHIVE = TableSpec(
    "raw",
    "snapshot_archive",
    "Snapshots of every layout that was ever delivered, read under the widest one.",
    partition_by=("snapshot_date", RUN_ID_COLUMN),
)


def archive_snapshots(
    warehouse: Warehouse, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Append the batches in order, once per run ID, and return the full archive.

    A batch with new columns extends the table schema. Existing files are not rewritten; older rows
    read as null in the new columns.
    """
    archive = warehouse.table(SNAPSHOT_ARCHIVE)
    for run_id, batch_df in batches.items():
        archive.append(batch_df, run_id)
    return archive.read()


def sensor_coverage(snapshots_df: DataFrame) -> DataFrame:
    """Summarize vibration and weather data coverage and the mean fault code count per snapshot."""
    return snapshots_df.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        count("vibration_index").alias("vibration_rows"),
        avg(col("vibration_index").cast("double")).alias("mean_vibration"),
        avg(col("weather_exposure_index").cast("double")).alias("mean_weather"),
        avg("active_fault_code_count").alias("mean_fault_codes"),
    )
