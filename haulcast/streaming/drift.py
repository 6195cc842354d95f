"""Incrementally update feature drift checks for each snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline
from pyspark.sql.types import DataType, NumericType

from haulcast.functions.arithmetic import mean_of_sum
from haulcast.ingest.curation import snapshot_dates
from haulcast.monitoring.drift import compute_drift_per_snapshot, get_monitored_features
from haulcast.operators.means import compute_feature_means
from haulcast.operators.merge import upsert
from haulcast.schemas import LABEL, SNAPSHOT_KEY
from haulcast.session import checkpoint
from haulcast.sources.inputs import read_table, stream_table
from haulcast.sources.tables import BASELINE, HISTORY
from haulcast.sources.warehouse import Table, Warehouse
from haulcast.streaming.runner import (
    TriggerConfig,
    Stream,
    stream_table_changes,
    deduplicate_stream,
)
from haulcast.streaming.tables import SNAPSHOT_DRIFT, SNAPSHOT_SUMS

_STREAM_NAME = "drift"
_TOTAL_TYPE = SNAPSHOT_SUMS.columns["total"]


@dataclass(frozen=True)
class DriftMonitor:
    """Writes each snapshot's drift from the baseline in ``data_dir`` to ``warehouse``."""

    warehouse: Warehouse
    data_dir: str
    threshold_pct: float

    def of_delivered_files(
        self, trigger: TriggerConfig, watermark_delay: str | None
    ) -> Stream:
        """Stream source files, keeping deduplication keys and exact running sums in state."""
        history_df = stream_table(
            self.warehouse.spark, self.data_dir, HISTORY, trigger.files_per_batch
        )
        # Average at least one column so snapshots appear even if the baseline has no features.
        features = get_monitored_features(self.baseline(), history_df) or [LABEL]
        deduplicated_df = deduplicate_stream(
            history_df.select(*SNAPSHOT_KEY, *features), SNAPSHOT_KEY, watermark_delay
        )
        means_df = compute_feature_means(deduplicated_df, features, ["snapshot_date"])
        return Stream(
            _STREAM_NAME,
            means_df,
            lambda batch_df, _run_id: self._revise(checkpoint(batch_df)),
            "update",
        )

    def of_stored_table(self, history: Table, trigger: TriggerConfig) -> Stream:
        """Stream curated table changes, subtracting removed rows from the exact running sums."""
        sums_table = self.warehouse.table(SNAPSHOT_SUMS)

        def process_batch(
            added_df: DataFrame, removed_df: DataFrame, run_id: str
        ) -> None:
            partial_sums_df = (
                sums_table.read()
                .union(_compute_signed_sums(added_df, sign=1))
                .union(_compute_signed_sums(removed_df, sign=-1))
            )
            totals_df = partial_sums_df.groupBy("snapshot_date", "feature_name").agg(
                F.sum("readings").alias("readings"),
                F.sum("total").cast(_TOTAL_TYPE).alias("total"),
            )
            sums_table.replace(totals_df, run_id)
            mean = mean_of_sum(
                col("total"), col("readings"), DataType.fromDDL(_TOTAL_TYPE).scale
            )
            self._revise(
                sums_table.read().select(
                    "snapshot_date", "feature_name", mean.alias("mean")
                )
            )

        return stream_table_changes(history, _STREAM_NAME, process_batch, trigger)

    def baseline(self) -> DataFrame:
        """Read the current feature baseline."""
        return read_table(self.warehouse.spark, self.data_dir, BASELINE)

    def checks(self) -> DataFrame:
        """Read the latest drift check for each snapshot and baseline feature."""
        return self.warehouse.table(SNAPSHOT_DRIFT).read()

    def _revise(self, means_df: DataFrame) -> None:
        dates = snapshot_dates(means_df)
        updates_df = compute_drift_per_snapshot(
            self.baseline(), means_df, dates, self.threshold_pct
        )
        merged_df = upsert(self.checks(), updates_df, ["snapshot_date", "feature_name"])
        self.warehouse.table(SNAPSHOT_DRIFT).replace(merged_df)


def _compute_signed_sums(df: DataFrame, sign: int) -> DataFrame:
    """Return signed counts and sums by date for all numeric columns, as a baseline may use any."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    sums_sql = ", ".join(
        f"struct('{name}', {sign} * count({name}), cast({sign} * sum({name}) AS {_TOTAL_TYPE}))"
        for name in numeric_cols
    )
    sums_by_date_df = df.groupBy("snapshot_date").agg(
        expr(f"array({sums_sql}) AS sums")
    )
    return sums_by_date_df.select("snapshot_date", inline("sums"))
