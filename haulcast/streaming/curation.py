"""Validate and curate landing rows in micro-batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    isnull,
    sort_array,
)

from haulcast.ingest.curation import rows_with_keys, snapshot_dates
from haulcast.quality.rules import (
    Rule,
    to_duplicate_violations,
    summarize_quality_per_key,
    find_row_violations,
    with_lookup_flags,
)
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.session import checkpoint, staged
from haulcast.sources.inputs import read_table, stream_table
from haulcast.sources.tables import ASSET_TYPES, HISTORY, LANDING
from haulcast.sources.warehouse import Table, Warehouse
from haulcast.streaming.runner import TriggerConfig, Stream, stream_table_changes
from haulcast.streaming.tables import ARRIVALS, SNAPSHOT_QUARANTINE

_STREAM_NAME = "ingest"


@dataclass(frozen=True)
class Curator:
    """Curates landing rows into ``warehouse`` using ``rules`` and master data from ``data_dir``."""

    warehouse: Warehouse
    data_dir: str
    rules: Sequence[Rule]

    def of_delivered_files(self, trigger: TriggerConfig) -> Stream:
        """Stream source files, keeping per-key counts in state to avoid rereading past batches."""
        landing_df = stream_table(
            self.warehouse.spark, self.data_dir, LANDING, trigger.files_per_batch
        )
        running_counts_df = landing_df.groupBy(*SNAPSHOT_KEY).agg(
            count("*").alias("so_far")
        )

        def process_batch(batch_df: DataFrame, run_id: str) -> None:
            batch_df = staged(batch_df)
            key_counts_df = batch_df.filter("so_far > 0").select(
                *running_counts_df.columns
            )
            self._curate(
                batch_df.filter("so_far IS NULL").drop("so_far"), key_counts_df, run_id
            )

        return Stream(
            _STREAM_NAME,
            landing_df.unionByName(running_counts_df, allowMissingColumns=True),
            process_batch,
            "update",
        )

    def of_stored_table(self, landing: Table, trigger: TriggerConfig) -> Stream:
        """Stream landing table loads, looking up per-key counts for the dates in each batch."""

        def process_batch(
            added_df: DataFrame, _removed_df: DataFrame, run_id: str
        ) -> None:
            arrivals = self.warehouse.table(ARRIVALS)
            arrivals.append(
                added_df.groupBy(*SNAPSHOT_KEY).count().toDF(*ARRIVALS.columns), run_id
            )
            arrivals_df = arrivals.read(arrivals.periods_of(run_id))
            matched_df = arrivals_df.join(
                arrivals.read_run(run_id), SNAPSHOT_KEY, "left_semi"
            )
            key_counts_df = matched_df.groupBy(*SNAPSHOT_KEY).agg(
                F.sum("landed_rows").alias("so_far")
            )
            self._curate(added_df.selectExpr(*LANDING.columns), key_counts_df, run_id)

        return stream_table_changes(landing, _STREAM_NAME, process_batch, trigger)

    def verdicts(self) -> DataFrame:
        """Return each key's total ``landed_rows``, violated ``rules`` and ``curated`` flag."""
        arrivals_df, quarantine_df = (
            self.warehouse.table(spec).read()
            for spec in (ARRIVALS, SNAPSHOT_QUARANTINE)
        )
        rule_names = array_join(sort_array(collect_set("rule_violated")), ",")
        violations_df = quarantine_df.groupBy(*SNAPSHOT_KEY).agg(
            rule_names.alias("rules")
        )
        key_counts_df = arrivals_df.groupBy(*SNAPSHOT_KEY).agg(
            F.sum("landed_rows").alias("landed_rows")
        )
        return key_counts_df.join(violations_df, SNAPSHOT_KEY, "left").withColumn(
            "curated", isnull("rules")
        )

    def _curate(
        self, batch_df: DataFrame, key_counts_df: DataFrame, run_id: str
    ) -> None:
        """Validate and write a batch, given the cumulative row count (``so_far``) for each key."""
        history = self.warehouse.table(HISTORY)
        arrivals = self.warehouse.table(ARRIVALS)
        if history.has_run(run_id):
            return
        asset_types_df = read_table(self.warehouse.spark, self.data_dir, ASSET_TYPES)
        flagged_df = with_lookup_flags(batch_df, self.rules, self.data_dir)
        batch_quality_df = summarize_quality_per_key(
            flagged_df, asset_types_df, self.rules
        )
        quality_df = checkpoint(batch_quality_df.join(key_counts_df, SNAPSHOT_KEY))
        arrivals.append(quality_df.select(*ARRIVALS.columns), run_id)

        prior_count = col("so_far") - col("landed_rows")
        duplicate_violations_df = to_duplicate_violations(
            quality_df.filter((col("so_far") > 1) & (prior_count <= 1))
        )
        violations_df = find_row_violations(
            flagged_df, asset_types_df, self.rules
        ).unionByName(duplicate_violations_df)
        self.warehouse.table(SNAPSHOT_QUARANTINE).append(violations_df, run_id)

        # Delete an existing row if its key arrives a second time or was curated by another job.
        other_job_dates = history.periods(
            lambda writer_run_id: not writer_run_id.startswith(f"{_STREAM_NAME}-")
        )
        stale_df = quality_df.filter(
            (prior_count == 1) | col("snapshot_date").isin(other_job_dates)
        )
        if history.exists() and (dates := snapshot_dates(stale_df)):
            history.withdraw(stale_df.select(*SNAPSHOT_KEY), dates)
        history.append(
            rows_with_keys(batch_df, quality_df.filter("clean AND so_far = 1")), run_id
        )
