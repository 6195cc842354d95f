"""Exactly-once ingestion of extract files into the warehouse landing table."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from haulcast.ingest.extract import (
    REJECTED_FILES,
    build_file_report,
    build_landing_rows,
)
from haulcast.operators.joins import Lookup
from haulcast.session import checkpoint
from haulcast.sources.tables import LANDING
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.tables import LANDED_FILES


def ingest_new_files(
    warehouse: Warehouse, lines: DataFrame, snapshot_date: date, now: datetime
) -> None:
    """Append valid files that have not been ingested yet, and report rejected files.

    Files are added to the manifest before loading, so the next call completes an interrupted batch.
    """
    manifest_table = warehouse.table(LANDED_FILES)
    landing_table = warehouse.table(LANDING)

    def filter_lines_by_file(files: DataFrame, how: str) -> DataFrame:
        return Lookup.stored(files).join_to(
            lines, ["file_name"], spread_by=["line_no"], how=how
        )

    def load_pending_batch() -> None:
        run_id = f"extract-{manifest_table.version()}"
        if manifest_table.exists() and not landing_table.has_run(run_id):
            batch_lines = filter_lines_by_file(
                manifest_table.read_run(run_id), "left_semi"
            )
            landing_table.append(
                build_landing_rows(
                    batch_lines, snapshot_date, manifest_table.version(), now
                ),
                run_id,
            )

    load_pending_batch()
    report = checkpoint(
        build_file_report(filter_lines_by_file(manifest_table.read(), "left_anti"))
    )
    warehouse.table(REJECTED_FILES).replace(report.filter("NOT loadable"))
    if not (new_files := report.filter("loadable").select("file_name")).isEmpty():
        manifest_table.append(new_files, f"extract-{manifest_table.version() + 1}")
        load_pending_batch()
