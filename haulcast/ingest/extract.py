"""Validate and load a fleet extract, accepting or rejecting each file as a whole."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from haulcast.functions.dates import timestamp_literal
from haulcast.operators.joins import Lookup
from haulcast.schemas import FLAG_COLUMNS, SOURCE_COLUMNS
from haulcast.sources.csv_lines import CsvLayout
from haulcast.sources.tables import LANDING, TableSpec
from haulcast.sources.warehouse import Warehouse

EXTRACT_LAYOUT = CsvLayout(
    SOURCE_COLUMNS, required=["asset_id"], single_character=FLAG_COLUMNS
)
HEADER_LINE = 1

REJECTED_FILES = TableSpec(
    "monitoring",
    "rejected_extract_files",
    "The files that the latest load refused, and why.",
)


def parse_data_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into typed source columns, with any parse error in ``problem``."""
    return EXTRACT_LAYOUT.parse(lines_df.filter(col("line_no") != HEADER_LINE))


def build_file_report(lines_df: DataFrame) -> DataFrame:
    """Report each file's data and bad line counts, first bad line and whether it is loadable."""
    is_data = col("line_no") != HEADER_LINE
    validated_df = EXTRACT_LAYOUT.parse(lines_df).select(
        "file_name",
        is_data.alias("is_data"),
        when(is_data & isnotnull("problem"), col("line_no")).alias("bad_line"),
    )
    return validated_df.groupBy("file_name").agg(
        count_if("is_data").alias("data_lines"),
        count("bad_line").alias("bad_lines"),
        F.min("bad_line").alias("first_bad_line"),
        (count("bad_line") == 0).alias("loadable"),
    )


def validate_extract(
    lines_df: DataFrame, snapshot_date: date, batch_id: int, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the landing rows from valid files and a report of the rejected files."""
    rejected_files = Lookup.of(build_file_report(lines_df).filter("NOT loadable"))
    accepted_df = rejected_files.join_to(
        lines_df, ["file_name"], spread_by=["line_no"], how="left_anti"
    )
    return (
        build_landing_rows(accepted_df, snapshot_date, batch_id, now),
        rejected_files.rows,
    )


def build_landing_rows(
    lines_df: DataFrame, snapshot_date: date, batch_id: int, now: datetime
) -> DataFrame:
    """Parse lines from valid files into landing rows and add the load metadata columns."""
    metadata_columns = {
        "load_batch_id": lit(batch_id).cast("bigint"),
        "loaded_at": timestamp_literal(now),
        "snapshot_date": lit(snapshot_date),
    }
    return parse_data_lines(lines_df).drop("problem").withColumns(metadata_columns)


def land_extract(
    warehouse: Warehouse,
    lines_df: DataFrame,
    snapshot_date: date,
    batch_id: int,
    now: datetime,
    run_id: str,
) -> None:
    """Overwrite the landing table with the accepted rows and record the rejected files.

    This is a no-op if the landing table was already built by ``run_id``.
    """
    if warehouse.table(LANDING).built_from() != run_id:
        landing_df, rejected_df = validate_extract(
            lines_df, snapshot_date, batch_id, now
        )
        if warehouse.table(REJECTED_FILES).built_from() != run_id:
            warehouse.table(REJECTED_FILES).replace(rejected_df, built_from=run_id)
        warehouse.table(LANDING).replace(landing_df, built_from=run_id)
