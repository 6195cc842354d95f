"""Jobs that load extracts and maintain the master data and the curated history."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from haulcast.clock import DEFAULT_NOW, as_utc
from haulcast.functions.dates import utc_day
from haulcast.ingest import curation, extract, gate
from haulcast.operators.clustering import cluster_by_snapshot
from haulcast.operators.merge import get_rows_to_insert
from haulcast.quality.rules import (
    ROW_RULES,
    Rule,
    log_violations,
    find_violations,
    with_lookup_flags,
)
from haulcast.schemas import LABEL, SNAPSHOT_KEY
from haulcast.session import checkpoint
from haulcast.sources.csv_lines import read_lines
from haulcast.sources.inputs import (
    read_table,
    read_merge_target,
    build_run_id,
    bootstrap_table,
)
from haulcast.sources.tables import (
    ASSET_TYPES,
    EXTRACT_LINES,
    HISTORY,
    LANDING,
    QUARANTINE,
    REVIEWS,
    SCORES,
    SHIPMENTS,
)
from haulcast.sources.warehouse import Warehouse


def import_csv_files(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the ``*.csv`` files in ``data_dir`` as numbered lines for the extract load."""
    table = Warehouse(spark, warehouse_dir).table(EXTRACT_LINES)
    table.replace(read_lines(spark, data_dir))
    return table.read()


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which extract files a load would reject, and the first bad line of each."""
    return extract.build_file_report(read_table(spark, data_dir, EXTRACT_LINES))


def bad_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every malformed extract line with its first parse error, for the sender to fix."""
    parsed_df = extract.parse_data_lines(read_table(spark, data_dir, EXTRACT_LINES))
    # Use a generator: a filter would be pushed down below the split and repeat it for every field.
    parse_error = explode(when(isnotnull("problem"), array("problem")))
    return parsed_df.select("file_name", "line_no", parse_error.alias("problem"))


def load_csv_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    snapshot_date: date | None = None,
    batch_id: int = 1,
) -> DataFrame:
    """Overwrite the landing table with the extract, accepting or rejecting each file as a whole.

    ``snapshot_date`` defaults to the UTC date of ``now``. Rejected files are listed in
    ``monitoring.rejected_extract_files``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines_df = read_table(spark, data_dir, EXTRACT_LINES)
    effective_date = snapshot_date or as_utc(now).date()
    run_id = build_run_id(
        warehouse, data_dir, [EXTRACT_LINES], "load", now, effective_date, batch_id
    )
    extract.land_extract(warehouse, lines_df, effective_date, batch_id, now, run_id)
    return warehouse.table(LANDING).read().drop("snapshot_date")


def seed_asset_types(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert missing standard asset types into the master data, leaving existing rows unchanged."""
    warehouse = Warehouse(spark, warehouse_dir)
    existing_df = read_merge_target(warehouse, data_dir, ASSET_TYPES)
    map_args = [
        lit(text) for pair in curation.STANDARD_ASSET_TYPES.items() for text in pair
    ]
    standard_df = spark.tvf.explode(create_map(*map_args)).toDF(*ASSET_TYPES.columns)
    inserted_df = get_rows_to_insert(
        existing_df, standard_df, ["asset_type"]
    ).withColumn("inserted", lit(True))
    seeded_df = existing_df.withColumn("inserted", lit(False)).unionByName(inserted_df)
    warehouse.table(ASSET_TYPES).replace(seeded_df.drop("inserted"))
    return seeded_df


def curate_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    rules: Sequence[Rule] = ROW_RULES,
) -> DataFrame:
    """Log the landing table's violations, then curate the rows that are not quarantined.

    A violation excludes its asset from that snapshot onward, so reruns at any time are idempotent.
    Returns the curated rows for the snapshot dates in the landing table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing_df = read_table(spark, data_dir, LANDING)
    flagged_df = with_lookup_flags(landing_df, rules, data_dir)
    quarantine_table = bootstrap_table(warehouse, data_dir, QUARANTINE)
    violations_df = find_violations(
        flagged_df, read_table(spark, data_dir, ASSET_TYPES), rules
    )
    log_violations(quarantine_table, violations_df, now)

    dates = curation.snapshot_dates(landing_df)
    history_table = bootstrap_table(warehouse, data_dir, HISTORY)
    curation.write_snapshots(
        history_table,
        curation.unbarred_rows(landing_df, quarantine_table.read()),
        dates,
    )
    return history_table.read(dates)


def curate_shipments(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    rules: Sequence[Rule] = gate.SHIPMENT_RULES,
) -> DataFrame:
    """Validate shipments against ``rules``, quarantine violations and curate the valid rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = gate.curate_source(
        warehouse, data_dir, SHIPMENTS, ["shipment_id"], rules, now
    )
    return (
        validated_df.groupBy(
            "shipment_id", utc_day("shipped_at").alias("ship_date"), "rules"
        )
        .agg(count("*").alias("landed_rows"))
        .selectExpr(
            "shipment_id",
            "ship_date",
            "landed_rows",
            "rules",
            "rules IS NULL AS curated",
        )
    )


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    dates_per_step: int = 12,
    rules: Sequence[Rule] = ROW_RULES,
) -> DataFrame:
    """Backfill the history from landed extracts, oldest first, and return summary totals.

    The valid rows of each landed date overwrite that date in the history. Dates are written in
    batches, and a restarted run skips the batches it has already completed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = bootstrap_table(warehouse, data_dir, HISTORY)
    landing_df = with_lookup_flags(
        read_table(spark, data_dir, LANDING), rules, data_dir
    )
    asset_types_df = read_table(spark, data_dir, ASSET_TYPES)
    run_id = build_run_id(
        warehouse, data_dir, [LANDING, ASSET_TYPES], "backfill", now, *rules
    )
    for dates in batched(curation.snapshot_dates(landing_df), dates_per_step):
        batch_df = landing_df.filter(col("snapshot_date").between(dates[0], dates[-1]))
        valid_df = curation.clean_rows(batch_df, asset_types_df, rules)
        curation.write_snapshots(
            history_table, valid_df, dates, f"{run_id}-{dates[0]}-{dates[-1]}"
        )

    return (
        history_table.read()
        .groupBy("snapshot_date", "asset_type")
        .agg(
            count("*").alias("row_count"),
            count_if(col(LABEL) == 1).alias("failures"),
            F.sum(zeroifnull("active_fault_code_count")).alias("fault_codes"),
        )
    )


def purge_retired_assets(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the history and scores of retired assets that have no reviews.

    Only snapshots containing such an asset are rewritten. Returns the remaining scores, each
    with ``retired`` and the asset's ``history_rows``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history_df, scores_df = (
        read_merge_target(warehouse, data_dir, spec) for spec in (HISTORY, SCORES)
    )
    retained_df = checkpoint(
        curation.retained_assets(history_df, read_table(spark, data_dir, REVIEWS))
    )

    # Delete scores first, so a failure between the two writes leaves no orphaned scores.
    score_table = warehouse.table(SCORES)
    history_table = warehouse.table(HISTORY)
    if not (
        score_table.exists()
        and scores_df.join(retained_df, "asset_id", "anti").isEmpty()
    ):
        score_table.replace(scores_df.join(retained_df, "asset_id", "semi"))
    keys_df = history_df.select(*SNAPSHOT_KEY).distinct()
    if history_table.exists():
        purged_keys_df = checkpoint(keys_df.join(retained_df, "asset_id", "anti"))
        history_table.withdraw(purged_keys_df, curation.snapshot_dates(purged_keys_df))
    else:
        remaining_df = curation.rows_with_keys(
            history_df, keys_df.join(retained_df, "asset_id", "semi")
        )
        history_table.replace(cluster_by_snapshot(remaining_df))
    return read_merge_target(warehouse, data_dir, SCORES).join(retained_df, "asset_id")
