"""Structured Streaming jobs. Each returns its output table as of the end of the stream."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from haulcast.clock import DEFAULT_NOW, as_utc
from haulcast.features.engineering import with_row_features
from haulcast.functions.risk import DEFAULT_TIER_THRESHOLDS, TierThresholds
from haulcast.models.fleet import SINGLE_ROW_INPUTS
from haulcast.models.learners import Learner, Logistic
from haulcast.models.registry import ModelRegistry, TrainingRun
from haulcast.models.training import PROBABILITY
from haulcast.monitoring.drift import THRESHOLD_PCT
from haulcast.operators.merge import upsert
from haulcast.quality.rules import (
    INVALID_BRAKE_WEAR,
    ROW_RULES,
    Rule,
    violates_any,
    with_asset_class,
)
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.scoring.scores import as_scores, newest_outputs
from haulcast.shipping.carriers import (
    WarningThresholds,
    get_deliveries,
    compute_weekly_warnings,
)
from haulcast.shipping.outcomes import with_outcomes
from haulcast.sources import tables
from haulcast.sources.changes import (
    append_changes,
    compact_changes,
    get_pending_changes,
)
from haulcast.sources.inputs import (
    read_history,
    read_table,
    read_merge_target,
    stream_table,
    bootstrap_table,
)
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming import tables as kept
from haulcast.streaming.curation import Curator
from haulcast.streaming.drift import DriftMonitor
from haulcast.streaming.landing import ingest_new_files
from haulcast.streaming.runner import (
    TriggerConfig,
    Stream,
    stream_new_rows,
    run_streams,
    deduplicate_stream,
)
from haulcast.streaming.verdicts import VerdictWriter


def stream_ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = ROW_RULES,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate and curate incoming landing rows, and return the validation result for each key.

    If ``data_dir`` is a warehouse, the stream reads changes to its landing table. Each micro-batch
    appends its valid rows. Existing rows are rewritten only when a late-arriving duplicate retracts
    a previously curated row.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bootstrap_table(warehouse, data_dir, tables.HISTORY)
    curator = Curator(warehouse, data_dir, rules)
    if (landing_table := Warehouse(spark, data_dir).table(tables.LANDING)).exists():
        run_streams(warehouse, pace, curator.of_stored_table(landing_table, pace))
    else:
        run_streams(warehouse, pace, curator.of_delivered_files(pace))
    return curator.verdicts()


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_pct: float = THRESHOLD_PCT,
    copy_horizon: str | None = None,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each snapshot's drift checks as its curated rows arrive.

    If ``data_dir`` is a warehouse, the stream reads inserts and deletes from its curated table.
    Source files may contain duplicates, so keys are kept in state, for ``copy_horizon`` if set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    monitor = DriftMonitor(warehouse, data_dir, threshold_pct)
    if (history_table := Warehouse(spark, data_dir).table(tables.HISTORY)).exists():
        run_streams(warehouse, pace, monitor.of_stored_table(history_table, pace))
    else:
        run_streams(warehouse, pace, monitor.of_delivered_files(pace, copy_horizon))
    return monitor.checks()


def stream_extract_to_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = (*ROW_RULES, INVALID_BRAKE_WEAR),
    threshold_pct: float = THRESHOLD_PCT,
    snapshot_date: date | None = None,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run ingestion, curation and drift monitoring as a pipeline of chained streams.

    New extract files are ingested at startup, with ``snapshot_date`` defaulting to the UTC date of
    ``now``. Landing files are ingested as they arrive. Returns row counts and drift checks by date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.lies_in(data_dir):
        bootstrap_table(warehouse, data_dir, tables.HISTORY)
    landing_table = warehouse.table(tables.LANDING)
    history_table = warehouse.table(tables.HISTORY)
    lines = read_table(spark, data_dir, tables.EXTRACT_LINES)
    ingest_new_files(warehouse, lines, snapshot_date or as_utc(now).date(), now)
    for source_table in (landing_table, history_table):
        if not source_table.exists():
            source_table.replace(source_table.read())

    landing_stream = stream_table(spark, data_dir, tables.LANDING, pace.files_per_batch)
    monitor = DriftMonitor(warehouse, data_dir, threshold_pct)
    run_streams(
        warehouse,
        pace,
        Stream("landing", landing_stream, landing_table.append),
        Curator(warehouse, data_dir, rules).of_stored_table(landing_table, pace),
        monitor.of_stored_table(history_table, pace),
    )

    landed_counts, curated_counts = (
        table.read().groupBy("snapshot_date").agg(count("*").alias(count_col))
        for table, count_col in (
            (landing_table, "landed_rows"),
            (history_table, "curated_rows"),
        )
    )
    snapshot_date_col = explode(lit(landing_table.periods()).cast("array<date>"))
    join_keys = ["snapshot_date", "feature_name"]
    return (
        monitor.baseline()
        .withColumn("snapshot_date", snapshot_date_col)
        .join(
            landed_counts.join(curated_counts, "snapshot_date", "left").fillna(0),
            "snapshot_date",
        )
        .select(*join_keys, "landed_rows", "curated_rows", "baseline_mean")
        .join(monitor.checks().drop("baseline_mean"), join_keys, "left")
    )


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = Logistic(),
    model_name: str = "alerts",
    cuts: TierThresholds = DEFAULT_TIER_THRESHOLDS,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming landing rows and raise one alert per Critical asset and snapshot.

    The model is trained on the history the first time ``model_name`` is used and loaded from the
    registry afterwards. It uses only row-level features, so a score does not depend on other rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = with_row_features(read_history(spark, data_dir))
    training_run = TrainingRun(
        model_name, history, SINGLE_ROW_INPUTS, learner, pinned=True
    )
    [(version, model)] = ModelRegistry(warehouse).train_once([training_run]).items()
    scores_table = warehouse.table(kept.ARRIVAL_SCORES)
    alerts_table = warehouse.table(kept.CRITICAL_ALERTS)
    max_probability = F.max(PROBABILITY).alias(PROBABILITY)
    is_critical = col(PROBABILITY) >= cuts.critical

    def score_and_alert(batch_df: DataFrame, run_id: str) -> None:
        enriched = with_asset_class(
            batch_df, read_table(spark, data_dir, tables.ASSET_TYPES)
        )
        scored = model.predict(
            with_row_features(enriched.filter(~violates_any(ROW_RULES)))
        )
        scores_table.append(scored.select(*SNAPSHOT_KEY, PROBABILITY), run_id)
        critical = (
            scores_table.read_run(run_id)
            .filter(is_critical)
            .groupBy(*SNAPSHOT_KEY)
            .agg(max_probability)
        )
        new_alerts = critical.join(
            alerts_table.read(scores_table.periods_of(run_id)),
            SNAPSHOT_KEY,
            "left_anti",
        )
        alerts_table.append(
            new_alerts.withColumn("model_version", lit(version)), run_id
        )

    source = Warehouse(spark, data_dir)
    run_streams(
        warehouse,
        pace,
        stream_new_rows(source, tables.LANDING, "alerts", score_and_alert, pace),
    )
    scores_by_key = (
        scores_table.read()
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("scored_rows"), max_probability)
    )
    return scores_by_key.withColumn("alerted", is_critical)


def stream_score_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: TierThresholds = DEFAULT_TIER_THRESHOLDS,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream of model outputs into the score table.

    Each asset's latest output is kept in state, so out-of-order outputs never overwrite it. Each
    micro-batch appends only changed scores. These are visible to jobs immediately and to catalog
    views after compaction. A published table is also compacted when the stream ends.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    scores_table = bootstrap_table(warehouse, data_dir, tables.SCORES)

    def upsert_scores(latest_outputs: DataFrame, _run_id: str) -> None:
        if (
            get_pending_changes(warehouse, tables.SCORES).version()
            >= pace.compact_every
        ):
            compact_changes(warehouse, tables.SCORES)
        append_changes(warehouse, tables.SCORES, as_scores(latest_outputs, cuts))

    outputs = stream_table(spark, data_dir, tables.MODEL_OUTPUTS, pace.files_per_batch)
    run_streams(
        warehouse,
        pace,
        Stream("scores", newest_outputs(outputs), upsert_scores, "update"),
    )
    if scores_table.is_published():
        compact_changes(warehouse, tables.SCORES)
    return read_merge_target(warehouse, data_dir, tables.SCORES)


def stream_review_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest verdict for each curated asset as reviews arrive.

    Reviews of other assets are deferred and applied as soon as their asset is curated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    writer = VerdictWriter(warehouse, data_dir, pace.compact_every)
    reviews = stream_table(spark, data_dir, tables.REVIEWS, pace.files_per_batch)
    run_streams(warehouse, pace, Stream("reviews", reviews, writer.store))
    writer.catch_up()
    return writer.standing()


def stream_carrier_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: WarningThresholds = WarningThresholds(),
    copy_horizon: str | None = None,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Flag carriers based on their weekly late and damaged deliveries as shipment records arrive.

    Streaming state holds the weekly counts and the seen shipment IDs (for ``copy_horizon`` if set).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    weekly_table = warehouse.table(kept.CARRIER_WEEKS)

    def upsert_weekly_warnings(updates: DataFrame, _run_id: str) -> None:
        weekly_table.replace(
            upsert(weekly_table.read(), updates, ["carrier_name", "week_start"])
        )

    shipments = stream_table(spark, data_dir, tables.SHIPMENTS, pace.files_per_batch)
    deliveries = deduplicate_stream(
        get_deliveries(with_outcomes(shipments)), ["shipment_id"], copy_horizon
    )
    warnings = compute_weekly_warnings(deliveries, limits)
    run_streams(
        warehouse, pace, Stream("carriers", warnings, upsert_weekly_warnings, "update")
    )
    return weekly_table.read()
