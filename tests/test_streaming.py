"""Streaming results match batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulcast.clock import DEFAULT_NOW
from haulcast.ingest.jobs import load_csv_extract
from haulcast.oracles import load_oracle_sql
from haulcast.quality.jobs import quality_violations
from haulcast.schemas import LABEL, SNAPSHOT_KEY
from haulcast.sources import tables
from haulcast.sources.changes import get_pending_changes
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming import jobs
from haulcast.streaming import tables as kept
from haulcast.streaming.runner import TriggerConfig, deduplicate_arrow_batches
from haulcast.streaming.verdicts import VerdictWriter
from tests.support import (
    JUNE,
    assert_same_rows,
    make_asset_snapshot,
    at,
    write_source_file,
    create_df,
    roc_auc,
    run_sql,
    sample,
    collect_sorted_rows,
)


@pytest.fixture
def run_roughly(spark, small_dir, tmp_path, warehouse, monkeypatch):
    """Run a streaming job on three shuffled files, injecting failures to force batch replays."""

    def run(job, stream_spec, *static_specs, fail_after=(2,), **options):
        for spec in static_specs:
            write_source_file(tmp_path, spec, sample(small_dir, spec))
        rows = sample(small_dir, stream_spec)
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        for file_index in (0, 1):
            write_source_file(
                tmp_path, stream_spec, rows.take(shuffled_indices[file_index::3])
            )

        original_run_streams = jobs.run_streams
        batch_counter = count(1)

        def inject_failures(stream):
            def store_then_maybe_fail(batch_df, run_id):
                stream.store(batch_df, run_id)
                if next(batch_counter) in fail_after:
                    raise InterruptedError("stopped for the test")

            return replace(stream, store=store_then_maybe_fail)

        def run_with_failures(target, pace, *streams):
            original_run_streams(target, pace, *map(inject_failures, streams))

        options.update(
            warehouse_dir=warehouse.root,
            pace=TriggerConfig(files_per_batch=1, compact_every=2),
        )
        with monkeypatch.context() as patch:
            patch.setattr(jobs, "run_streams", run_with_failures)
            for _ in fail_after:
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    job(spark, str(tmp_path), **options)
        write_source_file(tmp_path, stream_spec, rows.take(shuffled_indices[2::3]))
        return job(spark, str(tmp_path), **options)

    return run


def test_deduplication_window_drops_duplicates_but_keeps_late_rows(
    small_dir, run_roughly
):
    job = jobs.stream_carrier_warnings
    weekly_df = run_roughly(job, tables.SHIPMENTS, copy_horizon="1 day")
    assert_same_rows(weekly_df, run_sql(small_dir, load_oracle_sql(job)))


def test_hot_key_duplicates_are_reduced_before_shuffle(spark):
    skewed_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "if(id % 1000 = 0, id, NULL) AS key"
    )
    keys = collect_sorted_rows(deduplicate_arrow_batches(skewed_df))
    assert set(keys) == set(collect_sorted_rows(skewed_df)) and len(keys) < 40


def test_ingest_keeps_history_and_quarantine_consistent(
    small_dir, run_roughly, warehouse
):
    job = jobs.stream_ingest_snapshots
    result_df = run_roughly(job, tables.LANDING, tables.ASSET_TYPES)
    assert_same_rows(result_df, run_sql(small_dir, load_oracle_sql(job)))
    curated_df = warehouse.table(tables.HISTORY).read()
    assert collect_sorted_rows(curated_df, *SNAPSHOT_KEY) == collect_sorted_rows(
        result_df.where("curated"), *SNAPSHOT_KEY
    )
    quarantine_df = warehouse.table(kept.SNAPSHOT_QUARANTINE).read()
    assert_same_rows(
        quarantine_df, run_sql(small_dir, load_oracle_sql(quality_violations))
    )


def test_late_duplicate_deletes_curated_row(spark, tmp_path, warehouse):
    write_source_file(tmp_path, tables.ASSET_TYPES, [("Tractor", "Road")])
    for expected in ([("a", JUNE)], []):
        data_dir = write_source_file(
            tmp_path, tables.LANDING, [make_asset_snapshot("a")]
        )
        jobs.stream_ingest_snapshots(spark, data_dir, warehouse_dir=warehouse.root)
        assert (
            collect_sorted_rows(warehouse.table(tables.HISTORY).read(), *SNAPSHOT_KEY)
            == expected
        )


def test_every_review_is_counted_or_deferred(small_dir, run_roughly, warehouse):
    job = jobs.stream_review_feedback
    verdicts_df = run_roughly(job, tables.REVIEWS, tables.HISTORY)
    assert_same_rows(verdicts_df, run_sql(small_dir, load_oracle_sql(job)))
    processed_count = sum(verdicts_df.toArrow()["review_count"].to_pylist())
    deferred_count = warehouse.table(kept.DEFERRED_REVIEWS).read().count()
    assert deferred_count and processed_count + deferred_count == len(
        sample(small_dir, tables.REVIEWS)
    )


def test_each_critical_asset_is_alerted_once(spark, small_dir, run_roughly, warehouse):
    job = jobs.stream_critical_alerts
    scored_df = run_roughly(job, tables.LANDING, tables.HISTORY, tables.ASSET_TYPES)
    assert_same_rows(scored_df, job(spark, small_dir))
    alerts = collect_sorted_rows(
        warehouse.table(kept.CRITICAL_ALERTS).read(), *SNAPSHOT_KEY
    )
    assert alerts and alerts == collect_sorted_rows(
        scored_df.where("alerted"), *SNAPSHOT_KEY
    )

    valid_snapshots = run_sql(
        small_dir,
        f"""
        SELECT asset_id, snapshot_date, count(*) AS scored_rows, max({LABEL}) AS {LABEL}
        FROM fleet_health_snapshot SEMI JOIN dim_asset_type USING (asset_type)
        WHERE coalesce(utilization_rate_pct, 0) BETWEEN 0 AND 100
        GROUP BY ALL
        """,
    )
    assert_same_rows(
        scored_df.select(*SNAPSHOT_KEY, "scored_rows"),
        valid_snapshots.drop_columns(LABEL),
    )
    outcomes = scored_df.toPandas().merge(valid_snapshots.to_pandas())
    assert roc_auc(outcomes[LABEL], outcomes.predicted_probability) > 0.75


@pytest.mark.parametrize(
    "job, column, inputs",
    [
        (
            jobs.stream_ingest_snapshots,
            "snapshot_date",
            [tables.LANDING, tables.ASSET_TYPES],
        ),
        (jobs.stream_feature_drift, "snapshot_date", [tables.HISTORY, tables.BASELINE]),
        (
            jobs.stream_score_upsert,
            "snapshot_date",
            [tables.MODEL_OUTPUTS, tables.SCORES],
        ),
        (
            jobs.stream_review_feedback,
            "model_predicted_class",
            [tables.REVIEWS, tables.HISTORY],
        ),
        (jobs.stream_carrier_warnings, "damage_type", [tables.SHIPMENTS]),
        (
            jobs.stream_critical_alerts,
            "snapshot_date",
            [tables.LANDING, tables.HISTORY, tables.ASSET_TYPES],
        ),
    ],
    ids=["ingest", "drift", "scores", "reviews", "carriers", "alerts"],
)
def test_partitioned_source_matches_single_file_source(
    spark, tiny_dir, tmp_path, job, column, inputs
):
    stream_spec, *static_specs = inputs
    for spec in static_specs:
        write_source_file(tmp_path, spec, sample(tiny_dir, spec))
    source_df = spark.read.parquet(f"{tiny_dir}/{stream_spec.name}.parquet")
    source_df.write.partitionBy(column).parquet(
        str(tmp_path / f"{stream_spec.name}.parquet")
    )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, tiny_dir))


def test_single_row_upsert_does_not_rewrite_score_table(spark, tmp_path, warehouse):
    write_source_file(
        tmp_path,
        tables.SCORES,
        [(str(n), "v0", 0.1, 0, "Low", "wear") for n in range(100)],
    )
    for score in (0.9, 0.4):
        model_output = ("7", JUNE, "v1", score, at(f"2026-06-0{10 - int(10 * score)}"))
        data_dir = write_source_file(tmp_path, tables.MODEL_OUTPUTS, [model_output])
        scores_df = jobs.stream_score_upsert(
            spark, data_dir, warehouse_dir=warehouse.root
        )
    assert warehouse.table(tables.SCORES).version() == 1
    assert get_pending_changes(warehouse, tables.SCORES).read().count() == 2
    updated_df = scores_df.where("model_version = 'v1'")
    [score] = collect_sorted_rows(
        updated_df, "asset_id", "risk_tier", "top_contributing_feature"
    )
    assert score == ("7", "High", "wear")


def test_deferred_reviews_are_counted_after_asset_is_curated(
    spark, tmp_path, warehouse
):
    writer = VerdictWriter(
        warehouse,
        write_source_file(tmp_path, tables.HISTORY, [make_asset_snapshot("old")]),
        50,
    )
    writer.store(
        create_df(spark, tables.REVIEWS.columns, [(1, "old"), (2, "new"), (3, None)]),
        "first",
    )
    assert collect_sorted_rows(writer.standing(), "asset_id", "review_count") == [
        ("old", 1)
    ]
    write_source_file(tmp_path, tables.HISTORY, [make_asset_snapshot("new")])
    writer.store(create_df(spark, tables.REVIEWS.columns, [(4, "new")]), "second")
    assert collect_sorted_rows(writer.standing(), "asset_id", "review_count") == [
        ("new", 2),
        ("old", 1),
    ]
    assert warehouse.table(kept.LATEST_VERDICTS).read_run("second").count() == 1
    assert collect_sorted_rows(
        warehouse.table(kept.DEFERRED_REVIEWS).read(), "review_id"
    ) == [(3,)]


def test_load_ingest_and_drift_jobs_share_one_warehouse(spark, tiny_dir, tmp_path):
    for spec in (tables.EXTRACT_LINES, tables.ASSET_TYPES, tables.BASELINE):
        root = write_source_file(tmp_path, spec, sample(tiny_dir, spec))
    for month in (9, 9, 10):
        load_csv_extract(
            spark, root, warehouse_dir=root, now=DEFAULT_NOW.replace(month=month)
        )
    ingested_df = jobs.stream_ingest_snapshots(spark, root, warehouse_dir=root)
    drift_df = jobs.stream_feature_drift(spark, root, warehouse_dir=root)

    curated = Warehouse(spark, root).table(tables.HISTORY).read().toArrow()
    assert (
        len(curated) == ingested_df.where("curated").count() > 0.9 * ingested_df.count()
    )
    write_source_file(tmp_path, tables.HISTORY, curated)
    assert len(set(collect_sorted_rows(drift_df, "snapshot_date"))) == 2
    assert_same_rows(
        drift_df, run_sql(root, load_oracle_sql(jobs.stream_feature_drift))
    )


def test_pipeline_recovers_from_failure_in_each_stage(
    spark, tiny_dir, tmp_path, run_roughly
):
    static_specs = [tables.EXTRACT_LINES, tables.ASSET_TYPES, tables.BASELINE]
    actual_df = run_roughly(
        jobs.stream_extract_to_drift,
        tables.LANDING,
        *static_specs,
        fail_after=(2, 5, 9),
    )

    extract = load_csv_extract(spark, str(tmp_path)).toArrow()
    snapshot_dates = pa.array([DEFAULT_NOW.date()] * len(extract))
    write_source_file(
        tmp_path, tables.LANDING, extract.append_column("snapshot_date", snapshot_dates)
    )
    curated_sql = """
        SELECT * FROM fleet_health_snapshot
        QUALIFY count(*) OVER (PARTITION BY asset_id, snapshot_date) = 1
            AND asset_type IN (SELECT asset_type FROM dim_asset_type)
            AND coalesce(utilization_rate_pct, 0) BETWEEN 0 AND 100
            AND coalesce(brake_wear_pct, 0) BETWEEN 0 AND 100
    """
    pq.write_table(
        run_sql(str(tmp_path), curated_sql), tmp_path / "fleet_health.parquet"
    )
    expected_sql = f"""
        SELECT snapshot_date, feature_name,
            (SELECT count(*) FROM fleet_health_snapshot WHERE snapshot_date = checks.snapshot_date)
                AS landed_rows,
            (SELECT count(*) FROM fleet_health WHERE snapshot_date = checks.snapshot_date)
                AS curated_rows,
            * EXCLUDE (snapshot_date, feature_name)
        FROM ({load_oracle_sql(jobs.stream_feature_drift)}) AS checks
    """
    assert_same_rows(actual_df, run_sql(str(tmp_path), expected_sql))


def test_running_pipeline_removes_deleted_row_from_feature_means(
    spark, tmp_path, warehouse
):
    write_source_file(tmp_path, tables.EXTRACT_LINES, [])
    write_source_file(tmp_path, tables.ASSET_TYPES, [("Tractor", "Road")])
    write_source_file(tmp_path, tables.BASELINE, [("brake_wear_pct", 10.0)])
    landing_rows = [
        make_asset_snapshot("a", brake_wear_pct=10),
        make_asset_snapshot("b", brake_wear_pct=50),
    ]
    write_source_file(tmp_path, tables.LANDING, landing_rows)
    options = {
        "warehouse_dir": warehouse.root,
        "pace": TriggerConfig(interval="1 second"),
    }

    def wait_for_mean(expected_mean: float) -> None:
        deadline = time.monotonic() + 180
        while collect_sorted_rows(
            warehouse.table(kept.SNAPSHOT_DRIFT).read(), "current_mean"
        ) != [(expected_mean,)]:
            assert not pipeline_future.done() and time.monotonic() < deadline
            time.sleep(1)

    with ThreadPoolExecutor() as pool:
        pipeline_future = pool.submit(
            jobs.stream_extract_to_drift, spark, str(tmp_path), **options
        )
        try:
            wait_for_mean(30.0)
            write_source_file(tmp_path, tables.LANDING, [make_asset_snapshot("b")])
            wait_for_mean(10.0)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        pipeline_future.result(), "landed_rows", "curated_rows", "drift_flag"
    ) == [(3, 1, False)]
