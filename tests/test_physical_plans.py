"""Tests for the physical plan properties needed to scale to large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from haulcast.demand import forecast
from haulcast.demand.jobs import (
    demand_forecast_backtest,
    demand_training_features,
    safety_stock_triggers,
)
from haulcast.features.jobs import temporal_split
from haulcast.ingest.jobs import curate_snapshots
from haulcast.monitoring.jobs import drift_by_cohort
from haulcast.operators.clustering import ROWS_PER_TASK_SETTING
from haulcast.reports.jobs import model_quality_backtest, sample_scores
from haulcast.shipping.jobs import best_carrier_per_route, carrier_scorecard
from haulcast.sources.inputs import read_postings
from haulcast.sources.tables import DEMAND
from tests.support import get_physical_plan, session_settings


@pytest.mark.parametrize("job", [temporal_split, carrier_scorecard])
def test_duplicates_are_dropped_before_shuffle(spark, tiny_dir, job):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(job(spark, tiny_dir)), re.MULTILINE
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job, widest_scan",
    [(temporal_split, 3), (model_quality_backtest, 3), (best_carrier_per_route, 7)],
)
def test_scans_prune_unused_columns(spark, tiny_dir, job, widest_scan):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, tiny_dir))
    )
    assert max(schema.count(":") for schema in schemas) == widest_scan


def test_date_filters_are_pushed_down(spark, tiny_dir):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(drift_by_cohort(spark, tiny_dir))
    )
    assert "EqualTo(snapshot_date" in pushed_filters


def test_top_n_avoids_global_sort(spark, tiny_dir):
    plan = get_physical_plan(sample_scores(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_curate_snapshots_writes_one_file_per_date(spark, tiny_dir, as_if_large):
    curated_df = curate_snapshots(spark, tiny_dir)
    assert (
        len(curated_df.inputFiles())
        == curated_df.select("snapshot_date").distinct().count()
    )


def test_posting_partitions_scale_with_row_count(spark, tmp_path):
    write_postings(spark, tmp_path, series=4_000)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        postings_df = read_postings(spark, str(tmp_path))
    assert postings_df.count() == 8_000
    assert get_max_partition_size(postings_df) <= 80


def test_gap_filled_partitions_scale_with_row_count(spark, tmp_path):
    write_postings(spark, tmp_path, series=2_000)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "10000"}):
        features_df = demand_training_features(spark, str(tmp_path))
    assert features_df.count() == 400_000
    assert get_max_partition_size(features_df) <= 20_000


def test_daily_aggregation_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch
):
    write_postings(spark, tmp_path, series=1_000)
    monkeypatch.setattr(
        forecast, "_examples", examples_spy := Mock(wraps=forecast._examples)
    )
    settings = {ROWS_PER_TASK_SETTING: "1000", "spark.sql.shuffle.partitions": "1"}
    with session_settings(spark, settings):
        assert demand_forecast_backtest(spark, str(tmp_path)).count() == 3_000
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    daily_df, _ = examples_spy.call_args.args
    assert get_max_partition_size(daily_df) <= 400


def test_stock_level_partitions_scale_with_row_count(spark, tmp_path):
    write_postings(spark, tmp_path, series=1_000)
    settings = {ROWS_PER_TASK_SETTING: "1000", "spark.sql.shuffle.partitions": "1"}
    with session_settings(spark, settings):
        stock_levels_df = safety_stock_triggers(spark, str(tmp_path))
    assert stock_levels_df.count() == 1_000
    assert len(stock_levels_df.inputFiles()) == 4


def write_postings(spark, data_dir, series: int) -> None:
    """Write two postings per series, 199 days apart, plus a duplicate of each."""
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in DEMAND.columns.items()
    }
    overrides = {
        "posting_id": expr("id div 2"),
        "sku_id": expr("id div 4"),
        "center_name": lit("North"),
        "demand_date": expr("date_add(DATE '2026-01-01', int(id div 2 % 2 * 199))"),
    }
    df = spark.range(4 * series).withColumns(null_columns | overrides).drop("id")
    df.write.parquet(str(data_dir / f"{DEMAND.name}.parquet"))


def get_max_partition_size(df) -> int:
    pdf = df.withColumn("task", spark_partition_id()).toPandas()
    return pdf.task.value_counts().max()
