"""Tests for features, sampling and sketches that have no SQL reference result."""

import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from haulcast.features import jobs
from haulcast.features.engineering import with_z_score
from haulcast.monitoring import jobs as monitoring
from haulcast.monitoring.profiles import estimate_depot_sizes
from haulcast.quality.jobs import row_fingerprints
from haulcast.schemas import CATEGORIES, LABEL, MEASURES, SNAPSHOT_KEY, SOURCE_COLUMNS
from haulcast.shipping.jobs import approx_route_percentiles
from haulcast.sources.tables import HISTORY, LANDING, SHIPMENTS
from tests.support import (
    assert_same_rows,
    write_source_file,
    create_df,
    is_held_out,
    sample,
    collect_sorted_rows,
)


def load_deduplicated_history(data_dir: str) -> pd.DataFrame:
    history_df = sample(data_dir, HISTORY).to_pandas().drop_duplicates(SNAPSHOT_KEY)
    return history_df.astype(dict.fromkeys(MEASURES, float))


def assert_within_one_percent_of_rank(
    values: pd.Series, estimates: list[float]
) -> None:
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
        assert (values < estimate - 1e-9).sum() <= (quantile + 0.01) * len(values) + 1
        assert (values <= estimate + 1e-9).sum() >= (quantile - 0.01) * len(values) - 1


def test_z_score_is_null_for_constant_or_single_row_cohort(spark):
    cohorts = {"spread": [1, 2, 3, None], "constant": [4, 4], "single": [7]}
    rows = [
        (f"{cohort}{i}", cohort, value)
        for cohort in cohorts
        for i, value in enumerate(cohorts[cohort])
    ]
    assets_df = create_df(spark, "asset_id string, kind string, faults int", rows)
    scores = collect_sorted_rows(
        with_z_score(assets_df, "faults", ["kind"], "z").dropna(), "faults", "z"
    )
    assert scores == [(1, Decimal(-1)), (2, Decimal(0)), (3, Decimal(1))]


def test_preprocessing_is_fitted_on_training_rows_only(spark, small_dir):
    labelled_df = (
        load_deduplicated_history(small_dir)
        .query(f"{LABEL} in (0, 1)")
        .astype({LABEL: int})
    )
    expected_df = labelled_df[[*SNAPSHOT_KEY, LABEL]].assign(
        held_out=labelled_df.asset_id.map(is_held_out)
    )
    train_df = labelled_df[~expected_df.held_out]
    for name in MEASURES:
        expected_df[name] = labelled_df[name].fillna(train_df[name].mean())
    for name in CATEGORIES:
        codes = {
            value: code
            for code, value in enumerate(sorted(set(train_df[name].dropna())), 1)
        }
        expected_df[f"{name}_code"] = labelled_df[name].map(codes).fillna(0).astype(int)

    prepared_df = jobs.prepare_model_input(spark, small_dir)
    assert prepared_df.columns == list(expected_df.columns)
    assert_same_rows(prepared_df, list(expected_df.itertuples(index=False)))


def test_holdout_is_balanced_and_ignores_row_order_and_duplicates(
    spark, small_dir, tmp_path
):
    split_df = jobs.random_holdout(spark, small_dir)
    pandas_df = split_df.toPandas()
    for column in ("snapshot_date", "asset_type", LABEL):
        for _, is_test in pandas_df.groupby(column, dropna=False).is_test:
            assert abs(is_test.sum() - 0.15 * len(is_test)) <= 2 + 1.8 * math.sqrt(
                len(is_test)
            )

    history = sample(small_dir, HISTORY)
    write_source_file(tmp_path, HISTORY, history.sort_by("region"))
    reordered_dir = write_source_file(tmp_path, HISTORY, history.slice(0, 500))
    assert_same_rows(jobs.random_holdout(spark, reordered_dir), split_df)
    assert collect_sorted_rows(
        jobs.random_holdout(spark, small_dir, seed=1)
    ) != collect_sorted_rows(split_df)


def test_one_fingerprint_per_distinct_source_row(spark, small_dir):
    landing_rows = collect_sorted_rows(sample(small_dir, LANDING), *SOURCE_COLUMNS)
    fingerprints = collect_sorted_rows(
        row_fingerprints(spark, small_dir), "fingerprint"
    )
    assert len(fingerprints) == len(landing_rows)
    assert len(set(fingerprints)) == len(set(landing_rows)) < len(landing_rows)


def test_approximate_quintiles_are_within_one_percent(spark, large_dir):
    quintiles_df = jobs.approx_recency_quintiles(spark, large_dir).toArrow().to_pandas()
    assert len(quintiles_df) == len(load_deduplicated_history(large_dir))
    quintiles_df["order"] = -quintiles_df.days_since_last_maintenance.astype(
        float
    ).fillna(math.inf)
    for _, snapshot_df in quintiles_df.groupby("snapshot_date"):
        min_pct_rank = (snapshot_df.order.rank(method="min") - 1) / len(snapshot_df)
        max_pct_rank = snapshot_df.order.rank(method="max") / len(snapshot_df)
        assert (min_pct_rank <= snapshot_df.quintile / 5 + 0.01).all()
        assert (max_pct_rank >= (snapshot_df.quintile - 1) / 5 - 0.01).all()
        assert snapshot_df.sort_values("order").quintile.is_monotonic_increasing


def test_feature_percentiles_are_within_one_percent(spark, large_dir):
    groups = dict(
        list(
            load_deduplicated_history(large_dir).groupby(
                ["snapshot_date", "asset_type"]
            )
        )
    )
    profile = collect_sorted_rows(
        monitoring.approx_feature_percentiles(spark, large_dir)
    )
    assert len(profile) == len(groups) * len(MEASURES)
    for snapshot_date, asset_type, feature, count, *estimates in profile:
        values = groups[snapshot_date, asset_type][feature].dropna()
        assert count == len(values)
        if count:
            assert_within_one_percent_of_rank(values, estimates)
        else:
            assert estimates == [None] * 3


def test_route_percentiles_are_within_one_percent(spark, small_dir):
    shipments_df = (
        sample(small_dir, SHIPMENTS).to_pandas().drop_duplicates("shipment_id")
    )
    shipments_df["hours"] = (
        shipments_df.delivered_at - shipments_df.shipped_at
    ).dt.total_seconds() / 3600
    group_key = ["origin_hub", "destination_hub", "carrier_name"]
    delivered_df = shipments_df.query("hours >= 0").fillna(
        dict.fromkeys(group_key, "?")
    )
    groups = dict(list(delivered_df.groupby(group_key).hours))
    profile = collect_sorted_rows(
        approx_route_percentiles(spark, small_dir).fillna("?")
    )
    assert len(profile) == len(groups)
    for origin, destination, carrier, count, *estimates in profile:
        assert count == len(groups[origin, destination, carrier])
        assert_within_one_percent_of_rank(
            groups[origin, destination, carrier], estimates
        )


def test_fleet_sizes_of_small_depots_are_exact(spark, small_dir):
    history_df = load_deduplicated_history(small_dir).fillna({"depot_location": "?"})
    expected = [
        (
            depot,
            depot_df.snapshot_date.min(),
            depot_df.snapshot_date.max(),
            depot_df.asset_id.nunique(),
            depot_df.asset_id[depot_df[LABEL] == 1].nunique(),
        )
        for depot, depot_df in history_df.groupby("depot_location")
    ]
    assert_same_rows(
        monitoring.approx_fleet_size(spark, small_dir).fillna("?"), expected
    )


def test_large_depot_estimate_is_accurate_and_ignores_partitioning_and_duplicates(
    spark,
):
    def estimate_fleet_size(num_rows: int, num_partitions: int) -> tuple[int, int]:
        history_df = spark.range(0, num_rows, 1, num_partitions).select(
            (col("id") % 200_000).cast("string").alias("asset_id"),
            lit("depot").alias("depot_location"),
            lit("2026-06-01").cast("date").alias("snapshot_date"),
            (col("id") % 2).alias(LABEL),
        )
        return collect_sorted_rows(
            estimate_depot_sizes(history_df), "assets", "failed_assets"
        )[0]

    baseline = estimate_fleet_size(200_000, num_partitions=1)
    assert baseline == pytest.approx((200_000, 100_000), rel=0.03)
    assert estimate_fleet_size(500_000, num_partitions=7) == baseline
