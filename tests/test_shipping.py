"""Tests for shipment predictions and routing."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from haulcast.shipping import jobs
from haulcast.shipping.jobs import DEFAULT_CUTOFF
from haulcast.sources.tables import SHIPMENTS
from tests.support import (
    assert_same_rows,
    at,
    write_source_file,
    roc_auc,
    sample,
    collect_sorted_rows,
)

OUTCOME_COLUMNS = [
    "delivered_at",
    "segments",
    "billed_cost_usd",
    "damage_type",
    "claim_note",
]


@pytest.fixture(scope="module")
def shipments(large_dir):
    pdf = sample(large_dir, SHIPMENTS).to_pandas().drop_duplicates("shipment_id")
    return pdf.assign(
        hours=(pdf.delivered_at - pdf.shipped_at).dt.total_seconds() / 3600
    )


def test_transit_quantiles_are_calibrated_and_beat_global_baseline(
    spark, large_dir, shipments
):
    quantiles_pdf = jobs.transit_quantile_forecast(spark, large_dir).toPandas()
    assert len(quantiles_pdf) == (shipments.shipped_at >= DEFAULT_CUTOFF).sum()
    assert quantiles_pdf.eval("0 <= p10_hours <= p50_hours <= p90_hours").all()

    labelled_pdf = quantiles_pdf.dropna()
    train_hours = shipments.hours[
        (shipments.delivered_at < DEFAULT_CUTOFF) & (shipments.hours >= 0)
    ]

    def pinball_loss(percentile: int, forecast) -> float:
        error = labelled_pdf.actual_hours - forecast
        return np.maximum(percentile * error, (percentile - 100) * error).sum()

    assert (
        0.72 < labelled_pdf.eval("p10_hours <= actual_hours <= p90_hours").mean() < 0.88
    )
    loss = sum(pinball_loss(p, labelled_pdf[f"p{p}_hours"]) for p in (10, 50, 90))
    assert loss < 0.5 * sum(
        pinball_loss(p, np.percentile(train_hours, p)) for p in (10, 50, 90)
    )


def test_late_probabilities_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    labelled_pdf = (
        jobs.sla_compliance_forecast(spark, large_dir)
        .toPandas()
        .dropna(subset="was_late")
    )
    assert roc_auc(labelled_pdf.was_late, labelled_pdf.late_probability) > 0.75
    assert labelled_pdf.late_probability.mean() == pytest.approx(
        labelled_pdf.was_late.mean(), abs=0.05
    )


def test_damage_probabilities_meet_auc_threshold_and_set_sort_priority(
    spark, large_dir
):
    scores_pdf = jobs.damage_risk_scores(spark, large_dir).toPandas()
    assert roc_auc(scores_pdf.was_damaged, scores_pdf.damage_probability) > 0.75
    sorted_pdf = scores_pdf.sort_values(
        ["damage_probability", "shipment_id"], ascending=[False, True]
    )
    expected_ranks = (
        sorted_pdf.groupby(["origin_hub", "ship_date"], dropna=False).cumcount() + 1
    )
    assert sorted_pdf.sort_priority.tolist() == expected_ranks.tolist()


@pytest.mark.parametrize(
    "job, outcome",
    [
        (jobs.transit_quantile_forecast, "actual_hours"),
        (jobs.sla_compliance_forecast, "was_late"),
        (jobs.damage_risk_scores, "was_damaged"),
    ],
)
def test_post_dispatch_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, outcome
):
    table = sample(small_dir, SHIPMENTS)
    masked_rows = [
        (
            {**row, **dict.fromkeys(OUTCOME_COLUMNS)}
            if row["shipped_at"] >= DEFAULT_CUTOFF
            else row
        )
        for row in reversed(table.to_pylist())
    ]
    masked_dir = write_source_file(
        tmp_path, SHIPMENTS, pa.Table.from_pylist(masked_rows, table.schema)
    )
    assert_same_rows(
        job(spark, masked_dir).drop(outcome), job(spark, small_dir).drop(outcome)
    )


def test_forecast_falls_back_to_promised_transit_time_without_history(spark, tmp_path):
    rows = [
        {
            "shipment_id": 1,
            "shipped_at": at("2026-07-02"),
            "promised_at": at("2026-07-02 10:00"),
        },
        {"shipment_id": 2, "shipped_at": at("2026-07-02")},
    ]
    quantiles_df = jobs.transit_quantile_forecast(
        spark, write_source_file(tmp_path, SHIPMENTS, rows)
    )
    assert_same_rows(
        quantiles_df, [(1, None, 10.0, 10.0, 10.0), (2, None, 0.0, 0.0, 0.0)]
    )


def test_fastest_routes_match_floyd_warshall(spark, small_dir):
    minutes_by_edge = defaultdict(list)
    shipments_by_id = {
        row["shipment_id"]: row for row in sample(small_dir, SHIPMENTS).to_pylist()
    }
    for row in shipments_by_id.values():
        for segment in row["segments"] or []:
            edge = (segment["from_hub"], segment["to_hub"])
            if None not in edge and (segment["travel_minutes"] or 0) > 0:
                minutes_by_edge[edge].append(segment["travel_minutes"])
    shortest = {
        edge: (sorted(durations)[math.ceil(9 * len(durations) / 10) - 1], 1)
        for edge, durations in minutes_by_edge.items()
    }
    for via, start, end in product(
        {hub for edge in minutes_by_edge for hub in edge}, repeat=3
    ):
        if (start, via) in shortest and (via, end) in shortest:
            candidate = tuple(map(sum, zip(shortest[start, via], shortest[via, end])))
            shortest[start, end] = min(candidate, shortest.get((start, end), candidate))
    expected = [(*pair, *path) for pair, path in shortest.items() if pair[0] != pair[1]]
    assert_same_rows(jobs.fastest_routes(spark, small_dir), expected)


def test_low_volume_high_variance_carrier_gets_wider_prediction_interval(
    spark, tmp_path
):
    def make_shipment(shipment_id: int, ship_date: str, carrier: str) -> dict:
        hours = 24 + (shipment_id % 41 - 20) * (0.8 if carrier == "erratic" else 0.05)
        timestamps = {
            "shipped_at": at(ship_date),
            "delivered_at": at(ship_date) + timedelta(hours=hours),
        }
        return {"shipment_id": shipment_id, "carrier_name": carrier, **timestamps}

    carriers = ["erratic", *(f"steady {number}" for number in range(99))]
    train_rows = [
        make_shipment(n, "2026-05-01", carriers[n % 100]) for n in range(10_000)
    ]
    test_rows = [make_shipment(10_000 + n, "2026-08-01", carriers[n]) for n in range(2)]
    quantiles_df = jobs.transit_quantile_forecast(
        spark, write_source_file(tmp_path, SHIPMENTS, train_rows + test_rows)
    )
    erratic_width, steady_width = (
        p90 - p10 for _, _, p10, _, p90 in collect_sorted_rows(quantiles_df)
    )
    assert erratic_width > 15 and steady_width < 3
