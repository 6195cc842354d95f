"""Encoding wide rows produces exact scaling statistics and an efficient query plan."""

import statistics
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from haulcast.models import encoding, learners
from haulcast.models.encoding import Encoder, ModelInputs
from haulcast.models.learners import BoostedTrees, Logistic
from haulcast.models.training import PROBABILITY, train
from haulcast.session import METHOD_LIMIT_SETTING
from tests.support import get_physical_plan

NUMERIC_COLUMNS = [f"measure_{i}" for i in range(1, 41)]
WIDE_INPUTS = ModelInputs("wide", ["id"], "failed", NUMERIC_COLUMNS, ["kind"])


@pytest.fixture(scope="module")
def rows(spark):
    measure_exprs = [
        f"nullif(id * {multiplier}, 0) AS {name}"
        for multiplier, name in enumerate(NUMERIC_COLUMNS, 1)
    ]
    return spark.range(50).selectExpr(
        "id", "id % 2 AS failed", "string(id % 3) AS kind", *measure_exprs
    )


def test_learns_mean_and_stddev_per_numeric_column(rows):
    scales = Encoder.learn(rows, WIDE_INPUTS).statistics.scales
    for multiplier, name in enumerate(NUMERIC_COLUMNS, 1):
        assert scales[name] == pytest.approx(
            (25 * multiplier, statistics.stdev(range(1, 50)) * multiplier)
        )


def test_packs_numeric_columns_before_joins_and_limits_codegen_method_size(spark, rows):
    encoded_df = Encoder.learn(rows, WIDE_INPUTS).encode(rows).select("features")
    assert (
        "measure_"
        not in get_physical_plan(encoded_df).rpartition("BroadcastHashJoin")[2]
    )
    assert int(spark.conf.get(METHOD_LIMIT_SETTING)) <= 8_000


@pytest.mark.parametrize(("clip", "out_of_fold"), [(1.0, True), (None, False)])
def test_batched_encoding_produces_same_vectors_without_join(
    rows, monkeypatch, clip, out_of_fold
):
    rows = rows.withColumns({"measure_2": lit(7), "site": expr("nullif(id % 4, 0)")})
    inputs = replace(WIDE_INPUTS, categories=["kind", "site"], clip=clip)
    encoder = Encoder.learn(rows.filter("kind != '2'"), inputs)
    edge_case_df = rows.withColumn(
        "measure_1", expr("double(array('NaN', '-inf', '3', NULL)[id % 4])")
    )

    def collect_vectors() -> list[bytes]:
        return [
            row.features.values.tobytes()
            for row in encoder.encode(edge_case_df, out_of_fold).collect()
        ]

    join_based_vectors = collect_vectors()
    monkeypatch.setattr(encoding, "BATCHED_FROM_ROWS", 0)
    assert collect_vectors() == join_based_vectors
    assert "Join" not in get_physical_plan(encoder.encode(edge_case_df, out_of_fold))


@pytest.mark.parametrize(
    "learner", [Logistic(), BoostedTrees(2, max_depth=1, min_leaf_rows=2)]
)
def test_batched_encoding_produces_same_predictions(rows, monkeypatch, learner):
    def train_and_predict() -> list[float]:
        model = train(rows, replace(WIDE_INPUTS, numbers=NUMERIC_COLUMNS[:1]), learner)
        return [row[PROBABILITY] for row in model.predict(rows).collect()]

    monkeypatch.setattr(learners, "MANY_ROWS", 0)
    join_based_probabilities = train_and_predict()
    monkeypatch.setattr(encoding, "BATCHED_FROM_ROWS", 0)
    assert train_and_predict() == pytest.approx(join_based_probabilities, abs=1e-9)
