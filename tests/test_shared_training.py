"""Tests that models trained on the same data reuse the encoded training set."""

from unittest.mock import Mock

import pytest

from haulcast.models.encoding import ModelInputs
from haulcast.models.learners import BoostedTrees, Logistic
from haulcast.models.registry import ModelRegistry, TrainingRun
from haulcast.models.training import TrainingSet

INPUTS = ModelInputs("toy", ["id"], "failed", ["wear"])
STUMP = BoostedTrees(n_estimators=1, max_depth=1)


@pytest.fixture
def preparing(monkeypatch) -> Mock:
    monkeypatch.setattr(
        TrainingSet, "prepare", prepare_spy := Mock(wraps=TrainingSet.prepare)
    )
    return prepare_spy


def test_each_distinct_dataset_is_encoded_once(spark, warehouse, preparing):
    df = spark.range(300).selectExpr("id", "id % 10 AS wear", "id % 3 AS failed")
    runs = [
        TrainingRun("all", df, INPUTS, STUMP),
        TrainingRun("half", df.filter("id < 150"), INPUTS, STUMP),
        TrainingRun("all", df, INPUTS, Logistic()),
    ]
    models = ModelRegistry(warehouse).train_once(runs)
    train_row_counts = [
        (version, model.train_rows) for version, model in models.items()
    ]
    assert train_row_counts == [
        ("v1_trees", 200),
        ("v2_trees", 100),
        ("v1_logistic", 200),
    ]
    assert preparing.call_count == 2
