"""Tests that a neural network trained on blocks of rows can be used for prediction in MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from haulcast.models import learners
from haulcast.models.encoding import ModelInputs
from haulcast.models.learners import NeuralNet
from haulcast.models.training import PROBABILITY, train
from tests.support import roc_auc


def test_large_dataset_is_not_rescanned_after_each_validation(spark, monkeypatch):
    row_counts = []
    original_fit = MultilayerPerceptronClassifier.fit

    def fit_spy(classifier, vectors_df):
        row_counts.append(vectors_df.count())
        return original_fit(classifier, vectors_df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", fit_spy)
    monkeypatch.setattr(learners, "MANY_ROWS", 0)
    df = spark.range(3_000).selectExpr(
        "id",
        "id % 10 AS wear",
        "id % 7 AS age",
        "int(pmod(hash(id), 12) < id % 10) AS failed",
    )
    model = train(
        df, ModelInputs("toy", ["id"], "failed", ["wear", "age"]), NeuralNet()
    )
    predictions = model.predict(df).toPandas()
    assert set(row_counts) == {1}
    assert roc_auc(predictions.failed, predictions[PROBABILITY]) > 0.75
    assert np.abs(
        predictions[PROBABILITY] - predictions.wear / 12
    ).mean() == pytest.approx(0, abs=0.05)
