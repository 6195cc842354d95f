"""Tests for failure models: accuracy on unseen assets, data leakage and persistence."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from haulcast.clock import DEFAULT_NOW
from haulcast.features.jobs import random_holdout
from haulcast.models.encoding import ModelInputs
from haulcast.models.learners import (
    VALIDATED_TREES,
    BoostedTrees,
    Logistic,
    create_learner,
)
from haulcast.models.registry import ModelRegistry, TrainingRun
from haulcast.models.training import PROBABILITY, TrainingSet, train
from haulcast.reviews.jobs import apply_review_overrides
from haulcast.schemas import LABEL, MEASURES, SNAPSHOT_KEY
from haulcast.scoring.jobs import score_fleet, top_contributing_feature
from haulcast.sources.tables import ASSET_TYPES, HISTORY, MODEL_CARDS, SCORES
from haulcast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    is_held_out,
    roc_auc,
    sample,
    collect_sorted_rows,
)

# Small models are enough: the logic under test does not depend on the number of trees.
SMALL_ENSEMBLE = BoostedTrees(n_estimators=4, max_depth=3, learning_rate=0.5)
STUMP = BoostedTrees(n_estimators=1, max_depth=1)
TOY_INPUTS = ModelInputs("toy", ["id"], "failed", ["wear", "unused"], ["kind"])


@pytest.fixture(scope="module")
def history(small_dir):
    history_pdf = sample(small_dir, HISTORY).to_pandas().drop_duplicates(SNAPSHOT_KEY)
    return history_pdf.assign(held_out=history_pdf.asset_id.map(is_held_out))


@pytest.fixture(scope="module")
def labelled(history):
    return history[history[LABEL].isin([0, 1])]


@pytest.fixture(scope="module")
def toy_rows(spark):
    categories = ["it's", "back\\slash", "${env:HOME}", None]
    rows = [
        (n, int(n % 10 + n % 4 > 8), n % 10, None, categories[n % 4])
        for n in range(400)
    ]
    return create_df(
        spark, "id int, failed int, wear int, unused double, kind string", rows
    )


@pytest.fixture(scope="module")
def newton_fit(labelled):
    """Fit the attribution regression with Newton's method; return its standardizer and weights."""
    measures = labelled[MEASURES].astype(float)

    def standardize(pdf):
        return (
            ((pdf[MEASURES].astype(float) - measures.mean()) / measures.std())
            .fillna(0)
            .values
        )

    design = np.c_[standardize(labelled), np.ones(len(labelled))]
    penalty = np.diag([1.0] * len(MEASURES) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labelled[LABEL].values) + penalty @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + penalty, gradient
        )
    return standardize, weights


def test_create_learner_uses_tree_defaults_and_rejects_unknown_algorithm():
    learner = create_learner("trees")
    assert (learner.n_estimators, learner.max_depth, learner.learning_rate) == (
        300,
        6,
        0.05,
    )
    assert (learner.subsample, learner.colsample) == (0.8, 0.8)
    with pytest.raises(ValueError, match="Unknown algorithm"):
        create_learner("forest")


def test_non_convergence_is_logged(toy_rows, caplog):
    train(toy_rows, TOY_INPUTS, Logistic(max_iterations=2))
    assert "not converged after 2 steps" in caplog.text


def test_boosting_stops_early_when_validation_plateaus(spark):
    noisy_df = spark.range(3_000).selectExpr(
        "id", "id % 10 AS wear", "int(pmod(hash(id), 20) < id % 10) AS failed"
    )
    model = train(
        noisy_df, ModelInputs("toy", ["id"], "failed", ["wear"]), VALIDATED_TREES
    )
    assert model.pipeline.stages[0].getNumTrees < 30 < VALIDATED_TREES.n_estimators


@pytest.mark.parametrize(
    "learner", [SMALL_ENSEMBLE, Logistic()], ids=lambda x: x.family
)
def test_model_learns_from_high_cardinality_category(spark, as_if_large, learner):
    df = spark.range(12_000).selectExpr(
        "id",
        "id % 7 AS wear",
        "concat('depot ', id % 500) AS depot",
        "pmod(hash(id % 500), 2) AS failed",
    )
    inputs = ModelInputs("toy", ["id"], "failed", ["wear"], ["depot"])
    registry = ModelRegistry(Warehouse(spark))
    version = registry.save(train(df.where("id < 10000"), inputs, learner), "run")
    predictions = registry.load(version).predict(df.where("id >= 10000")).toPandas()
    assert roc_auc(predictions.failed, predictions[PROBABILITY]) > 0.95


def test_target_encoding_does_not_leak_own_label(spark):
    df = spark.range(200).selectExpr(
        "id", "string(id) AS serial", "int(id % 2) AS failed"
    )
    training_set = TrainingSet.prepare(
        df, ModelInputs("toy", ["id"], "failed", [], ["serial"])
    )
    assert {row.features[0] for row in training_set.examples.vectors.collect()} == {0.0}


def test_saved_model_is_reused_only_for_same_data_unless_pinned(toy_rows, warehouse):
    def get_or_train_version(df, **options):
        run = TrainingRun("same run", df, TOY_INPUTS, STUMP, **options)
        [version] = ModelRegistry(warehouse).train_once([run])
        return version

    corrected_df = toy_rows.withColumn("wear", expr("if(id = 5, 9, wear)"))
    assert (
        get_or_train_version(toy_rows)
        == get_or_train_version(toy_rows.repartition(3))
        == "v1_trees"
    )
    assert get_or_train_version(corrected_df, pinned=True) == "v1_trees"
    assert get_or_train_version(corrected_df) == "v2_trees"


@pytest.mark.parametrize(
    "learner", [SMALL_ENSEMBLE, Logistic()], ids=lambda x: x.family
)
def test_reloaded_model_matches_original_predictions(spark, toy_rows, learner):
    model = train(toy_rows, TOY_INPUTS, learner)
    registry = ModelRegistry(Warehouse(spark))
    assert [registry.save(model, run) for run in ("a", "a")] == [
        f"v1_{learner.family}"
    ] * 2
    reloaded = registry.load(f"v1_{learner.family}")

    unseen_values = {"wear": lit(None), "kind": lit("new"), "unused": lit(1.0)}
    df = toy_rows.unionByName(toy_rows.withColumns(unseen_values))
    assert reloaded.learner == learner
    assert_same_rows(reloaded.predict(df), model.predict(df))
    assert reloaded.predict(df).where(col(PROBABILITY).between(0, 1)).count() == 800


@pytest.mark.parametrize("kept", ["failed = 0", "false"])
def test_single_class_or_empty_data_yields_constant_model(spark, toy_rows, kept):
    registry = ModelRegistry(Warehouse(spark))
    version = registry.save(train(toy_rows.where(kept), TOY_INPUTS, Logistic()), "run")
    assert set(
        collect_sorted_rows(registry.load(version).predict(toy_rows), PROBABILITY)
    ) == {(0.0,)}


def test_top_feature_matches_reference_and_preserves_other_columns(
    spark, small_dir, history, newton_fit, tmp_path
):
    standardize, weights = newton_fit
    latest_pdf = history[
        history.snapshot_date == history.snapshot_date.max()
    ].sort_values("asset_id")
    attributions = collect_sorted_rows(
        top_contributing_feature(spark, small_dir, warehouse_dir=str(tmp_path))
    )
    assert len(attributions) == len(latest_pdf)
    for (_, feature, contribution, _), expected_contributions in zip(
        attributions, standardize(latest_pdf) * weights[:-1]
    ):
        assert contribution == pytest.approx(max(expected_contributions), abs=5e-3)
        assert contribution == pytest.approx(
            expected_contributions[MEASURES.index(feature)], abs=5e-3
        )

    top_features = {
        asset_id: feature
        for asset_id, feature, _, has_score in attributions
        if has_score
    }
    scores = collect_sorted_rows(sample(small_dir, SCORES))
    expected = [(*row[:5], top_features.get(row[0], row[5]), row[6]) for row in scores]
    assert_same_rows(Warehouse(spark, str(tmp_path)).table(SCORES).read(), expected)


def test_scoring_upserts_current_assets_and_is_reproducible_by_version(
    spark, small_dir, history, tmp_path
):
    scores_df = score_fleet(
        spark, small_dir, learner=SMALL_ENSEMBLE, warehouse_dir=str(tmp_path)
    )
    latest_pdf = history[history.snapshot_date == history.snapshot_date.max()]
    before = {row[0]: row for row in collect_sorted_rows(sample(small_dir, SCORES))}
    after = {row[0]: row for row in collect_sorted_rows(scores_df)}
    scored_ids = set(latest_pdf.asset_id)
    assert after.keys() == before.keys() | scored_ids
    for asset_id, row in after.items():
        previous_feature = before[asset_id][5] if asset_id in before else None
        upserted_row = (asset_id, "v1_trees", *row[2:5], previous_feature, DEFAULT_NOW)
        assert row == (upserted_row if asset_id in scored_ids else before[asset_id])
    assert (
        roc_auc(latest_pdf[LABEL], latest_pdf.asset_id.map(lambda x: after[x][2]))
        > 0.70
    )

    rerun_df = score_fleet(
        spark, small_dir, version="v1_trees", warehouse_dir=str(tmp_path)
    )
    assert_same_rows(rerun_df, scores_df)
