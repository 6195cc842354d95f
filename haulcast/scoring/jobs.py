"""Jobs that score assets and maintain the score table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulcast.clock import DEFAULT_NOW, run_id
from haulcast.features.engineering import V1
from haulcast.functions.dates import timestamp_literal
from haulcast.functions.risk import DEFAULT_TIER_THRESHOLDS, TierThresholds, risk_tier
from haulcast.models.approval import version_in_force
from haulcast.models.explanation import fit_explainer, top_contributions
from haulcast.models.fleet import FLEET_INPUTS, read_features
from haulcast.models.learners import VALIDATED_TREES, Learner
from haulcast.models.registry import ModelRegistry, TrainingRun
from haulcast.operators.merge import upsert
from haulcast.scoring.scores import model_outputs, newest_outputs, store_scores
from haulcast.session import checkpoint
from haulcast.sources.inputs import (
    read_current_assets,
    read_history,
    read_table,
    read_merge_target,
)
from haulcast.sources.tables import ASSET_TYPES, MODEL_OUTPUTS, SCORES
from haulcast.sources.warehouse import Warehouse


def score_fleet(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    learner: Learner = VALIDATED_TREES,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Score every asset in the latest snapshot with a saved model and upsert the scores.

    ``version`` defaults to the active approved version. If there is none, ``learner`` is first
    trained on the earlier snapshots and the resulting model is saved.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    model_warehouse = Warehouse(spark, warehouse_dir or data_dir)
    if version := version or version_in_force(model_warehouse):
        model = ModelRegistry(model_warehouse).load(version)
        asset_types = read_table(spark, data_dir, ASSET_TYPES)
        current_df = V1.build(read_current_assets(spark, data_dir), asset_types)
    else:
        features = read_features(spark, data_dir)
        latest_date = lit(features.agg(F.max("snapshot_date")).first()[0])
        train_df = features.filter(col("snapshot_date") < latest_date)
        current_df = features.filter(col("snapshot_date") == latest_date)
        run = TrainingRun(
            run_id("score", now), train_df, FLEET_INPUTS, learner, stand_in=True
        )
        [(version, model)] = ModelRegistry(warehouse).train_once([run]).items()
    return store_scores(
        warehouse, data_dir, model_outputs(model, version, current_df, now), thresholds
    )


def upsert_failure_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Upsert each asset's latest raw model output into the score table."""
    outputs = newest_outputs(read_table(spark, data_dir, MODEL_OUTPUTS))
    timestamped_outputs = outputs.withColumn("scored_at", timestamp_literal(now))
    return store_scores(
        Warehouse(spark, warehouse_dir), data_dir, timestamped_outputs, thresholds
    )


def retier_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    critical: float = 0.50,
    high: float = 0.25,
    medium: float = 0.10,
) -> DataFrame:
    """Preview each stored score's risk tier under different thresholds, without rescoring."""
    new_tier = risk_tier(
        col("predicted_probability"), TierThresholds(critical, high, medium)
    )
    return read_table(spark, data_dir, SCORES).select(
        "asset_id",
        "predicted_probability",
        col("risk_tier").alias("old_tier"),
        new_tier.alias("new_tier"),
        (~new_tier.eqNullSafe(col("risk_tier"))).alias("changed"),
    )


def top_contributing_feature(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the feature that raises each current asset's risk most and store it with the score."""
    warehouse = Warehouse(spark, warehouse_dir)
    scores = read_merge_target(warehouse, data_dir, SCORES)
    model = fit_explainer(read_history(spark, data_dir))
    contributions = checkpoint(
        top_contributions(model, read_current_assets(spark, data_dir))
        .join(
            scores.select("asset_id", lit(True).alias("has_score")), "asset_id", "left"
        )
        .fillna({"has_score": False})
    )
    updates = contributions.filter("has_score").select(
        "asset_id", "top_contributing_feature"
    )
    warehouse.table(SCORES).replace(upsert(scores, updates, ["asset_id"]))
    return contributions
