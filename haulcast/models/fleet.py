"""Input columns, features and training runs for the failure models."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulcast.features.engineering import FLAGS, RATIOS, V1, FeatureVersion
from haulcast.features.splits import hash_split, is_labelled, training_rows
from haulcast.features.store import compute_features, read_stored_features
from haulcast.models.encoding import ExpandingWindowEncoders, ModelInputs
from haulcast.models.learners import Learner
from haulcast.models.registry import TrainingRun
from haulcast.schemas import CATEGORIES, LABEL, MEASURES, SNAPSHOT_KEY
from haulcast.session import staged

# Small, date-sorted files enable data skipping by date and spread the remaining reads evenly.
_ROWS_PER_FILE = 100_000


def get_model_inputs(version: FeatureVersion) -> ModelInputs:
    """Return the source measures and categories plus the version's engineered features."""
    numeric_cols = [*MEASURES, *version.engineered]
    categorical_cols = [*CATEGORIES, "asset_class"]
    return ModelInputs(
        version.table.name, SNAPSHOT_KEY, LABEL, numeric_cols, categorical_cols
    )


FLEET_INPUTS = get_model_inputs(V1)

# Inputs for scoring rows as they arrive, before cohort features are available.
SINGLE_ROW_INPUTS = ModelInputs(
    "single_row_features", SNAPSHOT_KEY, LABEL, [*MEASURES, *FLAGS, *RATIOS], CATEGORIES
)


def read_features(
    spark: SparkSession, data_dir: str, version: FeatureVersion = V1
) -> DataFrame:
    """Return the key, label, ``data_split`` and feature columns for the full history.

    Uses the stored feature table if it is up to date; otherwise computes and stages the features.
    Unlabelled rows are included because cohort features must not depend on label availability.
    """
    inputs = get_model_inputs(version)
    columns = [*inputs.key, inputs.label, *inputs.numbers, *inputs.categories]
    stored_df = read_stored_features(spark, data_dir, version)
    if stored_df is None or not set(columns) <= set(stored_df.columns):
        computed_df = compute_features(spark, data_dir, version).selectExpr(*columns)
        return _stage_by_date(computed_df.withColumn("data_split", hash_split()))
    return stored_df.selectExpr(*columns).withColumn("data_split", hash_split())


def build_training_run(
    features_df: DataFrame, cutoff: date | None, learner: Learner
) -> TrainingRun:
    """Build a run on snapshots through ``cutoff``. Its ID uses that date, not wall-clock time."""
    train_df = training_rows(features_df).filter(col("snapshot_date") <= lit(cutoff))
    return TrainingRun(f"through-{cutoff}", train_df, FLEET_INPUTS, learner)


def build_training_runs(
    features_df: DataFrame, cutoffs: Iterable[date | None], learner: Learner
) -> list[TrainingRun]:
    """Call ``build_training_run`` for each cutoff, sharing encoder aggregates across the runs."""
    labelled_df = training_rows(features_df).filter(is_labelled())
    encoders = ExpandingWindowEncoders(labelled_df, FLEET_INPUTS, "snapshot_date")
    return [
        replace(
            build_training_run(features_df, cutoff, learner),
            encoder=partial(encoders.through, cutoff),
        )
        for cutoff in cutoffs
    ]


def _stage_by_date(rows: DataFrame) -> DataFrame:
    return staged(
        rows.sortWithinPartitions("snapshot_date"), rows_per_file=_ROWS_PER_FILE
    )
