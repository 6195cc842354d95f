"""Jobs that build feature tables and split the curated history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulcast.features import splits
from haulcast.features.engineering import V1, V2, with_approximate_quintile
from haulcast.features.numeric_input import fill_with_means, with_category_codes
from haulcast.features.store import rebuild_features
from haulcast.schemas import CATEGORIES, LABEL, MEASURES, SNAPSHOT_KEY
from haulcast.sources.inputs import read_history
from haulcast.sources.warehouse import Warehouse


def build_feature_table(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild feature version 1: flags, ratios, cohort z-score, maintenance quintile and split."""
    return rebuild_features(Warehouse(spark, warehouse_dir), data_dir, V1)


def build_feature_table_v2(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild feature version 2: lifetime cost ratio, z-score by class, age quintile by type."""
    columns = [*SNAPSHOT_KEY, "asset_class", *V2.engineered]
    return rebuild_features(Warehouse(spark, warehouse_dir), data_dir, V2, *columns)


def approx_recency_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approximate maintenance-recency quintiles, avoiding the cost of an exact sort."""
    recency_col = "days_since_last_maintenance"
    history = read_history(spark, data_dir).select(*SNAPSHOT_KEY, recency_col)
    return with_approximate_quintile(history, recency_col, "quintile")


def hash_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current signed hash split with a 70/15/15 split."""
    return splits.compute_split_balance(read_history(spark, data_dir))


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_start: date = date(2026, 3, 1),
    test_start: date = date(2026, 5, 1),
) -> DataFrame:
    """Split the history by time, preventing 30-day labels from leaking into the next period."""
    data_split = splits.split_by_time(validation_start, test_start)
    return read_history(spark, data_dir).select(
        *SNAPSHOT_KEY, LABEL, data_split.alias("data_split")
    )


def random_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.15,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Flag a random test sample of the curated rows, reproducible for a given seed."""
    is_test = splits.is_in_test_sample(test_share, seed).alias("is_test")
    return read_history(spark, data_dir).select(
        *SNAPSHOT_KEY, "asset_type", LABEL, is_test
    )


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute and ordinal-encode labelled rows, fitting both on the training split only."""
    labelled_df = read_history(spark, data_dir).filter(splits.is_labelled())
    df = labelled_df.withColumn("held_out", splits.is_held_out())
    train_df = df.filter("NOT held_out")
    imputed_df = fill_with_means(df, train_df, MEASURES)
    encoded_df = with_category_codes(imputed_df, train_df, CATEGORIES, SNAPSHOT_KEY)
    code_cols = [f"{name}_code" for name in CATEGORIES]
    return encoded_df.select(*SNAPSHOT_KEY, LABEL, "held_out", *MEASURES, *code_cols)
