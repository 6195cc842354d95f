"""Train, validation and test splits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    lit,
    pmod,
    when,
)

from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.hashing import md5_int32, seeded_uniform
from haulcast.schemas import LABEL, LABEL_HORIZON_DAYS, SNAPSHOT_KEY

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
GAP = "gap"

# First hash bucket (out of 100) of the validation and test splits, respectively.
VALIDATION_FROM, TEST_FROM = 70, 85

DEFAULT_SEED = 42


def is_labelled(label_col: str = LABEL) -> Column:
    """Return whether the row has a known label (0 or 1)."""
    return col(label_col).isin(0, 1)


def hash_split(key_col: str = "asset_id", signed: bool = True) -> Column:
    """Assign each asset to a split by hash, consistently across snapshots and runs.

    The signed rule, which the stored feature tables use, assigns all negative buckets to training,
    giving roughly an 85/7.5/7.5 split. With ``signed=False`` the split is 70/15/15.
    """
    bucket = md5_int32(key_col) % 100 if signed else pmod(md5_int32(key_col), lit(100))
    split_expr = when(bucket < VALIDATION_FROM, TRAIN).when(
        bucket < TEST_FROM, VALIDATION
    )
    return split_expr.otherwise(TEST)


def is_held_out() -> Column:
    """Return whether the row's asset is held out from training."""
    return hash_split() != TRAIN


def is_in_test_sample(test_share: float, seed: int = DEFAULT_SEED) -> Column:
    """Return whether an asset snapshot is in the random test sample, reproducible per seed."""
    return seeded_uniform(seed, *SNAPSHOT_KEY) < test_share


def training_rows(features: DataFrame) -> DataFrame:
    """Return the rows in the training split, including unlabelled ones."""
    return features.filter(col("data_split") == TRAIN)


def labelled_rows(features: DataFrame, *splits: str) -> DataFrame:
    """Return the labelled rows in the given splits."""
    return features.filter(col("data_split").isin(*splits) & is_labelled())


def held_out_rows(features: DataFrame) -> DataFrame:
    """Return the labelled validation and test rows for model evaluation."""
    return labelled_rows(features, VALIDATION, TEST)


def split_by_time(validation_start: date, test_start: date) -> Column:
    """Assign a split by snapshot date, or ``gap`` if the label would leak into the next period."""
    if validation_start > test_start:
        raise ValueError("Validation must not start after the test period.")
    snapshot_date = col("snapshot_date")
    label_end_date = date_add(snapshot_date, LABEL_HORIZON_DAYS)
    return (
        when(snapshot_date >= test_start, TEST)
        .when(
            (snapshot_date >= validation_start) & (label_end_date <= test_start),
            VALIDATION,
        )
        .when(label_end_date <= validation_start, TRAIN)
        .otherwise(GAP)
    )


def compute_split_balance(history: DataFrame) -> DataFrame:
    """Compute each split's size and failure rate under the signed and non-negative hash rules."""
    asset_stats_df = history.groupBy("asset_id").agg(
        count("*").alias("rows"),
        count_if(is_labelled()).alias("labelled"),
        count_if(col(LABEL) == 1).alias("failures"),
    )
    splits_by_rule = create_map(
        lit("signed"), hash_split(), lit("non_negative"), hash_split(signed=False)
    )
    split_stats_df = (
        asset_stats_df.select(
            "*", explode(splits_by_rule).alias("split_rule", "data_split")
        )
        .groupBy("split_rule", "data_split")
        .agg(
            count("*").alias("asset_count"),
            F.sum("rows").alias("row_count"),
            safe_divide(F.sum("failures"), F.sum("labelled")).alias("failure_rate"),
        )
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("split_rule"))
    return split_stats_df.withColumn(
        "row_share", safe_divide("row_count", total_rows)
    ).select(
        "split_rule",
        "data_split",
        "asset_count",
        "row_count",
        "row_share",
        "failure_rate",
    )
