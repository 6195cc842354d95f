"""Validate reviews and derive verdicts and training labels from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    unix_date,
    when,
)

from haulcast.features.splits import is_labelled
from haulcast.functions.arithmetic import safe_divide
from haulcast.functions.dates import utc_day
from haulcast.functions.risk import CRITICAL, HIGH
from haulcast.operators.constraints import find_orphan_keys
from haulcast.operators.joins import Lookup
from haulcast.schemas import LABEL, LABEL_HORIZON_DAYS, SNAPSHOT_KEY
from haulcast.sources.tables import REVIEWS, RUN_ID_COLUMN, TableSpec

OVERRIDE = "reviewer_override_class"

REFUSED_REVIEWS = TableSpec(
    "monitoring",
    "refused_reviews",
    "Reviews that were set aside because they name no curated asset.",
    REVIEWS.columns,
    partition_by=(RUN_ID_COLUMN,),
)


def split_by_known_asset(
    reviews: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (accepted, rejected) by the ``asset_id`` foreign key. Null ids pass."""
    orphan_keys = Lookup.of(
        find_orphan_keys(reviews, history, "asset_id").select("asset_id")
    )
    accepted = orphan_keys.join_to(
        reviews, ["asset_id"], spread_by=["review_id"], how="left_anti"
    )
    rejected = orphan_keys.join_to(
        reviews, ["asset_id"], spread_by=["review_id"], how="left_semi"
    )
    return accepted, rejected


def latest_verdict() -> Column:
    """Aggregate to the latest review with a 0 or 1 override, breaking ties by highest review id."""
    return F.max(
        when(is_labelled(OVERRIDE), struct("reviewed_at", "review_id", OVERRIDE))
    )


def aggregate_verdicts(df: DataFrame) -> DataFrame:
    """Compute each asset's review count and latest verdict from reviews or partial aggregates."""
    review_count = F.sum("review_count") if "review_count" in df.columns else count("*")
    return (
        df.groupBy("asset_id")
        .agg(review_count.alias("review_count"), latest_verdict().alias("verdict"))
        .select("asset_id", "review_count", "verdict.*")
        .select("asset_id", "review_count", "review_id", OVERRIDE, "reviewed_at")
    )


def correct_labels(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Derive ``training_label`` for each snapshot row.

    Use the latest verdict within the row's 30-day label horizon, falling back to its original label.
    """
    daily_verdicts = (
        reviews.dropna(subset=["asset_id", "reviewed_at"])
        .groupBy("asset_id", unix_date(utc_day("reviewed_at")).alias("day"))
        .agg(latest_verdict().alias("verdict"))
    )
    # Avoid a range join by windowing over one timeline per asset, with at most two rows per day.
    snapshots = history.select(
        *SNAPSHOT_KEY, LABEL, unix_date("snapshot_date").alias("day")
    )
    timeline = snapshots.unionByName(daily_verdicts, allowMissingColumns=True)
    horizon = (
        Window.partitionBy("asset_id")
        .orderBy("day")
        .rangeBetween(0, LABEL_HORIZON_DAYS - 1)
    )
    training_label = coalesce(f"verdict.{OVERRIDE}", LABEL)
    return (
        timeline.withColumn("verdict", F.max("verdict").over(horizon))
        .filter(isnotnull("snapshot_date"))
        .select(
            *SNAPSHOT_KEY,
            LABEL,
            "verdict.review_id",
            training_label.alias("training_label"),
            (~training_label.eqNullSafe(col(LABEL))).alias("label_changed"),
        )
    )


def find_unreviewed_assets(overview: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the Critical and High risk assets that have not been reviewed since scoring."""
    review_stats = reviews.groupBy("asset_id").agg(
        count("*").alias("review_count"), F.max("reviewed_at").alias("last_reviewed_at")
    )
    return (
        overview.filter(col("risk_tier").isin(CRITICAL, HIGH))
        .select(
            "asset_id",
            "depot_location",
            "risk_tier",
            "predicted_probability",
            "scored_at",
        )
        .join(review_stats, "asset_id", "left")
        .filter("(last_reviewed_at >= scored_at) IS NOT TRUE")
        .fillna({"review_count": 0})
    )


def compute_override_rates(reviews: DataFrame) -> DataFrame:
    """Compute how often each reviewer raised or lowered the predicted class."""
    predicted = col("model_predicted_class")
    override = col(OVERRIDE)
    return (
        reviews.groupBy("reviewer_name")
        .agg(
            count("*").alias("review_count"),
            count_distinct("asset_id").alias("asset_count"),
            count_if(predicted.isin(0, 1) & override.isin(0, 1)).alias("decided"),
            count_if((predicted == 0) & (override == 1)).alias("raised"),
            count_if((predicted == 1) & (override == 0)).alias("lowered"),
        )
        .withColumn(
            "override_rate", safe_divide(col("raised") + col("lowered"), "decided")
        )
    )
