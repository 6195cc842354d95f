"""Prediction distribution across risk tiers and tier transitions over time."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag

from haulcast.functions.dates import timestamp_literal
from haulcast.functions.risk import is_probability, risk_tier
from haulcast.reports.views import MEAN_PROBABILITY
from haulcast.sources.warehouse import Table

_SCORING_RUN = ["model_version", "snapshot_date"]


def log_distribution(
    log_table: Table, scores_df: DataFrame, logged_at: datetime, run_id: str
) -> DataFrame:
    """Log each stored tier's asset count and mean probability, and return the appended rows."""
    tier_stats_df = scores_df.groupBy("risk_tier").agg(
        count("*").alias("asset_count"),
        expr(MEAN_PROBABILITY).cast("decimal(6,5)").alias("avg_probability"),
    )
    log_table.append(
        tier_stats_df.withColumn("logged_at", timestamp_literal(logged_at)), run_id
    )
    return log_table.read_run(run_id).drop("log_id")


def summarize_distribution_per_run(outputs_df: DataFrame) -> DataFrame:
    """Return the asset count and mean score by scoring run and risk tier.

    ``logged_at`` is the run's latest ``scored_at``.
    """
    return (
        _with_risk_tier(outputs_df)
        .groupBy(*_SCORING_RUN, "risk_tier")
        .agg(
            count("*").alias("asset_count"),
            avg("raw_score").alias("avg_probability"),
            F.max("scored_at").alias("logged_at"),
        )
        .withColumn(
            "logged_at", F.max("logged_at").over(Window.partitionBy(*_SCORING_RUN))
        )
    )


def count_tier_transitions(outputs_df: DataFrame) -> DataFrame:
    """Count asset tier transitions between consecutive scores from the same model version."""
    asset_window = Window.partitionBy("asset_id", "model_version").orderBy(
        "snapshot_date"
    )
    return (
        _with_risk_tier(outputs_df)
        .withColumn("from_tier", lag("risk_tier").over(asset_window))
        .groupBy(*_SCORING_RUN, "from_tier", col("risk_tier").alias("to_tier"))
        .agg(count("*").alias("asset_count"))
    )


def _with_risk_tier(outputs_df: DataFrame) -> DataFrame:
    score = col("raw_score")
    return outputs_df.filter(is_probability(score)).withColumn(
        "risk_tier", risk_tier(score)
    )
