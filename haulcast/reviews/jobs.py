"""Jobs that ingest, apply and audit human reviews."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.reports.jobs import asset_risk_overview
from haulcast.reviews import feedback
from haulcast.sources.inputs import read_source_parquet, read_history, read_table
from haulcast.sources.tables import HISTORY, REVIEWS
from haulcast.sources.warehouse import Warehouse


def capture_reviews(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently append submitted reviews to the permanent review log and return the log.

    Reviews of assets missing from the curated history go to ``monitoring.refused_reviews``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    accepted, rejected = feedback.split_by_known_asset(
        read_source_parquet(spark, data_dir, REVIEWS),
        read_table(spark, data_dir, HISTORY),
    )
    for spec, df in ((feedback.REFUSED_REVIEWS, rejected), (REVIEWS, accepted)):
        table = warehouse.table(spec)
        table.append(df.join(table.read(), "review_id", "left_anti"))
    return warehouse.table(REVIEWS).read()


def apply_review_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each snapshot's label using the latest override within its 30-day label horizon."""
    reviews = read_table(spark, data_dir, REVIEWS)
    return feedback.correct_labels(read_history(spark, data_dir), reviews)


def pending_human_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current Critical and High risk assets that have not been reviewed since scoring."""
    reviews = read_table(spark, data_dir, REVIEWS)
    return feedback.find_unreviewed_assets(
        asset_risk_overview(spark, data_dir), reviews
    )


def reviewer_override_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how often each reviewer overrides the model, and in which direction."""
    return feedback.compute_override_rates(read_table(spark, data_dir, REVIEWS))
