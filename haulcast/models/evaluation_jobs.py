"""Jobs that evaluate stored model outputs against observed failures."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.models import evaluation
from haulcast.models.evaluation import RECALL_FLOOR
from haulcast.sources.inputs import read_history, read_model_outputs


def model_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model version with its accuracy, precision, recall, F1 and exact ROC AUC."""
    return evaluation.performance(_read_outcomes(spark, data_dir))


def model_recall_gate(
    spark: SparkSession, data_dir: str, *, recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Select a version on the validation set and check every version against the recall floor."""
    return evaluation.recall_gate(_read_outcomes(spark, data_dir), recall_floor)


def recall_cutoffs(
    spark: SparkSession, data_dir: str, *, target_recall: float = RECALL_FLOOR
) -> DataFrame:
    """Find each version's alert threshold for the target recall and the resulting alert volume."""
    return evaluation.cutoffs_for_recall(_read_outcomes(spark, data_dir), target_recall)


def champion_challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the rows that both scored."""
    return evaluation.head_to_head(_read_outcomes(spark, data_dir))


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each risk tier's mean score matches its observed failure rate."""
    return evaluation.calibration_by_tier(_read_outcomes(spark, data_dir))


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each version's metrics on held-out assets across snapshots."""
    return evaluation.held_out_trend(_read_outcomes(spark, data_dir))


def cohort_performance(
    spark: SparkSession, data_dir: str, *, cohort: str = "asset_type"
) -> DataFrame:
    """Report each version's missed failures and calibration by cohort (asset type by default)."""
    return evaluation.held_out_by_cohort(
        _read_outcomes(spark, data_dir, cohort), cohort
    )


def _read_outcomes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    outputs_df = read_model_outputs(spark, data_dir)
    return evaluation.outcomes_of(
        outputs_df, read_history(spark, data_dir), *extra_cols
    )
