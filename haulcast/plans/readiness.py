"""Readiness checks that must pass before scores are released to the depots."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, zeroifnull

from haulcast.functions.risk import CRITICAL


def build_checklist(
    quality_summary: DataFrame,
    overview: DataFrame,
    unreviewed: DataFrame,
    latest_drift_checks: DataFrame,
    recall_results: DataFrame,
) -> DataFrame:
    """Return one row per check with the number of ``open_items`` that keep it from passing."""
    invalid_count = zeroifnull(F.sum(when(~col("clean"), col("landed_rows"))))
    unscored_count = count_if(isnull("predicted_probability"))
    critical_count = count_if(col("risk_tier") == CRITICAL)
    fails_min_recall = count_if(col("chosen") & col("meets_floor")) == 0
    checks = [
        _build_check("landed_rows_are_clean", quality_summary, invalid_count),
        _build_check("current_assets_are_scored", overview, unscored_count),
        _build_check("critical_assets_are_reviewed", unreviewed, critical_count),
        _build_check(
            "no_feature_has_drifted", latest_drift_checks, count_if("drift_flag")
        ),
        _build_check(
            "chosen_model_meets_recall_floor",
            recall_results,
            fails_min_recall.cast("bigint"),
        ),
    ]
    return reduce(DataFrame.unionByName, checks).withColumn(
        "passed", col("open_items") == 0
    )


def _build_check(name: str, df: DataFrame, open_items: Column) -> DataFrame:
    return df.agg(lit(name).alias("check_name"), open_items.alias("open_items"))
