"""Failure risk explanations from a converged logistic regression on the source measures."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from haulcast.models.encoding import ModelInputs
from haulcast.models.learners import Logistic
from haulcast.models.training import Classifier, train
from haulcast.schemas import LABEL, MEASURES, SNAPSHOT_KEY

MEASURE_INPUTS = ModelInputs(
    "source_measures", SNAPSHOT_KEY, LABEL, MEASURES, clip=None
)
CONVERGED_LOGISTIC = Logistic(tolerance=1e-9)


def fit_explainer(history_df: DataFrame) -> Classifier:
    """Fit the explainer model on all labelled rows."""
    return train(history_df, MEASURE_INPUTS, CONVERGED_LOGISTIC)


def odds_ratios(spark: SparkSession, model: Classifier) -> DataFrame:
    """Return the failure odds ratio for an increase of one standard deviation in each measure.

    The ``intercept`` row holds the odds for an average asset. A constant model returns no rows.
    """
    coefficients = _get_coefficients(model)
    if model.pipeline:
        coefficients["intercept"] = model.pipeline.stages[-1].intercept
    map_args = [
        lit(arg)
        for name, coef in coefficients.items()
        for arg in (name, math.exp(coef))
    ]
    ratios = create_map(*map_args).cast("map<string, double>")
    return spark.tvf.explode(ratios).toDF("feature_name", "odds_ratio")


def top_contributions(model: Classifier, assets_df: DataFrame) -> DataFrame:
    """Return the top contributor to each asset's log odds. A constant model returns no rows."""
    z_scores = model.encoder.standardized()
    coefficients = _get_coefficients(model)
    contributions = [
        f"named_struct('amount', {coefficients.get(name, 0.0)!r}D * {z_score}, 'measure', '{name}')"
        for name, z_score in z_scores.items()
    ]
    top_df = assets_df.selectExpr(
        "asset_id", f"greatest({', '.join(contributions)}) AS top"
    )
    return top_df.filter(lit(bool(coefficients))).selectExpr(
        "asset_id",
        "top.measure AS top_contributing_feature",
        "top.amount AS contribution",
    )


def _get_coefficients(model: Classifier) -> dict[str, float]:
    if model.pipeline is None:
        return {}
    coefficients = model.pipeline.stages[-1].coefficients.toArray().tolist()
    return dict(zip(model.encoder.inputs.numbers, coefficients))
