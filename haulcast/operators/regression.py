"""Multi-target ridge regression in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    weight_col: str,
    penalty: float = 1.0,
) -> dict[str, dict[str, float]]:
    """Return weighted ridge coefficients by target and feature, fitted without an intercept.

    Spark sums the cross products and only that small matrix is solved on the driver. MLlib would
    need the rows cached as vectors and read twice per target. Empty input yields all-zero
    coefficients.
    """
    columns = [*features, *targets]
    # Sort the factors so a * b and b * a become the same expression, which Spark sums only once.
    products = [
        " * ".join([weight_col, *sorted((a, b))]) for a in features for b in columns
    ]
    totals = df.selectExpr(
        *[f"coalesce(sum({product}), 0D)" for product in products]
    ).first()
    sums = np.array(totals).reshape(len(features), len(columns))
    gram, moments = np.hsplit(sums, [len(features)])
    solution, *_ = np.linalg.lstsq(
        gram + penalty * np.eye(len(features)), moments, rcond=None
    )
    return {
        target: dict(zip(features, row))
        for target, row in zip(targets, solution.T.tolist())
    }
