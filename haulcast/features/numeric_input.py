"""Mean imputation and ordinal encoding for external models, fitted on training rows only."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulcast.operators.joins import Lookup
from haulcast.operators.means import compute_feature_means
from haulcast.operators.ordering import with_row_number


def fill_with_means(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Cast ``columns`` to double and impute nulls with the training mean, or 0 if there is none."""
    means = dict(
        compute_feature_means(train_df, columns)
        .select("feature_name", "mean.value")
        .collect()
    )
    exprs = {
        name: f"coalesce(double({name}), {means.get(name) or 0.0!r}D)"
        for name in columns
    }
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def with_category_codes(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code``: the value's rank among distinct training values, 0 if null or unseen.

    The lookup tables stay in Spark, since a column's cardinality may be as high as the row count.
    """
    categories_df = (
        train_df.unpivot([], list(columns), "category", "value").dropna().distinct()
    )
    lookup = Lookup.of(with_row_number(categories_df, ["category"], ["value"], "code"))
    for name in columns:
        df = lookup.narrowed(partial(_select_column_codes, name)).join_to(
            df, [name], spread_by=key_cols
        )
    return df.fillna(0, [f"{name}_code" for name in columns])


def _select_column_codes(name: str, codes_df: DataFrame) -> DataFrame:
    column_codes_df = codes_df.filter(col("category") == name)
    return column_codes_df.select(
        col("value").alias(name), col("code").cast("int").alias(f"{name}_code")
    )
