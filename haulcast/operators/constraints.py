"""Checks for primary-key, not-null and foreign-key constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, count, count_if, isnull

_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table."""


def validate_primary_key(
    df: DataFrame, key: Sequence[str], not_null_cols: Sequence[str] = ()
) -> None:
    """Raise if ``key`` is not unique, or if ``key`` or ``not_null_cols`` contain nulls."""
    has_null = array_contains(
        array(*[isnull(name) for name in (*key, *not_null_cols)]), True
    )
    violations = (
        df.groupBy(*key)
        .agg(count("*").alias("rows"), count_if(has_null).alias("rows_with_null"))
        .filter("rows > 1 OR rows_with_null > 0")
    )
    examples = [row.asDict() for row in violations.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise ConstraintViolation(
            f"{list(key)} must be unique and {[*key, *not_null_cols]} filled, but found {examples}"
        )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null ``child`` keys missing from ``parent``, with counts in ``orphan_rows``."""
    key_counts = (
        child.dropna(subset=[key]).groupBy(key).agg(count("*").alias("orphan_rows"))
    )
    return key_counts.join(parent.select(key).distinct(), key, "left_anti")
