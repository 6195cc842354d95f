"""Ratios, means and standard deviations that are independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_STORED_SCALE = 18


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts or doubles without rounding; null if ``denominator`` is zero or null."""
    return try_divide(numerator, denominator)


def rounded_ratio(numerator: str, denominator: str, result_type: str) -> Column:
    """Return the exact ratio as a decimal rounded half away from zero; null on division by zero."""
    # These operand types make Spark keep a scale of 19, so the final cast rounds only once.
    quotient = try_divide(
        col(numerator).cast("decimal(18,4)"), col(denominator).cast("decimal(14,2)")
    )
    return quotient.cast(result_type)


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that a value equal to a threshold compares correctly."""
    return F.round(value, 10)


def moments(column_name: str) -> list[Column]:
    """Return the exact ``n``, ``total`` and ``squares`` aggregates of an integer column."""
    value = col(column_name).cast("decimal(18,0)")
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ]


def sample_deviation(n: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation from exact :func:`moments`; null if ``n`` < 2."""
    variance_numerator = (n * sum_of_squares - total * total).cast("double")
    return sqrt(try_divide(variance_numerator, n.cast("double") * (n - 1)))


def exact_mean(column_name: str, data_type: DataType) -> Column:
    """Aggregate the mean of a numeric column as ``struct<value, numerator, denominator>``.

    ``value`` is the mean as a double. The other two fields express it as a ratio of integers,
    and are null for floating-point columns.
    """
    column = col(column_name)
    if isinstance(data_type, DecimalType):
        # Three extra digits of precision let the sum hold trillions of maximum-size values.
        precision = min(data_type.precision + 3, 38)
        scale = data_type.scale
    elif isinstance(data_type, IntegralType):
        precision, scale = 20, 0
    else:
        return _mean_struct(avg(column), lit(None), lit(None))
    return mean_of_sum(
        F.sum(column.cast(DecimalType(precision, scale))), F.count(column), scale
    )


def mean_of_sum(total: Column, count: Column, scale: int) -> Column:
    """Build an :func:`exact_mean` struct from a count and a decimal sum of the given ``scale``."""
    return _mean_struct(
        safe_divide(total.cast("double"), count), total * 10**scale, count * 10**scale
    )


def stored_mean(value: Column) -> Column:
    """Convert a mean stored as a double to an :func:`exact_mean` struct."""
    as_decimal = value.try_cast(DecimalType(38, _STORED_SCALE))
    numerator = when(
        as_decimal.cast("double") == value, try_multiply(as_decimal, _scale_factor())
    )
    return _mean_struct(value, numerator, _scale_factor())


def percent_change(current: Column, baseline: Column) -> Column:
    """Return the percent change between two means, rounded half away from zero to two decimals.

    The change is truncated to basis points using doubles. The exact fractions then decide whether
    to round up, unless they overflow. Returns null if either mean is null, or if the baseline is
    zero or not finite.
    """
    base = when(F.abs(baseline["value"]) < float("inf"), baseline["value"])
    change_bps = try_divide(current["value"] - base, base) * 10_000
    floor_bps = rint(F.abs(change_bps) - 0.5)

    scaled_base = try_multiply(baseline["numerator"], current["denominator"])
    scaled_current = try_multiply(current["numerator"], baseline["denominator"])
    diff = try_multiply(F.abs(try_subtract(scaled_current, scaled_base)), lit(20_000))
    midpoint = try_multiply(
        F.abs(scaled_base), (2 * floor_bps + 1).try_cast(_INTEGER_DECIMAL_TYPE)
    )
    round_up = coalesce(
        diff >= midpoint, round_for_comparison(F.abs(change_bps) - floor_bps) >= 0.5
    )

    # Adding zero normalizes -0.0 to 0.0.
    return signum(change_bps) * (floor_bps + round_up.cast("int")) / 100 + 0.0


def _scale_factor() -> Column:
    return lit(10**_STORED_SCALE)


def _mean_struct(value: Column, numerator: Column, denominator: Column) -> Column:
    return struct(
        value.alias("value"),
        numerator.cast(_INTEGER_DECIMAL_TYPE).alias("numerator"),
        denominator.cast(_INTEGER_DECIMAL_TYPE).alias("denominator"),
    )
