"""An exact edit similarity check that is fast on long, nearly identical lines."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, length, lit

from haulcast.llm.edit_distance import within_edit_distance


def is_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether ``1 - levenshtein / max_length`` is at least ``min_similarity``."""
    numerator, denominator = (1 - Fraction(str(min_similarity))).as_integer_ratio()
    max_length = greatest(length(left), length(right)).cast("long")
    return within_edit_distance(
        left, right, call_function("div", max_length * numerator, lit(denominator))
    )
