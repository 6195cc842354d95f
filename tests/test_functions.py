"""Edge-case tests for column expressions."""

import hashlib
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegerType

from haulcast.functions.arithmetic import (
    exact_mean,
    percent_change,
    rounded_ratio,
    stored_mean,
)
from haulcast.functions.dates import utc_day, utc_hour, utc_week
from haulcast.functions.hashing import fingerprint, md5_int32
from haulcast.functions.risk import TierThresholds, predicted_class, risk_tier
from tests.support import at, create_df, collect_sorted_rows


def evaluate_expressions(spark, schema, inputs, *expressions):
    """Evaluate the expressions on each input row and return the results in input order."""
    df = create_df(
        spark, f"place int, {schema}", [(n, *row) for n, row in enumerate(inputs)]
    )
    results = collect_sorted_rows(df.select("place", *expressions))
    return [row[1] if len(row) == 2 else row[1:] for row in results]


def test_ratios_round_half_away_from_zero(spark):
    inputs = [
        (1, 3),
        (1, 16),
        (-1, 16),
        (1, 2001),
        (1, 0),
        (None, 2),
        (1_000_000, 2_000_000_001),
    ]
    expected = ["0.333", "0.063", "-0.063", "0.000", None, None, "0.000"]
    actual = evaluate_expressions(
        spark, "a int, b int", inputs, rounded_ratio("a", "b", "decimal(18,3)")
    )
    assert actual == [text and Decimal(text) for text in expected]


def test_percent_change_against_stored_baseline(spark):
    cases = {
        (115.004, 100.0): 15.0,
        (115.005, 100.0): 15.01,
        (84.995, 100.0): -15.01,
        (1.84008, 1.6): 15.01,
        (-3.0, -2.0): 50.0,
        (100.0, 100.0): 0.0,
        (3e-30, 2e-30): 50.0,
        (1.0, 0.0): None,
        (1.0, math.inf): None,
        (1.0, math.nan): None,
        (None, 1.0): None,
    }
    change = percent_change(stored_mean(col("now")), stored_mean(col("base")))
    assert evaluate_expressions(
        spark, "now double, base double", cases, change
    ) == list(cases.values())


def test_percent_change_between_means_rounds_ties_exactly(spark):
    totals = range(17_000, 23_000, 7)
    df = create_df(
        spark, "total int, value int", [(t, v) for t in totals for v in (t, 0, 0)]
    )
    baseline = struct(
        lit(20_000 / 3).alias("value"),
        lit(Decimal(20_000)).alias("numerator"),
        lit(Decimal(3)).alias("denominator"),
    )
    actual_df = df.groupBy("total").agg(
        percent_change(exact_mean("value", IntegerType()), baseline)
    )
    for total, change in collect_sorted_rows(actual_df):
        exact = Fraction(total - 20_000, 2)
        assert (
            change
            == math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact) / 100
        )


def test_risk_tier_and_predicted_class_at_thresholds(spark):
    cases = {
        0.14999: ("Low", 0),
        0.15: ("Medium", 0),
        0.35: ("High", 0),
        0.5: ("High", 0),
        0.599996: ("High", 1),
        0.6: ("Critical", 1),
        None: ("Low", None),
    }
    score = col("score")
    actual = evaluate_expressions(
        spark, "score double", zip(cases), risk_tier(score), predicted_class(score)
    )
    assert actual == list(cases.values())


def test_tier_thresholds_must_be_increasing():
    with pytest.raises(ValueError):
        TierThresholds(critical=0.2, high=0.4)


def test_md5_int32_returns_signed_integer(spark):
    ids = ["", "é", *(f"FA-{number}" for number in range(50))]
    expected = [
        int.from_bytes(hashlib.md5(i.encode()).digest()[:4], signed=True) for i in ids
    ]
    assert (
        evaluate_expressions(spark, "id string", zip(ids), md5_int32("id")) == expected
    )


def test_fingerprint_distinguishes_near_duplicate_rows(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("abc", ""),
        ("abc", "NULL"),
    ]
    rows += [('ab","b":"c', None), ("", ""), ("é", ""), ("é", ""), ("AB", "c")]
    actual = evaluate_expressions(
        spark, "a string, b string", [*rows, rows[0]], fingerprint(["a", "b"])
    )
    assert len(set(actual)) == len(rows) and actual[0] == actual[-1]
    assert actual[2] == hashlib.sha256(b'{"a":"abc"}').hexdigest()


def test_date_parts_use_utc(spark):
    timestamps = [at("2026-08-30 23:59:59"), at("1969-12-31 23:59:59.5")]
    actual = evaluate_expressions(
        spark,
        "t timestamp",
        zip(timestamps),
        utc_day("t"),
        utc_week("t"),
        utc_hour("t"),
    )
    assert actual == [
        (date(2026, 8, 30), date(2026, 8, 24), 23),
        (date(1969, 12, 31), date(1969, 12, 29), 23),
    ]
