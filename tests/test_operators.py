"""Tests that distributed operators match their single-task reference implementations."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, ntile, spark_partition_id

from haulcast.operators.constraints import ConstraintViolation, validate_primary_key
from haulcast.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from haulcast.operators.merge import get_rows_to_insert, get_latest_per_key, upsert
from haulcast.operators.ordering import with_ntile, with_row_number, with_running_totals
from haulcast.operators.paths import find_shortest_paths
from haulcast.operators.percentiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    compute_cumulative_counts,
)
from haulcast.operators.regression import fit_ridge
from tests.support import (
    assert_same_rows,
    create_df,
    session_settings,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def records():
    """Return skewed data: groups of 1 to 12 rows and a large null group dominated by one value."""
    rng = random.Random(1)
    groups = [str(size) for size in range(1, 13) for _ in range(size)] + [None] * 900
    values = [None, 1, 2, 5, 5, 5, 5, 5, 9, 40]
    return [(row_id, group, rng.choice(values)) for row_id, group in enumerate(groups)]


@pytest.fixture
def rows(spark, records):
    return create_df(spark, "id int, grp string, amount int", records)


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_match_window_function(rows, as_if_large):
    order_by = [desc("amount"), "id"]
    weight = col("id") % 7
    window = Window.partitionBy("grp")
    expected_df = rows.withColumns(
        {
            "sum": F.sum(weight).over(window.orderBy(*order_by)),
            "sum_total": F.sum(weight).over(window),
        }
    )
    assert_same_rows(
        with_running_totals(rows, ["grp"], order_by, {"sum": weight}), expected_df
    )


def test_row_number_distributes_skewed_group_across_partitions(rows, as_if_large):
    numbered_df = with_row_number(rows, ["grp"], ["amount", "id"], "place")
    assert get_max_partition_fraction(numbered_df.filter("place > 0")) < 0.5


@pytest.mark.parametrize("buckets", [2, 5])
def test_ntile_matches_window_function(rows, as_if_large, buckets):
    window = Window.partitionBy("grp").orderBy(desc_nulls_first("amount"), "id")
    assert_same_rows(
        with_ntile(rows, ["grp"], -col("amount"), "id", buckets, "bucket"),
        rows.withColumn("bucket", ntile(buckets).over(window)),
    )


def test_percentiles_match_numpy(rows, records, as_if_large):
    actual_df = (
        compute_cumulative_counts(
            rows.withColumn("reading", col("id") * col("id") % 31), ["grp"], "reading"
        )
        .groupBy("grp")
        .agg(*map(interpolated_percentile, [10, 50, 90]), nearest_rank_percentile(90))
    )
    expected = []
    for group in {group for _, group, _ in records}:
        values = sorted(
            row_id * row_id % 31
            for row_id, group_key, _ in records
            if group_key == group
        )
        nearest_rank_p90 = values[math.ceil(9 * len(values) / 10) - 1]
        expected.append(
            (group, *np.percentile(values, [10, 50, 90]).tolist(), nearest_rank_p90)
        )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, rows, as_if_large, how):
    names_df = create_df(
        spark, "grp string, name string", [(None, "hot"), ("3", "three"), ("x", "none")]
    )
    salted_lookup = Lookup.of(names_df)
    assert not salted_lookup.fits_broadcast
    assert_same_rows(
        salted_lookup.join_to(rows, ["grp"], ["id"], how),
        Lookup(names_df, fits_broadcast=True).join_to(rows, ["grp"], ["id"], how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, as_if_large):
    lookup = Lookup.of(create_df(spark, "grp string, name string", [(None, "hot")]))
    assert (
        get_max_partition_fraction(lookup.join_to(rows, ["grp"], ["id"], "inner")) < 0.5
    )


def test_lookup_size_accounts_for_string_length(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert Lookup.of(create_df(spark, "key string", [("short",)])).fits_broadcast
        assert not Lookup.of(
            create_df(spark, "key string", [("long" * 300,)])
        ).fits_broadcast


def test_upsert_overwrites_with_null_and_keeps_other_columns(spark):
    target_df = create_df(
        spark, "id int, score int, note string", [(1, 10, "a"), (2, 20, "b")]
    )
    updates_df = create_df(spark, "id int, score int", [(2, None), (3, 30)])
    merged_df = upsert(target_df, updates_df, ["id"])
    assert collect_sorted_rows(merged_df) == [
        (1, 10, "a"),
        (2, None, "b"),
        (3, 30, None),
    ]
    assert_same_rows(upsert(merged_df, updates_df, ["id"]), merged_df)


def test_upsert_rejects_duplicate_keys(spark):
    df = create_df(spark, "id int, score int", [(1, 10), (1, 11)])
    with pytest.raises(PySparkException, match="Upsert key is repeated"):
        upsert(df.limit(0), df, ["id"]).collect()


def test_insert_skips_existing_keys_and_duplicates(spark):
    target_df = create_df(spark, "id int, name string", [(1, "kept")])
    source_df = create_df(
        spark, "id int, name string", [(1, "other"), (2, "new"), (2, "new")]
    )
    assert collect_sorted_rows(get_rows_to_insert(target_df, source_df, ["id"])) == [
        (2, "new")
    ]


def test_latest_row_treats_null_as_oldest(spark):
    log_df = create_df(
        spark, "id int, at int, serial int", [(1, None, 9), (1, 5, 1), (1, 5, 2)]
    )
    assert collect_sorted_rows(
        get_latest_per_key(log_df, ["id"], ["at", "serial"])
    ) == [(1, 5, 2)]


@pytest.mark.parametrize("bad_row", [(1, "again"), (None, "no id"), (2, None)])
def test_primary_key_validation_rejects_duplicates_and_nulls(spark, bad_row):
    with pytest.raises(ConstraintViolation):
        validate_primary_key(
            create_df(spark, "id int, kind string", [(1, "a"), bad_row]),
            ["id"],
            ["kind"],
        )


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(2)
    edge_costs = {(node, node + 1): 1 for node in range(20)}
    for _ in range(25):
        edge_costs[rng.randrange(24), rng.randrange(24)] = rng.randrange(4, 30)
    shortest = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    for via, source, target in product(range(24), repeat=3):
        if (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), candidate)
            )
    shortest = {pair: path for pair, path in shortest.items() if pair[0] != pair[1]}

    edges_df = create_df(
        spark,
        "source int, target int, cost int",
        [(*p, c) for p, c in edge_costs.items()],
    )
    actual = collect_sorted_rows(find_shortest_paths(edges_df))
    assert {
        (source, target): (cost, hops) for source, target, cost, hops, _ in actual
    } == shortest
    for source, target, cost, _, first_hop in actual:
        assert (
            edge_costs[source, first_hop] + shortest.get((first_hop, target), (0,))[0]
            == cost
        )


def test_ridge_recovers_exact_coefficients(spark):
    df = spark.range(200).selectExpr(
        "double(id % 7) AS a",
        "double(id % 11) AS b",
        "2 * a - b AS y",
        "b AS z",
        "1D + id AS w",
    )
    coefficients = fit_ridge(df, ["a", "b"], ["y", "z"], "w", penalty=0.0)
    assert coefficients == {
        "y": pytest.approx({"a": 2, "b": -1}),
        "z": pytest.approx({"a": 0, "b": 1}),
    }
    assert fit_ridge(df.limit(0), ["a"], ["y"], "w") == {"y": {"a": 0.0}}
