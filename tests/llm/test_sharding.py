"""Test that shards have exact sizes and contiguous slots, and that the shuffle is uniform."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from haulcast.llm import jobs
from haulcast.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import create_empty_documents_df, create_edge_case_documents_df
from tests.support import get_physical_plan, run_sql, collect_sorted_rows


def assert_shards_balanced_and_contiguous(
    sharded_df, num_rows: int, num_shards: int
) -> None:
    assert collect_sorted_rows(sharded_df, "shard", "slot") == sorted(
        divmod(n, num_shards)[::-1] for n in range(num_rows)
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(sample_hypergeometric(6, 9, 5, rng) for _ in range(10_000))
    for successes in range(6):
        probability = (
            math.comb(6, successes) * math.comb(9, 5 - successes) / math.comb(15, 5)
        )
        assert counts[successes] / 10_000 == pytest.approx(probability, abs=0.015)


@pytest.mark.parametrize(
    "sizes", [[5, 0, 17, 1], [3], [7 * 10**9, 2 * 10**10, 12_345]], ids=str
)
def test_communication_matrix_has_exact_marginals_at_any_size(sizes):
    matrix = sample_communication_matrix(sizes, 4, np.random.default_rng(1))
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_matrix_cell_mean_and_variance_match_uniform_permutation():
    rng = np.random.default_rng(2)
    cell_samples = [
        sample_communication_matrix([30, 50, 20], 4, rng)[1, 2] for _ in range(4_000)
    ]
    assert np.mean(cell_samples) == pytest.approx(12.5, abs=0.15)
    assert np.var(cell_samples) == pytest.approx(50 * 0.25 * 0.75 * 50 / 99, rel=0.1)


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    input_df = spark.range(0, 6_000, numPartitions=1).union(
        spark.range(6_000, 9_001, numPartitions=5)
    )
    sharded_df = shuffle_into_shards(input_df, 3, seed=7)
    assert_shards_balanced_and_contiguous(sharded_df, 9_001, 3)
    ids, shards, slots = np.array(collect_sorted_rows(sharded_df)).T
    assert ids.tolist() == [*range(9_001)]
    for x, y in [(ids, shards), (ids, slots), (slots[1:], slots[:-1])]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.04
    assert collect_sorted_rows(
        shuffle_into_shards(input_df, 3, seed=7)
    ) == collect_sorted_rows(sharded_df)
    assert collect_sorted_rows(
        shuffle_into_shards(input_df, 3, seed=8)
    ) != collect_sorted_rows(sharded_df)


def test_written_shards_are_sorted_by_slot(spark, tmp_path, as_if_large):
    write_shards(shuffle_into_shards(spark.range(101), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == [*range(51)]


def test_sample_corpus_is_sharded_evenly(spark, small_dir):
    sharded_df = jobs.shard_assignments(spark, small_dir)
    assert_shards_balanced_and_contiguous(sharded_df, 1_000, 16)
    expected_sizes = run_sql(
        small_dir, "SELECT doc_id, strlen(text) + 1 FROM documents"
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size") == collect_sorted_rows(
        expected_sizes
    )
    assert "Python" not in get_physical_plan(sharded_df)


def test_handles_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    sharded_df = shuffle_into_shards(
        edge_case_df.withColumn("slot", edge_case_df.lang), 16
    )
    assert_shards_balanced_and_contiguous(sharded_df, 13, 16)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        edge_case_df
    )
    assert shuffle_into_shards(create_empty_documents_df(spark), 4).collect() == []
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(edge_case_df, 0)
