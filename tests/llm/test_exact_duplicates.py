"""Test that exact deduplication gives the same results on the broadcast and shuffle paths."""

import random
from collections import Counter

import pytest

from haulcast.llm import jobs
from haulcast.llm.exact_duplicates import (
    find_exact_duplicates,
    misra_gries,
    remove_exact_duplicates,
)
from haulcast.oracles import load_oracle_sql
from tests.llm.corpora import (
    create_documents_df,
    create_empty_documents_df,
    create_edge_case_documents_df,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_sql,
    collect_sorted_rows,
)

SKEWED_VALUES = [int(random.Random(seed).paretovariate(0.6)) for seed in range(3_000)]


def test_misra_gries_counts_are_within_error_bound(spark):
    items = create_df(
        spark,
        "block long, item long",
        [(i % 300, value) for i, value in enumerate(SKEWED_VALUES)],
    )
    summary = dict(collect_sorted_rows(misra_gries(items, blocks=300, counters=7)))
    assert 0 < len(summary) <= 7
    for item, count in Counter(SKEWED_VALUES).items():
        assert count - len(SKEWED_VALUES) / 8 <= summary.get(item, 0) <= count


@pytest.mark.parametrize("counters", [1, 20])
def test_keeps_max_doc_id_regardless_of_heavy_hitter_count(spark, counters):
    docs = create_documents_df(spark, map(str, SKEWED_VALUES))
    group_sizes = Counter(SKEWED_VALUES)
    max_ids = {text: doc_id for doc_id, text in enumerate(SKEWED_VALUES)}
    expected = [
        (doc_id, max_ids[text], group_sizes[text], doc_id == max_ids[text])
        for doc_id, text in enumerate(SKEWED_VALUES)
    ]
    assert (
        collect_sorted_rows(find_exact_duplicates(docs, counters).drop("digest"))
        == expected
    )
    assert collect_sorted_rows(remove_exact_duplicates(docs, counters)) == sorted(
        (doc_id, str(text)) for text, doc_id in max_ids.items()
    )


def test_matches_sql_oracle_on_sample_corpus(spark, small_dir):
    job = jobs.exact_duplicate_groups
    result_df = job(spark, small_dir)
    assert_same_rows(result_df, run_sql(small_dir, load_oracle_sql(job)))
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    assert collect_sorted_rows(
        find_exact_duplicates(edge_case_df).filter("group_size > 1").drop("digest")
    ) == [
        (None, 2, 3, False),
        (None, 5, 4, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        *[(4, 5, 4, False)] * 2,
        (5, 5, 4, True),
    ]
    same_id_df = edge_case_df.filter("doc_id = 4")
    actual = collect_sorted_rows(
        find_exact_duplicates(same_id_df), "group_size", "kept"
    )
    assert actual == [(1, True), (2, False), (2, True)]
    deduped_df = remove_exact_duplicates(edge_case_df)
    assert deduped_df.columns == edge_case_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert find_exact_duplicates(create_empty_documents_df(spark)).collect() == []
