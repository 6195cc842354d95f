"""Test near-duplicate clustering against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.llm import jobs
from haulcast.llm.arrays import to_matrix
from haulcast.llm.crowds import BlockSize
from haulcast.llm.minhash import MinHash
from haulcast.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from haulcast.oracles import load_oracle_sql
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    create_empty_documents_df,
    create_edge_case_documents_df,
    find_connected_components,
    random_words,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_duplicates_brute_force(
    texts: list[str], threshold_percent: int
) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.fixture(scope="module")
def hard_texts() -> list[str]:
    """Return near-threshold variants, sliding-window chains, templated texts, duplicates and very short texts."""
    rng = random.Random(2)
    original = random_words(rng, 150)
    chain_words = random_words(rng, 400)
    template = random_words(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
    texts += [chain_words[start : start + 300] for start in range(0, 100, 2)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [template + random_words(rng, rng.randint(5, 40)) for _ in range(80)]
    texts += [texts[0]] * 100 + [random_words(rng, count) for count in range(7)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts] + [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        None,
    ]


@given(
    st.lists(st.text("aAbéÉ \n\x0b\x1c\xa0\x00", max_size=60), min_size=1, max_size=5)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed_sets = [
        set(hashes.tolist()) for hashes in MinHash().shingle_sets(pa.array(texts))
    ]
    exact_sets = list(map(shingles, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shift", [10, 70, 200])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, shift):
    minhash = MinHash(bits=bits)
    rng = random.Random(shift)
    word_lists = [random_words(rng, 204 + shift) for _ in range(100)]
    texts = [
        " ".join(window)
        for words in word_lists
        for window in (words[:204], words[shift:])
    ]
    signatures = to_matrix(minhash.sketch(pa.array(texts)).field("signature"))
    assert signatures.shape[1] * 64 == bits * minhash.permutations
    estimates = [
        minhash.estimate(left, right)[0]
        for left, right in zip(signatures[::2], signatures[1::2])
    ]
    assert sum(estimates) / 100 == pytest.approx(
        (200 - shift) / (200 + shift), abs=0.02
    )


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(members=12, anchors=2)], ids=str
)
def test_clusters_match_brute_force(spark, hard_texts, block):
    clusters_df = find_near_duplicates(
        create_documents_df(spark, hard_texts), MinHash(0.85), block
    )
    assert collect_sorted_rows(clusters_df) == cluster_duplicates_brute_force(
        hard_texts, 85
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(3), []
    for _ in range(500):
        at_threshold = random_words(rng, 104)
        below_threshold = random_words(rng, 104)
        texts += map(
            " ".join,
            [at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]],
        )
    rows = collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, texts), MinHash(0.85)),
        "doc_id",
        "kept",
    )
    assert [is_kept for _, is_kept in rows] == [True, False, True, True] * 500


def test_sample_corpus_matches_sql_oracle(spark, small_dir, as_if_large):
    job = jobs.near_duplicate_groups
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, load_oracle_sql(job)))


def test_handles_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    assert collect_sorted_rows(find_near_duplicates(edge_case_df)) == [
        (None, 0, None, True),
        (None, 1, None, True),
        (None, 76, 4, False),
        *[(blank_id, 0, blank_id, True) for blank_id in (1, 2, 3)],
        (4, 2, 4, True),
        *[(4, 76, 4, True)] * 2,
        (5, 76, 4, False),
        (6, 59_996, 6, True),
        (7, 59_998, 6, False),
        (8, 3, 8, True),
    ]
    deduplicated_df = remove_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        4,
        4,
        6,
        8,
    ]
    assert find_near_duplicates(create_empty_documents_df(spark)).collect() == []
