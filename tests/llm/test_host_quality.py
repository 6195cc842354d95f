"""Test text metrics against a Python reference, and that host blocking accounts for sample size."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from haulcast.llm import jobs
from haulcast.llm.corpus import read_documents
from haulcast.llm.host_quality import (
    METRIC_COLUMNS,
    estimate_beta_prior,
    extract_host,
    evaluate_host_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_empty_documents_df,
    create_edge_case_documents_df,
    random_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def compute_expected_quality(text: str | None) -> tuple:
    """Return the expected quality metrics and `base_failed` flag for a text."""
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_on_random_texts(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "😀",
        "#",
        "|",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += ["a a a", "a a a a", "a b c a b c", "x\nx\nx \n \n "]
    quality_df = evaluate_host_quality(
        create_documents_df(spark, texts), host=lit("one")
    )
    assert collect_sorted_rows(
        quality_df, "doc_id", *METRIC_COLUMNS, "base_failed"
    ) == [
        (doc_id, *compute_expected_quality(text)) for doc_id, text in enumerate(texts)
    ]


def test_sample_corpus_retains_all_clean_documents(spark, small_dir):
    quality_df = jobs.host_quality_verdicts(spark, small_dir)
    doc_rows = collect_sorted_rows(read_documents(spark, small_dir), "doc_id", "text")
    assert collect_sorted_rows(
        quality_df, "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    ) == [
        (
            doc_id,
            *compute_expected_quality(text),
            not compute_expected_quality(text)[-1],
        )
        for doc_id, text in doc_rows
    ]
    assert "Python" not in get_physical_plan(quality_df)


def test_estimated_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, 4_000))
    hosts_df = create_df(
        spark, "failures double, size double", zip(failures.tolist(), sizes.tolist())
    )
    [prior] = hosts_df.agg(estimate_beta_prior(col("failures"), col("size"))).first()
    assert tuple(prior) == pytest.approx((2, 8), rel=0.1)


def test_blocks_spam_host_but_not_host_with_few_pages(spark, as_if_large):
    clean_text = " ".join(random_words(random.Random(5), 60))
    spam_text = "buy now " * 40
    pages_by_host = {
        f"fine{n}.org": [clean_text] * (20 - n % 3) + [spam_text] * (n % 3)
        for n in range(30)
    }
    pages_by_host |= {
        "spam.com": [clean_text] * 10 + [spam_text] * 30,
        "small.net": [clean_text, spam_text, spam_text],
    }
    rows = [
        (0, text, f"https://WWW.{host}/page")
        for host in pages_by_host
        for text in pages_by_host[host]
    ]
    rows += [(0, clean_text, "not a url"), *[(0, spam_text, None)] * 50]
    docs_df = create_df(spark, "doc_id long, text string, url string", rows)
    base_passed_df = evaluate_host_quality(docs_df, extract_host(col("url"))).filter(
        "NOT base_failed"
    )
    blocked_df = base_passed_df.filter("NOT kept")
    assert (
        collect_sorted_rows(blocked_df, "host", "host_blocked_for")
        == [("spam.com", ["repetitive"])] * 10
    )
    assert (
        0.1
        < base_passed_df.filter("host = 'small.net'").first().host_repetitive_rate
        < 0.5
    )


def test_handles_edge_case_rows(spark):
    quality_df = evaluate_host_quality(create_edge_case_documents_df(spark)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert_same_rows(
        quality_df,
        [
            (doc_id, *compute_expected_quality(text))
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert evaluate_host_quality(create_empty_documents_df(spark)).collect() == []
