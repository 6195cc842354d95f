"""Test that fitted sampling rates meet each domain's target token count in expectation."""

import random
from collections import Counter

import numpy as np
import pytest

from haulcast.llm import jobs
from haulcast.llm.corpus import read_documents, read_labels
from haulcast.llm.domains import DomainClassifier
from haulcast.llm.mixing import MixSettings, Mixture
from tests.llm.corpora import (
    create_documents_df,
    create_empty_documents_df,
    create_edge_case_documents_df,
    random_words,
)
from tests.support import create_df, collect_sorted_rows

DOMAINS = ["code", "law", "news"]
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of short texts with overlapping vocabularies, so many have an ambiguous domain."""
    rng = random.Random(12)
    vocabulary = random_words(rng, 140)
    true_labels = rng.choices(range(3), [1, 2, 7], k=3_000)
    texts = [
        rng.choices(vocabulary[20 * n :][:100], k=rng.randint(2, 30))
        for n in true_labels
    ]
    docs_df = create_documents_df(spark, map(" ".join, texts))
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, DOMAINS[n]) for doc_id, n in enumerate(true_labels[:1_500])],
    )
    return (
        docs_df,
        DomainClassifier.fit(docs_df, labels_df, [*DOMAINS, "unseen"]),
        np.array(true_labels),
    )


def collect_sampling_arrays(mixture: Mixture, docs_df) -> tuple[np.ndarray, ...]:
    """Return token counts, posteriors, sampling rates and copy counts, ordered by `doc_id`."""
    rows = [row.mix for row in mixture.rates(docs_df).orderBy("doc_id").collect()]
    tokens, posteriors, rates, copies = zip(*rows)
    posterior_matrix = [
        [posterior[domain] for domain in mixture.classifier.domains]
        for posterior in posteriors
    ]
    return tuple(map(np.array, (tokens, posterior_matrix, rates, copies)))


def test_expected_token_counts_meet_targets_with_soft_posteriors(corpus):
    docs_df, classifier, true_labels = corpus
    mixture = Mixture.fit(
        docs_df, classifier, {"code": 4, "law": 4, "news": 2}, MixSettings(size=0.6)
    )
    tokens, posteriors, rates, copies = collect_sampling_arrays(mixture, docs_df)

    is_correct = posteriors.argmax(axis=1)[1_500:] == true_labels[1_500:]
    assert is_correct.mean() > 0.85
    assert posteriors.max(axis=1)[1_500:].mean() == pytest.approx(
        is_correct.mean(), abs=0.03
    )

    targets = np.array([0.4, 0.4, 0.2]) * 0.6 * tokens.sum()
    assert (rates * tokens) @ posteriors == pytest.approx(targets, rel=1e-3)
    assert list(mixture.expected.values()) == pytest.approx(targets, rel=1e-3)
    assert rates.min() >= 0 and rates.max() <= 4 and np.abs(copies - rates).max() < 1
    assert np.bincount(true_labels, copies * tokens) == pytest.approx(targets, rel=0.12)
    sample_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixture.sample(docs_df), "doc_id")
    )
    assert [sample_counts[doc_id] for doc_id in range(3_000)] == copies.tolist()


def test_heavily_downsampling_largest_domain_keeps_rates_non_negative(corpus):
    docs_df, classifier, _ = corpus
    weights = {"code": 45, "law": 53, "news": 2}
    settings = MixSettings(size=0.3, max_rate=1.5)
    tokens, posteriors, rates, _ = collect_sampling_arrays(
        Mixture.fit(docs_df, classifier, weights, settings), docs_df
    )
    assert 0 <= rates.min() < 0.01 and rates.max() <= 1.5
    token_shares = (rates * tokens) @ posteriors / (0.3 * tokens.sum())
    assert token_shares == pytest.approx([0.45, 0.53, 0.02], abs=2e-4)


@pytest.mark.filterwarnings("error:The targets")
def test_rare_domain_meets_target_despite_heavily_duplicated_text(spark):
    rng = random.Random(13)
    vocabularies = [random_words(rng, 40) for _ in DOMAINS]
    texts = [
        " ".join(rng.choices(vocabularies[doc_id % 3], k=30)) for doc_id in range(150)
    ]
    docs_df = create_documents_df(spark, texts + texts[-1:] * 1_500)
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, DOMAINS[doc_id % 3]) for doc_id in range(150)]
    )
    classifier = DomainClassifier.fit(docs_df, labels_df, DOMAINS)
    mixture = Mixture.fit(docs_df, classifier, {"code": 4, "law": 4, "news": 2})
    tokens, posteriors, rates, copies = collect_sampling_arrays(mixture, docs_df)
    assert (rates * tokens) @ posteriors / tokens.sum() == pytest.approx(
        [0.4, 0.4, 0.2], abs=2e-4
    )
    assert copies.max() > 10 and mixture.sample(docs_df).count() == copies.sum()


def test_warns_on_infeasible_targets_and_rejects_negative_weights(corpus):
    docs_df, classifier, _ = corpus
    weights = {"code": 1, "law": 0, "news": 0}
    settings = MixSettings(max_rate=2, tolerance=0.05)
    with pytest.warns(UserWarning, match="out of reach"):
        mixture = Mixture.fit(docs_df, classifier, weights, settings)
    _, posteriors, rates, _ = collect_sampling_arrays(mixture, docs_df)
    assert set(rates[posteriors[:, 0] > 0.9]) == {2}
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(docs_df, classifier, {**weights, "law": -1})


def test_sample_corpus_is_mixed_by_language_and_quality(spark, small_dir):
    docs_df = read_documents(spark, small_dir)
    mixture = jobs.fit_domain_mixture(docs_df, small_dir)
    tokens, posteriors, rates, _ = collect_sampling_arrays(mixture, docs_df)
    weights = np.array(
        [jobs.DOMAIN_WEIGHTS[domain] for domain in mixture.classifier.domains]
    )
    token_shares = (rates * tokens) @ posteriors / tokens.sum()
    assert token_shares == pytest.approx(weights / weights.sum(), abs=1e-3)

    unlabelled_df = docs_df.join(read_labels(spark, small_dir), "doc_id", "left_anti")
    predictions = [
        (mixture.classifier.domains[posteriors[doc_id].argmax()], lang)
        for doc_id, lang in collect_sorted_rows(unlabelled_df, "doc_id", "lang")
    ]
    assert (
        np.mean(
            [
                predicted == lang
                for predicted, lang in predictions
                if predicted != jobs.NOISY
            ]
        )
        > 0.97
    )


@pytest.mark.filterwarnings("ignore:The targets")
@pytest.mark.parametrize(
    "labels", [[], [(4, "law"), (4, None), (None, "law"), (6, "news"), (1, "x")]]
)
def test_handles_edge_case_rows(spark, labels):
    edge_case_df = create_edge_case_documents_df(spark)
    classifier = DomainClassifier.fit(
        edge_case_df, create_df(spark, LABEL_SCHEMA, labels), DOMAINS
    )
    mixture = Mixture.fit(
        edge_case_df, classifier, dict.fromkeys(DOMAINS, 1), MixSettings(tolerance=0.05)
    )
    tokens, posteriors, rates, _ = collect_sampling_arrays(mixture, edge_case_df)
    assert posteriors.sum(axis=1) == pytest.approx(1) and not rates[tokens == 0].any()
    assert (
        set()
        < set(collect_sorted_rows(mixture.sample(edge_case_df)))
        <= set(collect_sorted_rows(edge_case_df))
    )
    empty_mixture = Mixture.fit(
        create_empty_documents_df(spark), classifier, dict.fromkeys(DOMAINS, 1)
    )
    assert empty_mixture.sample(create_empty_documents_df(spark)).collect() == []
