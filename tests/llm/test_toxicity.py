"""The index is exact, and scores are accurate and calibrated on held-out labels."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulcast.llm import jobs
from haulcast.llm.block_max import BlockMaxIndex
from haulcast.llm.calibration import Calibration
from haulcast.llm.corpus import read_documents, read_labels
from haulcast.llm.terms import term_uses
from haulcast.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.corpora import (
    create_documents_df,
    create_empty_documents_df,
    create_edge_case_documents_df,
    random_words,
)
from tests.support import create_df, roc_auc, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("levels", [2, 1_000], ids=["many ties", "few ties"])
def test_index_matches_brute_force_search(levels):
    rng = np.random.default_rng(levels)
    density = 1 / np.arange(2, 42)
    vectors = rng.integers(1, levels + 1, (2_060, 40)) * (
        rng.random((2_060, 40)) < density
    )
    examples = vectors[:2_000].astype(float)
    queries = vectors[2_000:].astype(float)
    index = BlockMaxIndex.of(*examples.nonzero(), examples[examples > 0], 40)
    for query in [*queries, np.zeros(40)]:
        dot_products = examples @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(15, np.count_nonzero(dot_products))
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], 15)
        assert actual.tolist() == expected.tolist()
        assert scores.tolist() == dot_products[expected].tolist()


def test_terms_include_words_and_stems():
    [terms, empty_terms] = term_uses(
        pa.array(["Ähnlich, ÄHNLICHE—so so", " ?! "])
    ).to_pylist()
    term_counts = {entry["term"]: entry["uses"] for entry in terms}
    assert (
        term_counts == {"so": 2, "ähnl*": 2, "ähnlic*": 2, "ähnlich": 1, "ähnliche": 1}
        and empty_terms == []
    )


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 3, 20_000)
    labels = rng.random(20_000) < Calibration(0.5, -1.0).probability(log_odds)
    fitted = Calibration.fit(log_odds, labels)
    assert (fitted.slope, fitted.intercept) == pytest.approx((0.5, -1.0), abs=0.05)


def test_neighbours_have_highest_tf_idf_cosine_similarity(spark):
    rng = random.Random(11)
    # Three-letter words are not stemmed. The toxic words are synthetic.
    toxic_words = ["zug", "zog", "zag", "zig"]
    neutral_words = [word[:3] for word in random_words(rng, 50)]
    tokenized_docs = [
        rng.choices(neutral_words, k=20) + rng.choices(toxic_words, k=4 * (n % 4 == 0))
        for n in range(400)
    ]
    docs_df = create_documents_df(spark, map(" ".join, tokenized_docs))
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(300)]
    )
    model = ToxicityModel.fit(docs_df, labels_df, ToxicitySettings(neighbours=5))

    def vectorize(tokens: list[str]) -> np.ndarray:
        counts = Counter(tokens)
        weights = [
            counts[term] and (1 + math.log(counts[term])) * idf[term] for term in idf
        ]
        weights = np.array([*weights, any(weights) * math.sqrt(len(tokens))])
        return weights / (np.linalg.norm(weights) or 1)

    terms = model.vocabulary.to_pylist()
    idf = {
        term: 1 + math.log(401 / (1 + sum(term in tokens for tokens in tokenized_docs)))
        for term in terms
    }
    vectors = np.array(list(map(vectorize, tokenized_docs)))
    for row in model.score(docs_df.where("doc_id >= 300")).collect():
        similarities = vectors[:300] @ vectors[row.doc_id]
        neighbours = row.toxicity.neighbours
        top_similarities = sorted(similarities[similarities > 0], reverse=True)[:5]
        assert [neighbour.cosine for neighbour in neighbours] == pytest.approx(
            top_similarities
        )
        assert all(
            neighbour.cosine == pytest.approx(similarities[neighbour.doc_id])
            for neighbour in neighbours
        )
        assert (row.toxicity.score >= 0.5) == (row.doc_id % 4 == 0)

    capped_model = ToxicityModel.fit(
        docs_df, labels_df, ToxicitySettings(max_examples=200, max_postings=60)
    )
    assert (
        0 < len(capped_model.index.weights) <= 60
        and len(capped_model.example_ids) < 200
    )


def test_holdout_scores_are_accurate_and_calibrated(spark, large_dir):
    scored_df = jobs.toxicity_scores(spark, large_dir).drop("terms", "neighbours")
    scored_df = scored_df.toPandas().merge(read_labels(spark, large_dir).toPandas())
    assert scored_df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_df.doc_id
    ]
    holdout_df = scored_df[scored_df.held_out]
    assert roc_auc(holdout_df.toxic, holdout_df.score) > 0.97
    assert holdout_df.predicted[holdout_df.toxic == 1].mean() > 0.9
    assert holdout_df.predicted[holdout_df.toxic == 0].mean() < 0.01
    assert holdout_df.score.mean() == pytest.approx(holdout_df.toxic.mean(), abs=0.015)


def test_scores_ignore_holdout_labels_and_extra_columns(spark, small_dir, tmp_path):
    flip_holdout_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_labels(spark, small_dir).selectExpr("doc_id", flip_holdout_expr)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_documents(spark, small_dir).select("doc_id", "text").repartition(3)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    original_df, rescored_df = (
        jobs.toxicity_scores(spark, data_dir) for data_dir in (small_dir, str(tmp_path))
    )
    assert dict(collect_sorted_rows(rescored_df, "doc_id", "score")) == pytest.approx(
        dict(collect_sorted_rows(original_df, "doc_id", "score"))
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 0), (None, 1), (1, None), (2, 0), (99, 1)]]
)
def test_scores_all_edge_case_rows(spark, labels):
    edge_case_df = create_edge_case_documents_df(spark)
    model = ToxicityModel.fit(edge_case_df, create_df(spark, LABEL_SCHEMA, labels))
    scored_df = model.score(edge_case_df)
    assert collect_sorted_rows(scored_df.drop("toxicity")) == collect_sorted_rows(
        edge_case_df
    )
    scores = scored_df.select("toxicity.score").collect()
    assert all(0 < score < (1 if labels else 0.5) for (score,) in scores)
    assert model.score(create_empty_documents_df(spark)).collect() == []
