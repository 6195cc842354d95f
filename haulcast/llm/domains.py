"""A text classifier that predicts the probability of each domain."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, explode, lit, pmod

from haulcast.llm.arrays import to_list_array, to_matrix, hash_words
from haulcast.llm.corpus import sample_labelled_examples
from haulcast.llm.workers import make_text_udf

WORD_BUCKETS = 2**17

# Smoothing weight for interpolating a word's per-domain probability with its pooled probability.
_POOLED_SHARE = 0.1
_CALIBRATION_ONE_IN = 5
_INVERSE_TEMPERATURES = np.geomspace(0.05, 50, 19)
_DAMPING_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)
_ROW_TYPE = "tokens long, values array<double>"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words, calibrated by temperature scaling on held-out examples.

    The log-likelihood of a text of ``n`` words is scaled by ``sharpness / n ** damping``.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_examples: int = 20_000,
    ) -> "DomainClassifier":
        """Train on a sample of at most ``max_examples`` rows of ``labels`` (doc_id, domain).

        Labels outside ``domains`` are ignored, and domains without examples are dropped. If there
        are no examples at all, the model predicts a uniform distribution over all domains.
        """
        valid_labels = labels.filter(col("domain").isin(*domains))
        valid_labels = valid_labels.select("doc_id", col("domain").alias("label"))
        examples = sample_labelled_examples(docs, valid_labels, max_examples)
        class_counts = dict(examples.groupBy("label").count().collect())
        domains = tuple(
            domain for domain in domains if domain in class_counts or not class_counts
        )
        label_index = array_position(lit(list(domains)), col("label")) - 1
        examples = examples.withColumn("label", label_index)

        is_held_out = pmod("text_hash", lit(_CALIBRATION_ONE_IN)) == 0
        log_priors = np.log([class_counts.get(domain, 1) for domain in domains])
        model = cls(
            domains,
            log_priors,
            _log_likelihoods(examples.filter(~is_held_out), domains),
        )
        return model._tempered_on(examples.filter(is_held_out))

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token (word) count and a row of domain probabilities for each text."""
        token_counts, evidence = self._evidence(texts)
        return token_counts, np.exp(self._log_posteriors(token_counts, evidence))

    def membership(self, spark: SparkSession) -> Column:
        """Return a struct of the token count (``tokens``) and posteriors (``values``) of ``text``."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def classify(texts: pa.Array) -> pa.Array:
            return _to_struct_array(*broadcast_model.value.posteriors(texts))

        return make_text_udf(spark, classify, _ROW_TYPE)("text")

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buckets, offsets = _word_buckets(texts)
        lengths = np.diff(offsets)
        evidence = np.zeros((len(texts), len(self.domains)))
        word_scores = self.log_likelihoods.take(buckets, axis=0)
        evidence[lengths > 0] = np.add.reduceat(
            word_scores, offsets[:-1][lengths > 0], dtype=float
        )
        return lengths, evidence

    def _log_posteriors(
        self, token_counts: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness / np.maximum(token_counts, 1) ** self.damping
        logits = self.log_priors + scale[:, None] * evidence
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def _tempered_on(self, examples: DataFrame) -> "DomainClassifier":
        evidence_udf = make_text_udf(
            examples.sparkSession,
            lambda texts: _to_struct_array(*self._evidence(texts)),
            _ROW_TYPE,
        )
        rows = (
            examples.select("label", evidence_udf("text").alias("row"))
            .toArrow()
            .flatten()
        )
        if not len(rows):
            return self
        token_counts = rows["row.tokens"].to_numpy()
        evidence = to_matrix(rows["row.values"])
        label_indices = np.arange(len(rows)), rows["label"].to_numpy()
        candidates = (
            replace(self, sharpness=sharpness, damping=damping)
            for sharpness, damping in itertools.product(
                _INVERSE_TEMPERATURES.tolist(), _DAMPING_GRID
            )
        )
        return max(
            candidates,
            key=lambda model: model._log_posteriors(token_counts, evidence)[
                label_indices
            ].sum(),
        )


def _log_likelihoods(examples: DataFrame, domains: Sequence[str]) -> np.ndarray:
    """Return the log ratio of per-domain to pooled probability for each word bucket and domain."""

    def to_bucket_lists(texts: pa.Array) -> pa.Array:
        buckets, offsets = _word_buckets(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), buckets)

    buckets_udf = make_text_udf(examples.sparkSession, to_bucket_lists, "array<long>")
    words = examples.select(explode(buckets_udf("text")).alias("bucket"), "label")
    totals = words.groupBy("bucket", "label").count().toArrow()
    counts = np.zeros((WORD_BUCKETS, len(domains)))
    counts[totals["bucket"].to_numpy(), totals["label"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    pooled_probs = (counts.sum(axis=1, keepdims=True) + 1 / WORD_BUCKETS) / (
        counts.sum() + 1
    )
    domain_probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log(
        (1 - _POOLED_SHARE) * domain_probs / pooled_probs + _POOLED_SHARE
    ).astype(np.float32)


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts)
    return (hashes & (WORD_BUCKETS - 1)).view(np.int64), offsets


def _to_struct_array(token_counts: np.ndarray, values: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [token_counts, to_list_array(values)], ["tokens", "values"]
    )
