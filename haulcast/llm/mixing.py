"""Resample a corpus to target domain weights using soft domain membership.

A document with ``t`` tokens and posteriors ``p``, sampled at rate ``r``, contributes ``r * t * p``
to the expected per-domain token totals. The rates are a non-negative least-squares fit of those
totals to the targets, solved by accelerated projected gradient descent.

Each step is one Spark aggregation over the posteriors. A rate's gradient is the dot product of the
document's posteriors and one small vector, so only those vectors are stored. Executors replay them
to recompute their documents' rates, and no per-document state is rewritten or collected.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from haulcast.llm.arrays import to_list_array, to_matrix
from haulcast.llm.corpus import document_key
from haulcast.llm.domains import DomainClassifier
from haulcast.llm.workers import make_text_udf
from haulcast.session import staged

_SAMPLING_BUCKETS = 2**40


@dataclass(frozen=True)
class MixSettings:
    """Output size, as a multiple of the corpus token count, and solver limits.

    Fitting stops when every total is within ``tolerance`` of its target, as a fraction of the mix,
    or when the totals stall because the targets are infeasible. ``max_rate`` caps how often a
    document is repeated, which can leave a scarce domain below its target weight.
    """

    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class DescentHistory:
    """The initial rate shared by all documents and the (momentum, gradient) of each step."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def replay(self, tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps to compute sampling rates. Documents with no tokens get rate 0."""
        rates = prev_rates = np.full(len(tokens), self.start)
        for momentum, gradient in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            rates, prev_rates = (
                np.clip(lookahead - posteriors @ gradient, 0, self.max_rate),
                rates,
            )
        return np.where(tokens > 0, rates, 0.0)

    def rate(self, membership: Column) -> Column:
        """Return the sampling rate for a precomputed domain membership column."""

        def replay_batch(batch: pa.Array) -> pa.Array:
            tokens = batch.field("tokens").to_numpy()
            posteriors = to_matrix(batch.field("values"))
            return pa.array(self.replay(tokens, posteriors))

        return arrow_udf(replay_batch, "double")(membership)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token totals for each domain."""

    classifier: DomainClassifier
    descent: DescentHistory
    targets: dict[str, float]
    expected: dict[str, float]
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        settings: MixSettings = MixSettings(),
    ) -> "Mixture":
        """Fit sampling rates for ``docs``. Weights are normalised over the classifier's domains.

        If the targets cannot be met, warn and return the closest fit.
        """
        domain_weights = np.array(
            [weights[domain] for domain in classifier.domains], float
        )
        if domain_weights.min() < 0 or not domain_weights.any():
            raise ValueError(
                "Weights must not be negative, and one known domain needs a weight."
            )
        memberships = staged(
            docs.select(classifier.membership(docs.sparkSession).alias("member"))
        )
        overlap = _compute_overlap_matrix(memberships, len(domain_weights))
        targets = domain_weights / domain_weights.sum() * settings.size * overlap.sum()
        descent, totals = _run_gradient_descent(memberships, overlap, targets, settings)

        by_domain = [
            dict(zip(classifier.domains, counts.tolist()))
            for counts in (targets, totals)
        ]
        if np.abs(totals - targets).max() > settings.tolerance * targets.sum():
            warnings.warn(
                "The targets {} are out of reach; expect {}.".format(*by_domain)
            )
        return cls(classifier, descent, *by_domain, settings.seed)

    def rates(self, docs: DataFrame) -> DataFrame:
        """Add a ``mix`` struct column with ``tokens``, ``posteriors``, ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a hash of the document, so its expected
        value is the rate and duplicate rows get the same count. Null or empty text has rate 0. An
        existing ``mix`` column is replaced and all others pass through. Empty input yields no rows.
        """
        mixture_bc = docs.sparkSession.sparkContext.broadcast(self)

        def compute_rates(texts: pa.Array) -> pa.Array:
            tokens, posteriors = mixture_bc.value.classifier.posteriors(texts)
            rates = mixture_bc.value.descent.replay(tokens, posteriors)
            fields = {
                "tokens": tokens,
                "values": to_list_array(posteriors),
                "rate": rates,
            }
            return pa.StructArray.from_arrays(fields.values(), fields.keys())

        return_type = "tokens long, values array<double>, rate double"
        membership = make_text_udf(docs.sparkSession, compute_rates, return_type)(
            "text"
        )
        rate = membership["rate"]
        doc_hash = xxhash64(lit(f"mix {self.seed}"), document_key())
        uniform_draw = pmod(doc_hash, lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
        domain_names = lit(list(self.classifier.domains))
        mix = struct(
            membership["tokens"].alias("tokens"),
            map_from_arrays(domain_names, membership["values"]).alias("posteriors"),
            rate.alias("rate"),
            floor(rate + uniform_draw).cast("int").alias("copies"),
        )
        return docs.withColumn("mix", mix)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, emitting each row ``copies`` times with all of its columns."""
        with_rates = self.rates(docs.select("doc_id", "text", struct("*").alias("row")))
        return with_rates.select(inline(array_repeat("row", col("mix.copies"))))


def _compute_overlap_matrix(memberships: DataFrame, n_domains: int) -> np.ndarray:
    """Compute pairwise token overlap between domains. Each row sums to its domain's token total."""
    tokens = col("member.tokens")
    posteriors = col("member.values")
    by_domain = memberships.select(
        "member", posexplode(posteriors).alias("domain", "share")
    )
    agg_exprs = [F.sum(tokens * col("share") * posteriors[i]) for i in range(n_domains)]
    overlap = np.zeros((n_domains, n_domains))
    for domain, *row in by_domain.groupBy("domain").agg(*agg_exprs).collect():
        overlap[domain] = row
    return overlap


def _run_gradient_descent(
    memberships: DataFrame,
    overlap: np.ndarray,
    targets: np.ndarray,
    settings: MixSettings,
) -> tuple[DescentHistory, np.ndarray]:
    """Fit the rates and return the descent history with the resulting expected token totals.

    Residuals are preconditioned with the pseudo-inverse of the overlap matrix. This makes a unit
    step size stable and treats domains equally regardless of their size or similarity.
    """
    descent = DescentHistory(min(settings.size, settings.max_rate), settings.max_rate)
    totals = prev_totals = descent.start * overlap.sum(axis=1)
    preconditioner = np.linalg.pinv(overlap, hermitian=True, rtol=1e-9)
    abs_tol = settings.tolerance * targets.sum()
    momentum_steps = 0
    stalled_steps = 0

    def loss(expected: np.ndarray) -> float:
        return (expected - targets) @ preconditioner @ (expected - targets)

    for _ in range(settings.max_steps):
        if np.abs(totals - targets).max() <= abs_tol or stalled_steps == 2:
            break
        # Adaptive restart: build up momentum while the loss decreases and reset it on overshoot.
        momentum_steps = momentum_steps + 1 if loss(totals) < loss(prev_totals) else 0
        momentum = max(momentum_steps - 1, 0) / (momentum_steps + 2)
        gradient = preconditioner @ (
            totals + momentum * (totals - prev_totals) - targets
        )
        descent = replace(descent, steps=(*descent.steps, (momentum, gradient)))

        sampled_tokens = descent.rate(col("member")) * col("member.tokens")
        agg_exprs = [
            F.sum(col("drawn") * col("member.values")[i]) for i in range(len(targets))
        ]
        totals, prev_totals = (
            np.array(
                memberships.withColumn("drawn", sampled_tokens).agg(*agg_exprs).first()
            ),
            totals,
        )
        stalled_steps = (
            stalled_steps + 1
            if np.abs(totals - prev_totals).max() <= abs_tol / 100
            else 0
        )
    return descent, totals
