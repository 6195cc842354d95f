"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from haulcast.llm.corpus import read_documents, read_labels, text_or_empty
from haulcast.llm.domains import DomainClassifier
from haulcast.llm.exact_duplicates import find_exact_duplicates
from haulcast.llm.fuzzy_lines import dedup_lines
from haulcast.llm.host_quality import evaluate_host_quality
from haulcast.llm.minhash import MinHash
from haulcast.llm.mixing import Mixture
from haulcast.llm.near_duplicates import find_near_duplicates
from haulcast.llm.pseudonyms import pseudonymise
from haulcast.llm.secret_scan import LITERAL, PATTERNS, scan_secrets
from haulcast.llm.sharding import shuffle_into_shards
from haulcast.llm.tokenization import Tokenizer
from haulcast.llm.toxicity import ToxicityModel

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.haulcast.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs only"

TOXICITY_THRESHOLD = 0.5

# Mixture weights for high-quality prose by language (unlisted ones pooled) and low-quality text.
OTHER_LANGUAGES, NOISY = "other", "noisy"
DOMAIN_WEIGHTS = {
    "en": 0.45,
    "de": 0.17,
    "fr": 0.17,
    "es": 0.15,
    OTHER_LANGUAGES: 0.03,
    NOISY: 0.03,
}


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their spans."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        warnings.warn(f"Anyone can undo these pseudonyms. Set {PSEUDONYM_KEY_SETTING}.")
    pseudonymised = pseudonymise(read_documents(spark, data_dir), key.encode())
    return pseudonymised.select(
        "doc_id", "text", size("pii_spans").alias("n_pii"), "pii_spans"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, data_dir), MinHash(threshold))


def domain_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of sampled copies."""
    docs = read_documents(spark, data_dir)
    return (
        fit_domain_mixture(docs, data_dir)
        .rates(docs)
        .select("doc_id", "source", "mix.*")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and examples that explain it."""
    docs = read_documents(spark, data_dir)
    return (
        train_toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "toxicity.score",
            (col("toxicity.score") >= TOXICITY_THRESHOLD)
            .cast("int")
            .alias("predicted"),
            "toxicity.terms",
            "toxicity.neighbours",
        )
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle with equal rows per shard.

    Adding a shard to this layout requires a reshuffle, so ``grown_shard`` is null.
    """
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return shuffle_into_shards(metadata, shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, smoothed source failure rates and ``kept`` flag."""
    return evaluate_host_quality(read_documents(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = Tokenizer(spark, model_file).round_trip(read_documents(spark, data_dir))
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier corpus lines."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with a digest and counts by pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(LITERAL)).cast("long").alias("n_literal"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on ``docs``, holding out a fifth of the labels for evaluation."""
    return ToxicityModel.fit(
        docs, read_labels(docs.sparkSession, data_dir).filter(~_is_held_out())
    )


def fit_domain_mixture(
    docs: DataFrame, data_dir: str, weights: Mapping[str, float] = DOMAIN_WEIGHTS
) -> Mixture:
    """Train a domain classifier on the labelled rows and fit sampling rates to match ``weights``.

    A labelled document's domain is ``NOISY`` if its quality is 0, and its language otherwise.
    """
    ratings = (
        read_labels(docs.sparkSession, data_dir)
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    domain = (
        when(col("quality") == 0, NOISY)
        .when(col("lang").isin(*weights), col("lang"))
        .when(col("lang").isNotNull(), OTHER_LANGUAGES)
    )
    labels = (
        docs.select("doc_id", "lang")
        .join(ratings, "doc_id")
        .withColumn("domain", domain)
    )
    return Mixture.fit(docs, DomainClassifier.fit(docs, labels, list(weights)), weights)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
