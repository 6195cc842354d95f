"""Corpus preprocessing pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory that holds
the labels. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    size,
    struct,
    when,
)

from haulcast.llm.corpus import read_documents
from haulcast.llm.fuzzy_lines import dedup_lines
from haulcast.llm.jobs import (
    TOXICITY_THRESHOLD,
    fit_domain_mixture,
    train_toxicity_model,
)
from haulcast.llm.near_duplicates import remove_near_duplicates
from haulcast.llm.tokenization import Tokenizer
from haulcast.session import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Null text is scored as empty."""
    packed_df = docs.select("text", struct("*").alias("row"))
    scored_df = train_toxicity_model(docs, data_dir).score(packed_df)
    return scored_df.filter(col("toxicity.score") < TOXICITY_THRESHOLD).select("row.*")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    Documents with no lines removed, including null or empty ones, pass through unchanged.
    """
    # Blank the text inside the struct to avoid shuffling it twice.
    metadata = struct("*").withField("text", lit(""))
    deduped_df = dedup_lines(docs.select("doc_id", "text", metadata.alias("row")))
    is_unchanged = col("lines_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = row.withField("n_chars", length("text").cast("long"))
        row = when(is_unchanged, row).otherwise(updated_row)
    return deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).select(
        inline(array(row))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, plus all documents with no words."""
    return remove_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample to match the domain weights. Documents with no words are dropped."""
    return fit_domain_mixture(docs, data_dir).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no token IDs."""
    tokenized_df = Tokenizer(spark).round_trip(docs.select("doc_id", "text"))
    return tokenized_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet in the shared directory."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
