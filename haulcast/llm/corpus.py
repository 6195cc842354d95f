"""Read the corpus, build document keys and sample labelled examples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from haulcast.operators.merge import one_per_key
from haulcast.session import checkpoint, staged

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SAMPLING_BUCKETS = 2**40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table from ``data_dir``. It covers a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a join key that sorts documents by ID, with nulls last.

    The key includes a text hash, so different texts that share an ID are handled independently.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_rows(docs_df: DataFrame, **derived: Column) -> DataFrame:
    """Select the ``derived`` columns, nesting the input in a ``row`` struct to avoid collisions."""
    aliased_columns = [column.alias(name) for name, column in derived.items()]
    return docs_df.select(*aliased_columns, struct("*").alias("row"))


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by ID hash, returning doc_id, label and text.

    ``labels_df`` has the columns doc_id and label. Rows with a null in either are dropped, an ID
    with several labels gets the maximum, and the sample is deduplicated by text and label.
    """
    labelled_df = (
        labels_df.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled_df = checkpoint(labelled_df)
    # Downsample first so the final sort stays near ``limit`` rows, regardless of the label count.
    fraction = min(1.0, (2 * limit + 100) / max(labelled_df.count(), 1))
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    sampled_df = (
        labelled_df.filter(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, "doc_id")
        .limit(limit)
    )

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    return staged(one_per_key(hashed_df, ["text_hash", "label"], ["doc_id"]))
