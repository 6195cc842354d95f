"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulcast.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import create_df

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "key row root digest place sender piece rank node label member line count kept host a.b `q`"
).split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return edited


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def _build_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    short_text, long_text = (
        " ".join(random_words(rng, count)) for count in (80, 60_000)
    )
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n\r\n", "en", "a", 5),
        (4, short_text, "en", "a", 1),
        (4, short_text, "en", "a", 1),
        (4, "another text under the same id", "de", "b", 1),
        (5, short_text, "en", None, 1),
        (None, short_text, "fr", "b", 1),
        (None, "no id at all", "fr", "b", 1),
        (6, long_text, "en", "a", 1),
        (7, f"first {long_text} last", "en", "a", 1),
        (8, "ÄÖ ▁ 漢字 😀 \x00   İ", "zz", "c", 1),
        (None, None, None, None, None),
    ]


EDGE_CASE_ROWS = _build_edge_case_rows()


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and long texts, duplicates, and clashing column names."""
    extra_cols = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).select("*", *extra_cols)


def create_empty_documents_df(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the documents schema."""
    return create_df(spark, DOCUMENTS_SCHEMA, [])


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    roots, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unconverged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
