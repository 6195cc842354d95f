"""Near-duplicate detection with b-bit MinHash.

LSH banding generates candidates. Their similarity is then estimated by popcount on the packed b-bit
signatures, so only documents with a likely match are read a second time. Links are verified on the
full shingle sets, and their connected components form the duplicate groups.

Documents with identical shingle sets are deduplicated first, so a group of copies costs the same as
one document. Text that is null or has no words has an empty set and is never linked. Null ids sort
last. Rows with the same id and text count as one document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, xxhash64

from haulcast.llm.components import find_component_roots, with_component_root
from haulcast.llm.corpus import document_key, pack_rows
from haulcast.llm.crowds import BlockSize, link_large_families
from haulcast.llm.minhash import SKETCH_TYPE, MinHash
from haulcast.llm.tiles import find_tile_links
from haulcast.llm.workers import make_text_udf
from haulcast.operators.joins import Lookup
from haulcast.operators.merge import one_per_key
from haulcast.session import staged


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` marks
    that representative document. Other columns are ignored. Empty input yields no rows.
    """
    return _with_components(docs, minhash, block_size).select(
        "key.doc_id",
        "n_shingles",
        col("root.doc_id").alias("component_id"),
        (col("key") == col("root")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Keep the first document of each group with all its columns, deduplicating repeated rows."""
    duplicate_keys = (
        _with_components(docs, minhash, block_size).filter("key != root").select("key")
    )
    # Match the stored key's exact type so the join does not shuffle the texts a second time.
    key = document_key().cast(duplicate_keys.schema["key"].dataType)
    unique_docs = one_per_key(pack_rows(docs, key=key), ["key"])
    return unique_docs.join(duplicate_keys.distinct(), "key", "left_anti").select(
        "row.*"
    )


def _with_components(
    docs: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    sketch_udf = make_text_udf(docs.sparkSession, minhash.sketch, SKETCH_TYPE)
    with_sketch = docs.select(
        document_key().alias("key"), sketch_udf("text").alias("sketch")
    )
    sketches = staged(with_sketch.select("key", "sketch.*"))
    unique_sketches = one_per_key(
        sketches.filter("n_shingles > 0"), ["digest"], ["key"]
    )
    unique_sketches = staged(unique_sketches.withColumn("node", xxhash64("digest")))

    candidates = _with_texts(
        _find_candidates(unique_sketches, minhash, block_size), docs
    )
    links = find_tile_links(candidates.filter("NOT is_crowded"), ["family"], minhash)
    large_families = candidates.filter("is_crowded")
    if not large_families.isEmpty():
        links = links.union(link_large_families(large_families, minhash, block_size))

    roots = find_component_roots(links.select("key", "root"))
    roots_by_digest = with_component_root(
        unique_sketches.select("digest", "key"), roots, "key"
    ).drop("key")
    joined = sketches.select("key", "n_shingles", "digest").join(
        roots_by_digest, "digest", "left"
    )
    return joined.withColumn("root", coalesce("root", "key"))


def _group_into_families(unique_sketches: DataFrame) -> DataFrame:
    """Return (family, node) rows such that any two nodes sharing a band also share a family.

    Similar documents share many LSH buckets. To compare them once rather than once per band, each
    bucket is assigned to the family of the smallest node that its own smallest node collides with.
    Propagation stops at two hops, so chance collisions cannot chain the corpus into one family.
    """
    entries = unique_sketches.select(explode("bands").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    shared_buckets = staged(buckets.filter("n > 1").drop("n"))
    collisions = staged(
        entries.join(shared_buckets, "bucket").select("node", "pivot").distinct()
    )
    pivot_families = staged(
        collisions.groupBy("node").agg(F.min("pivot")).toDF("pivot", "family")
    )
    return collisions.join(pivot_families, "pivot").select("family", "node").distinct()


def _find_candidates(
    unique_sketches: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    """Return small-family members with a likely signature match, plus all large-family members."""
    signatures = unique_sketches.select("node", "key", "n_shingles", "signature")
    members = staged(_group_into_families(unique_sketches).join(signatures, "node"))
    family_flags = members.groupBy("family").agg(
        (block_size.blocks() > 1).alias("is_crowded")
    )
    members = Lookup.of(family_flags.filter("is_crowded")).join_to(
        members, ["family"], spread_by=["node"]
    )
    members = members.fillna(False, ["is_crowded"])

    small_families = members.filter("NOT is_crowded")
    candidate_links = find_tile_links(small_families, ["family"], minhash)
    linked_keys = candidate_links.select(
        "family", explode(array("key", "root")).alias("key")
    )
    matched = small_families.join(linked_keys, ["family", "key"], "left_semi")
    return staged(matched.unionByName(members.filter("is_crowded")))


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    candidate_keys = Lookup.of(candidates.select("key").distinct())
    keyed_docs = docs.select(document_key().alias("key"), "text")
    texts = one_per_key(
        keyed_docs.join(candidate_keys.as_join_side(), "key", "left_semi"), ["key"]
    )
    return staged(candidates.join(texts, "key"))
