"""Link near-duplicate documents within a tile, a group small enough for one task.

Each tile returns a spanning forest rather than all matching pairs. Documents already in the same
connected component are never compared.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulcast.llm.arrays import to_matrix, lengths_to_offsets
from haulcast.llm.minhash import MinHash
from haulcast.sources.package import ship_package


def find_tile_links(
    members_df: DataFrame, tile_cols: Sequence[str], minhash: MinHash
) -> DataFrame:
    """Return (family, key, root) for every member connected to an earlier member of its tile.

    ``members_df`` has ``key`` and ``signature`` columns. If it also has ``text``, links are
    verified on the full shingle sets; otherwise they are only candidates that the signatures cannot
    rule out. Members are ordered by ``side`` and ``key``. When ``across`` is true, only pairs
    between side 0 and side 1 are compared.
    """
    ship_package(members_df.sparkSession)
    defaults = {"side": lit(0), "across": lit(False)}
    members_df = members_df.withColumns(
        {k: v for k, v in defaults.items() if k not in members_df.columns}
    )
    schema = members_df.select("family", "key", col("key").alias("root")).schema

    def link_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("key", "ascending")])
        roots = _find_local_roots(table, minhash)
        links = table.select(["family", "key"]).append_column(
            "root", table["key"].take(roots)
        )
        return links.filter(roots != np.arange(len(table)))

    return members_df.groupBy(*tile_cols).applyInArrow(link_tile, schema.toNullable())


def _find_local_roots(table: pa.Table, minhash: MinHash) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    signatures = to_matrix(table["signature"])
    verify = (
        _make_jaccard_verifier(table["text"], minhash)
        if "text" in table.column_names
        else None
    )
    left_count = int((table["side"].to_numpy() == 0).sum())
    num_probes, min_candidate = (
        (left_count,) * 2 if table["across"][0].as_py() else (len(table) - 1, 0)
    )

    roots = np.arange(len(table))
    for row in range(num_probes):
        start = max(row + 1, min_candidate)
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates):
            estimates = minhash.estimate(signatures[row], signatures[candidates])
            candidates = candidates[estimates >= minhash.lowest_estimate]
        if len(candidates) and verify:
            candidates = candidates[verify(row, candidates)]
        if len(candidates):
            is_merged = np.zeros(len(table), bool)
            is_merged[roots[candidates]] = is_merged[roots[row]] = True
            roots[is_merged[roots]] = is_merged.argmax()
    return roots


def _make_jaccard_verifier(
    texts: pa.ChunkedArray, minhash: MinHash
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a function that checks which of a row's candidates meet the exact Jaccard threshold."""
    shingle_sets = minhash.shingle_sets(texts.combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    is_in_row = np.zeros(len(unique_shingles), np.int32)

    def verify(row: int, candidates: np.ndarray) -> np.ndarray:
        is_in_row[shingle_sets[row]] = 1
        hits = is_in_row[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        is_in_row[shingle_sets[row]] = 0
        intersections = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return minhash.reaches_threshold(
            intersections, sizes[row] + sizes[candidates] - intersections
        )

    return verify
