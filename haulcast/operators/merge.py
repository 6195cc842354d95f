"""Deduplicate rows by key and merge them into keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from haulcast.operators.clustering import rows_per_task
from haulcast.operators.joins import Lookup


def one_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``, or any row if it is omitted.

    Spark also applies the row-number limit before the shuffle, so each task emits at most one row
    per hot key. On wide rows this takes half the time of ``dropDuplicates``, which aggregates every
    column, and unlike ``distinct`` it lets unused columns be pruned from the scan.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*order or key[:1])
    )
    return rows.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def without_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate wide, file-backed rows like ``one_per_key``, shuffling only duplicate keys.

    Duplicates are detected by key hash, so a collision only shuffles an extra row. Falls back to a
    full shuffle if the input is small or there are too many duplicate keys to broadcast.
    """
    if rows.count() <= rows_per_task(rows.sparkSession):
        return one_per_key(rows, key)
    key_hash = xxhash64(*key)
    duplicate_hashes = Lookup.of(
        rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1")[["_hash"]]
    )
    if not duplicate_hashes.fits_broadcast:
        return one_per_key(rows, key)
    unique_rows, duplicate_rows = (
        rows.join(duplicate_hashes.as_join_side(), key_hash == col("_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(one_per_key(duplicate_rows, key))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns, treating nulls as oldest.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(F.max(struct(*order, *value_cols)).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*rows.columns)


def get_rows_to_insert(
    target: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key missing from ``target``, for an insert-only merge."""
    return one_per_key(rows, key).join(target.select(*key), list(key), "left_anti")


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` upserted by ``key``.

    Every column in ``updates`` overwrites the stored value, even with a null. Other columns keep
    their values and are null in inserted rows. A duplicate key in ``updates`` fails the job.
    """
    update_cols = [name for name in updates.columns if name not in key]
    duplicate_error = raise_error(
        concat(lit("Upsert key is repeated: "), to_json(struct(*key)))
    )
    update = when(count("*") > 1, duplicate_error).otherwise(
        first(struct(*update_cols))
    )
    updates_by_key = updates.groupBy(*key).agg(update.alias("_change"))

    has_update = col("_change").isNotNull()
    values = {
        name: when(has_update, col("_change")[name]).otherwise(col(name))
        for name in update_cols
    }
    return (
        target.join(updates_by_key, list(key), "full_outer")
        .withColumns(values)
        .select(*target.columns)
    )
