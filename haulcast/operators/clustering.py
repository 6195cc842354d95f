"""Partitioning helpers that balance rows across tasks."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.haulcast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def cluster_by_snapshot(df: DataFrame) -> DataFrame:
    """Rebalance by snapshot date before writing multiple snapshots at once.

    Otherwise, every task would write a small file for every date. Spark splits large dates into
    partitions of the advisory size, so the output files are evenly sized.
    """
    return df.hint("rebalance", "snapshot_date")


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def repartition_by_load(
    df: DataFrame, key: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition by ``key`` into enough partitions for a step that processes ``total_rows`` rows.

    With the session's fixed partition count, memory per task would grow with the table.
    """
    max_task_rows = rows_per_task(df.sparkSession)
    if total_rows <= max_task_rows:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(total_rows / max_task_rows), parallelism), *key)


@contextmanager
def bounded_shuffles(spark: SparkSession, total_rows: int) -> Iterator[None]:
    """Temporarily increase the shuffle partition count if it is too low for ``total_rows``.

    Unlike ``repartition_by_load``, this allows partial aggregation of hot keys before the shuffle.
    """
    original_conf = {
        name: spark.conf.get(name)
        for name in (_PARTITIONS_SETTING, _COALESCE_PARTITIONS_SETTING)
    }
    num_partitions = math.ceil(total_rows / rows_per_task(spark))
    needs_more_partitions = num_partitions > int(original_conf[_PARTITIONS_SETTING])
    overrides = (
        {_PARTITIONS_SETTING: num_partitions, _COALESCE_PARTITIONS_SETTING: False}
        if needs_more_partitions
        else {}
    )
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.set(name, original_conf[name])
