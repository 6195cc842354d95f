"""Spark session setup and helpers for materializing intermediate results in shared storage."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM never JIT-compiles methods whose bytecode exceeds this size.
_HUGE_METHOD_LIMIT = 8_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings reduce per-job overhead, which dominates run time on a single machine.
SINGLE_MACHINE_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "haulcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to the current checkpoint directory, then to a directory in the Spark SQL warehouse,
    which is also shared. Sets the context's checkpoint directory if it has none.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    fallback_dir = (
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/haulcast-scratch"
    )
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir or fallback_dir
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/haulcast/{unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(
    rows: DataFrame, compression: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Like ``checkpoint``, but use Parquet to allow pruning and give the planner size estimates."""
    path = new_scratch_dir(rows.sparkSession)
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A chain of staged steps then only needs disk space for its largest shuffle, not for all of them.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap whole-stage codegen methods at the JIT size limit, unless a limit is already set."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, _HUGE_METHOD_LIMIT)


def unique_name() -> str:
    """Generate a unique directory name."""
    # The letter prefix stops Spark's partition type inference from parsing the name as a number,
    # which takes minutes for hex strings that have a huge exponent, such as 123456e123456789.
    return f"x{uuid.uuid4().hex[:16]}"


def side_by_side(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Submit independent Spark work concurrently and return the results in input order.

    Model fits and small writes are chains of short jobs that leave executors idle if run serially.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_properties(func), item) for item in items]
        return [future.result() for future in futures]
