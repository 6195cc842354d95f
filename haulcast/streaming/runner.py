"""Run checkpointed streaming queries that restart without losing or duplicating rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, substring_index
from pyspark.sql.streaming import StreamingQuery

from haulcast.sources.inputs import stream_table
from haulcast.sources.tables import TableSpec
from haulcast.sources.warehouse import Table, Warehouse

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a stream.

    Without an ``interval`` (e.g. ``"1 minute"``), the stream processes available data and stops.
    Streams that append changes to a table compact them every ``compact_every`` micro-batches.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    compact_every: int = 50


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the callback that writes each micro-batch under a run ID.

    An interrupted micro-batch is replayed with the same run ID, so ``store`` can stay idempotent by
    skipping writes it has already committed.
    """

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"


def stream_table_changes(
    table: Table,
    name: str,
    write_changes: Callable[[DataFrame, DataFrame, str], None],
    pace: TriggerConfig,
) -> Stream:
    """Build a stream that passes a table's inserted and deleted rows to ``write_changes``.

    It reads the table's journal rather than its data files, so it never sees uncommitted writes.
    """
    reader = table.spark.readStream.option("pathGlobFilter", "*.json")
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    version_col = (
        substring_index("_metadata.file_name", ".", 1).cast("long").alias("version")
    )

    def process_commits(versions: DataFrame, run_id: str) -> None:
        write_changes(
            *table.read_changes(row.version for row in versions.collect()), run_id
        )

    commits = reader.text(table.journal_path).select(version_col)
    return Stream(f"{name}-of-stored", commits, process_commits)


def stream_new_rows(
    source: Warehouse,
    spec: TableSpec,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    pace: TriggerConfig,
) -> Stream:
    """Stream new rows from the warehouse table if it exists, otherwise from source files."""
    if (table := source.table(spec)).exists():
        return stream_table_changes(
            table,
            name,
            lambda inserted, _deleted, run_id: write_batch(inserted, run_id),
            pace,
        )
    return Stream(
        name,
        stream_table(source.spark, source.root, spec, pace.files_per_batch),
        write_batch,
    )


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], watermark_delay: str | None
) -> DataFrame:
    """Keep the first row per key, assuming rows with the same key are exact duplicates.

    Keys stay in state indefinitely unless duplicates are known to arrive within ``watermark_delay``
    (e.g. ``"30 days"``). The watermark uses processing time, so no row is dropped as late data.
    """
    deduped_df = deduplicate_arrow_batches(stream_df)
    if watermark_delay is None:
        return deduped_df.dropDuplicates(list(key_cols))
    watermarked_df = deduped_df.withColumn(
        "_arrived", current_timestamp()
    ).withWatermark("_arrived", watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark(list(key_cols)).drop("_arrived")


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so it would shuffle every duplicate
    of a hot key to a single task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_partition, df.schema)


def run_streams(warehouse: Warehouse, pace: TriggerConfig, *streams: Stream) -> None:
    """Run the streams sequentially or, with a trigger interval, concurrently until one stops.

    Checkpoints are stored in the warehouse alongside the tables.
    """
    with ExitStack() as stack:
        queries = []
        for stream in streams:
            queries.append(_start_query(warehouse, pace, stream))
            stack.callback(queries[-1].stop)
            if not pace.interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue


def _start_query(
    warehouse: Warehouse, pace: TriggerConfig, stream: Stream
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.rows.writeStream.outputMode(stream.output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{stream.name}")
        .foreachBatch(
            lambda batch_df, batch_id: stream.store(
                batch_df, f"{stream.name}-{batch_id}"
            )
        )
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(warehouse.spark):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep streaming state off the heap, unless a provider is already configured."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
