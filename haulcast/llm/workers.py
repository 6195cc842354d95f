"""Helpers for running this package's Arrow UDFs on the executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from haulcast.sources.package import ship_package

# Working memory is tens of times the input text size, so batches are processed in slices.
SLICE_BYTES = 2**20

# Several copies of each batch are held off-heap. Spark's default size is too large for text.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap the session's Arrow batch size, unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes whole texts to ``func``, about a megabyte at a time.

    Nulls are passed as empty strings. As a side effect, this caps the session's Arrow batches at a
    few megabytes, unless a limit is already configured.
    """
    prepare_workers(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch))
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_to_slices, return_type)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``SLICE_BYTES`` each, with nulls as ``""``."""
    texts = texts.fill_null("")
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
