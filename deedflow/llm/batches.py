"""Helpers for processing Arrow batches in Python, with memory usage independent of Spark's batch sizes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from deedflow.session import ship_library

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is already configured.

    Each batch is copied several times off-heap, and Spark's default size suits numeric rows rather than text.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def make_row_udf(
    func: Callable, return_type: str, arrow_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each row, converting only one row to Python objects at a time.

    It is marked non-deterministic only to stop the optimizer from copying it into a filter and evaluating it twice.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    prepare_workers(SparkSession.active())
    return arrow_udf(process_batch, return_type).asNondeterministic()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Batches:
    """Yield batch slices with at most ``size`` bytes of ``column``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]))
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``starts[i]:stops[i]`` in order, returning each element's range index ``i`` and its value."""
    lengths = stops - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into a binary array. Spark copies binary in bulk, but lists per element."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and stops. Input must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]
