"""Utilities for processing text in Arrow batches of bounded byte size."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime import ship_library

# Intermediate arrays use roughly ten times as much memory as the input text.
SLICE_BYTES = 4 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 * 2**20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already configured.

    Each batch is held off-heap twice: once by the executor JVM and once by the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def releasing(task: BatchTransform) -> BatchTransform:
    """Wrap a task to release unused worker memory to the OS before and after it runs.

    Workers are reused across tasks. Arrow and numpy each retain freed memory in their own
    allocators, so a worker would otherwise accumulate the peak allocations of different steps.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from task(batches)
        _release_memory()

    return wrapper


def split_batch(
    batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries, about every ``size`` bytes or list items of ``column``."""
    values = batch.column(column)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((lengths.cumsum() - lengths) // size, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def extend(
    df: DataFrame,
    column: str,
    result_ddl: str,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns defined by ``result_ddl``, calling ``compute`` on each batch slice."""
    ship_library(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = df.drop(*result_schema.names).columns
    # Alias the other columns by position, since Python tasks do not support every column name.
    aliases = [name if name == column else f"_{i}" for i, name in enumerate(df.columns)]
    passthrough_aliases = [
        alias
        for alias, name in zip(aliases, df.columns, strict=True)
        if name in passthrough_cols
    ]
    output_names = passthrough_aliases + result_schema.names

    @releasing
    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, column, size):
                yield pa.record_batch(
                    [
                        *sub_batch.select(passthrough_aliases).columns,
                        *compute(sub_batch),
                    ],
                    output_names,
                )

    aliased_df = df.toDF(*aliases)
    extended_df = aliased_df.mapInArrow(
        extend_batches,
        StructType([*aliased_df[passthrough_aliases].schema, *result_schema]),
    )
    return extended_df.toDF(*passthrough_cols, *result_schema.names)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_strings(values: pa.Array) -> Iterator[str]:
    """Iterate over a string array, converting values to Python objects in batches."""
    for start in range(0, len(values), 4096):
        yield from values.slice(start, 4096).to_numpy(zero_copy_only=False)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
