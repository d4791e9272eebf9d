"""Helpers for processing text batches as flat NumPy arrays within a Spark task.

A ragged array is stored as its concatenated values and its *offsets*: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from plantlake.llm.corpus import sanitized_text
from plantlake.sources.shipping import ship_library

# Texts are processed in slices of about this size to bound a task's working memory regardless of Spark's batch size.
SLICE_BYTES = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged-array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_flags_per_item(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flagged values in each item."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array with no nulls, without copying the bytes."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`strings_to_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES`` without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in zip(boundaries, boundaries[1:]))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches by applying :func:`iter_text_slices` to the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        if batch.num_rows
        for row_slice in iter_text_slices(batch["text"])
    )


def with_arrow_column(
    documents: DataFrame,
    name: str,
    result_type: pa.DataType,
    func: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Add or replace a column by applying ``func`` to slices of ``text`` in an Arrow UDF. Nulls are treated as empty."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    ship_library(documents.sparkSession)
    # The UDF is deterministic, but is marked otherwise so the optimizer doesn't re-evaluate it for each filter on it.
    udf = arrow_udf(apply_to_slices, from_arrow_type(result_type)).asNondeterministic()
    return documents.withColumn(name, udf(sanitized_text()))


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, from_arrow_schema(schema))
