"""Helpers for running vectorized Python functions over text in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from roadtally.workspace import distribute_package

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 256 * 1024


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into two arrays: each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    text: Column,
    *extra_cols: Column,
    limit: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of `text` and `extra_cols` in an Arrow UDF. Text is passed as valid, non-null UTF-8."""
    distribute_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk_slice in chunk_texts(columns[0], limit):
            results.append(func(*(column[chunk_slice] for column in columns)))
            # Arrow's memory pool would otherwise retain freed memory that NumPy and the executor cannot use.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return apply_in_chunks(F.make_valid_utf8(F.coalesce(text, F.lit(""))), *extra_cols)


def build_struct_lists(counts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an array of struct lists from flat field arrays, where list `i` holds the next `counts[i]` structs."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), structs)
