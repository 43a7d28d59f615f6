"""Helpers for processing Arrow batches in slices, keeping task memory usage independent of batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 * 2**20


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_items(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its item, given the lengths of consecutive items."""
    item_offsets = offsets(lengths)
    return np.arange(item_offsets[-1]) - np.repeat(item_offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all keys are constant."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def slice_by_size(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices whose total item size is at most ``max_size``. An oversized item gets its own slice."""
    item_offsets = offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(item_offsets, item_offsets[start] + max_size, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column. Nulls are passed as empty strings, and invalid UTF-8 as U+FFFD."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield func(texts[chunk])

    return arrow_udf(apply, return_type)(make_valid_utf8(coalesce(text, lit(""))))
