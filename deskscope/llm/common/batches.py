"""Apply NumPy functions to a text column in chunks of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

ArrowBatchFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(func: ArrowBatchFunc) -> ArrowBatchFunc:
    """Wrap ``func`` to release unused memory to the OS when it finishes.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain their peak memory usage.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return wrapper


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` without splitting any text. Nulls become empty strings."""
    if not len(texts):
        return
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        # Copy the slice first: Arrow can produce incorrect offsets when casting a sliced array to large_string.
        yield pa.concat_arrays([texts[start:end]]).fill_null("").cast(pa.large_string())


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It is called once per chunk and never receives nulls."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in map(text_chunks, batches):
            yield from map(func, chunks)
            _release_memory()

    return F.arrow_udf(process_batches, return_type)(text.cast("string"))


def concat_text_bytes(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``prefix`` to each text and return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets."""
    values = texts.cast(pa.large_binary())
    if prefix:
        values = pc.binary_replace_slice(values, 0, 0, prefix)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def arrow_to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any non-nested type to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    return arrow_to_numpy(lists.flatten()).reshape(len(lists), -1)
