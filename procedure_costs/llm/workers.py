"""Python worker utilities for limiting batch sizes and caching state across tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 21

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 512


class PerWorker[T]:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    A worker caches a broadcast value for as long as its tasks use that broadcast, so the instance
    is stored inside that value and released with it. A new worker builds its own instance.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about `max_bytes` of `text`. Individual texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        target_bytes = row_sizes.sum() // max(round(row_sizes.sum() / max_bytes), 1) + 1
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // target_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    # An idle worker would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def apply_in_slices(
    func: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply `func` to `texts` in slices to bound memory use. `func` must return one row per text."""
    return np.concatenate(
        [
            func(batch["text"])
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        ]
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting them from Arrow in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = strings.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
