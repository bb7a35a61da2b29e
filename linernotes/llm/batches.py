"""Arrow helpers that keep the working set of a Python task small."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the content size, so that batches of empty rows are also bounded.
_ROW_BYTES = 64


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding `target_size` by less than its last item's size."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `max_bytes` each, measured over the given non-null columns."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, max_bytes))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches to about `target_bytes` each, measured over a non-null column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        for row_slice in slice_by_size(sizes, target_bytes // 16 + 1):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, with values delimited by byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
