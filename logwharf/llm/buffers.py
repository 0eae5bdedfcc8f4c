"""Convert variable-length values between Arrow and NumPy within a task, without creating a Python object per value."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null string or binary values into a NumPy array and offsets (each start, plus the final end)."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``flat_values``. Inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat_values.itemsize),
        pa.py_buffer(flat_values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_bytes`` each, without splitting a text, to limit task memory usage."""
    batch_ids = unpack(texts)[1][:-1] // batch_bytes
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield slice(start, end)
        # Arrow's pool would otherwise retain freed memory for the worker's lifetime, and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
