"""Conversions between Arrow columns and the flat NumPy arrays that tasks compute on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_utf8(texts: pa.Array) -> pa.Array:
    """Texts as bytes, with null as empty."""
    return texts.cast(pa.binary()).fill_null(b"")


def to_strings(texts: pa.Array) -> list[str]:
    """Texts as Python strings, with null as empty and invalid bytes replaced."""
    return [text.decode(errors="replace") for text in to_utf8(texts).to_pylist()]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the offsets at which they start and the last ends."""
    values = to_utf8(values)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, values.offset * 4)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for the `items` between each two neighbouring `offsets`, without a copy."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * items.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(values: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The items of all binary `values`, as `cut_bytes` made them."""
    return flatten_bytes(values.combine_chunks())[0].view(dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def coalesce_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Neighbouring arrays joined until they have `size` items. No result is empty."""
    held, count = [], 0
    for array in arrays:
        held.append(array)
        count += len(array)
        if count >= size:
            whole = np.concatenate(held, dtype=array.dtype)
            held = []
            count = 0
            yield whole
    if count:
        yield np.concatenate(held, dtype=held[0].dtype)
