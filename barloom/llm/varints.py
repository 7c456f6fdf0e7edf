"""Encode and decode rows of integers as LEB128 varints, with seven data bits per byte."""

import numpy as np
import pyarrow as pa

from barloom.llm.texts import flatten_bytes, run_offsets


def pack(
    rows: np.ndarray, sizes: np.ndarray | None = None, ascending: bool = False
) -> pa.Array:
    """Encode consecutive runs of `sizes` rows as one binary value each (default: a single run).

    If the first column is `ascending` within each run, it is delta-encoded.
    """
    row_offsets = run_offsets([len(rows)] if sizes is None else sizes)
    values = np.array(rows, np.int64, order="C")
    if ascending:
        run_starts = row_offsets[:-1][np.diff(row_offsets) > 0]
        values[1:, 0] -= rows[:-1, 0]
        values[run_starts, 0] = rows[run_starts, 0]
    values = values.ravel().view(np.uint64)
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    positions = run_offsets(byte_lengths)
    byte_offsets = positions[row_offsets * rows.shape[1]]
    data = np.empty(positions[-1], np.uint8)
    positions = positions[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    encoded: pa.Array | pa.ChunkedArray, num_columns: int, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode all binary values into one matrix, and return it with each value's row count."""
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    data, byte_offsets = flatten_bytes(encoded)
    ends = np.flatnonzero(data < 128)
    row_offsets = np.searchsorted(ends, byte_offsets) // num_columns
    values = data[ends].astype(np.int64)
    # Index -1 wraps to the last byte, which has no continuation bit and so stops the backward scan.
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    rows = values.reshape(-1, num_columns)
    sizes = np.diff(row_offsets)
    if ascending:
        prefix_sums = run_offsets(rows[:, 0])
        rows[:, 0] = prefix_sums[1:] - np.repeat(prefix_sums[row_offsets[:-1]], sizes)
    return rows, sizes
