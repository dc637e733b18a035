"""NumPy and Arrow helpers for use inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def odd_hash_multiplier(seed: int) -> int:
    """Derive a well-mixed odd 64-bit multiplier from a seed."""
    return (
        int(
            splitmix64(
                np.array([(seed + 1) * 0x9E3779B97F4A7C15 % 2**64], np.uint64)
            )[0]
        )
        & ~7
        | 5
    )


def rolling_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute the polynomial hash of ``values[i : i + width]`` for each i, zero-padding past the end."""
    base = odd_hash_multiplier(seed)
    sums = np.zeros(len(values) + width, np.uint64)
    sums[1 : len(values) + 1] = values * np.full(len(values), base, np.uint64).cumprod()
    sums.cumsum(out=sums)
    return splitmix64(
        (sums[width:] - sums[:-width])
        * np.full(len(values), pow(base, -1, 2**64), np.uint64).cumprod()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values that are in ``value_set``, using a hash table lookup."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def duplicate_mask(values: pa.Array) -> np.ndarray:
    """Return a mask of the values that duplicate an earlier one."""
    indices = values.dictionary_encode().indices.to_numpy()
    return ~run_start_mask(np.maximum.accumulate(indices))


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of values as one binary value, which Spark transfers in a single copy, unlike an array."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    ).cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column without nulls into a flat array of values and the row offsets into it."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
