"""Arrow and NumPy array helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_lists(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a 1-D NumPy array."""
    return np.asarray(pc.list_flatten(list_array))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(list_array).reshape(len(list_array), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values *= ODD_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values
