"""Convert Spark array columns to NumPy arrays."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix, with nulls as NaN."""
    flat = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
