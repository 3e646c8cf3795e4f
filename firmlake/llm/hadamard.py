"""Exact nearest-neighbour codebook search in the Walsh-Hadamard domain.

The transform needs only additions and subtractions, and scales every squared distance by the padded
vector dimension. It tends to concentrate distance in the low-sequency coefficients (those with few
sign changes), so a partial distance search in that order prunes most entries early. No
floating-point arithmetic is used.
"""

import numpy as np

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import run_bounds

register_pickle_by_value(__name__)


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power of two and return its transform in sequency order."""
    num_vectors, dim = vectors.shape
    levels = max(dim - 1, 0).bit_length()
    values = np.zeros((num_vectors, 1 << levels), vectors.dtype)
    values[:, :dim] = vectors
    for level in range(levels):
        halves = values.reshape(num_vectors, 1 << (levels - level - 1), 2, 1 << level)
        low, high = halves[:, :, 0], halves[:, :, 1]
        halves[:, :, 0], halves[:, :, 1] = low + high, low - high
    # The index of the coefficient with n sign changes is the bit-reversed Gray code of n.
    sequency_order = [
        int(f"{n ^ n >> 1:0{levels}b}"[::-1], 2) for n in range(1 << levels)
    ]
    return values[:, sequency_order]


def nearest_entries(
    vectors: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of the nearest codebook entry for each integer vector.

    Ties go to the lower index. Arbitrary-precision integers are used if int64 could overflow.
    """
    padded_dim = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    max_abs_diff = int(abs(vectors).max(initial=0)) + int(abs(codebook).max(initial=0))
    dtype = np.int64 if (padded_dim * max_abs_diff) ** 2 < 2**63 else object
    queries = walsh_hadamard(vectors.astype(dtype))
    codewords = walsh_hadamard(codebook.astype(dtype))

    # Bound the search by the full distance to the entry that is nearest on the first coefficient.
    partial_dist = (queries[:, :1] - codewords[:, 0]) ** 2
    upper_bound = ((queries - codewords[partial_dist.argmin(axis=1)]) ** 2).sum(axis=1)
    rows, candidates = np.nonzero(partial_dist <= upper_bound[:, None])
    partial_dist = partial_dist[rows, candidates]
    for query_coeffs, codeword_coeffs in zip(
        queries.T[1:], codewords.T[1:], strict=True
    ):
        partial_dist = (
            partial_dist + (query_coeffs[rows] - codeword_coeffs[candidates]) ** 2
        )
        keep_mask = partial_dist <= upper_bound[rows]
        rows = rows[keep_mask]
        candidates = candidates[keep_mask]
        partial_dist = partial_dist[keep_mask]

    min_dist = np.minimum.reduceat(partial_dist, run_bounds(rows)[:-1])
    nearest = np.flatnonzero(partial_dist == min_dist[rows])
    return candidates[nearest[run_bounds(rows[nearest])[:-1]]], min_dist // padded_dim
