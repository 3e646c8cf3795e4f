"""Compressed sparse row (CSR) matrices, with multiplication by Gustavson's algorithm."""

from typing import NamedTuple

import numpy as np

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    range_sums,
    run_bounds,
    expand_ranges,
)

register_pickle_by_value(__name__)


class Csr(NamedTuple):
    """A CSR matrix with row offsets (``bounds``), column indices (``columns``) and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> "Csr":
        """Build the incidence matrix of consecutive ranges (rows) and their elements (columns)."""
        width = int(bounds[-1])
        return cls(bounds, np.arange(width), np.ones(width, np.int32), width)

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return segment_ids(self.bounds)

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = _argsort_if_needed(self.columns)
        bounds = lengths_to_bounds(np.bincount(self.columns, minlength=self.width))
        return Csr(bounds, self.rows()[order], self.values[order], len(self.bounds) - 1)

    def times(self, other: "Csr") -> "Csr":
        """Return the matrix product, with column indices sorted within each row.

        Each output row is a sum of rows of ``other``, weighted by the entries in the corresponding
        row of this matrix. The cost therefore scales with the number of nonzero products.
        """
        starts = other.bounds[self.columns]
        lengths = np.diff(other.bounds)[self.columns]
        rows = self.rows()
        weights = self.values
        other_indices = starts
        if (lengths != 1).any():
            rows = np.repeat(rows, lengths)
            weights = np.repeat(weights, lengths)
            other_indices = expand_ranges(starts, lengths)
        columns = other.columns[other_indices]
        products = weights * other.values[other_indices]
        flat_indices = rows * other.width + columns
        order = _argsort_if_needed(flat_indices)
        runs = run_bounds(flat_indices[order])
        bounds = lengths_to_bounds(
            np.bincount(rows[runs[:-1]], minlength=len(self.bounds) - 1)
        )
        sums = range_sums(products[order], runs)
        return Csr(bounds, columns[order][runs[:-1]], sums, other.width)


def _argsort_if_needed(keys: np.ndarray) -> np.ndarray | slice:
    is_sorted = (keys[1:] >= keys[:-1]).all()
    return slice(None) if is_sorted else np.argsort(keys, kind="stable")
