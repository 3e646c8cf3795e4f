"""Vectorised building blocks for the operators that work on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from firmlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of some consecutive ranges, the number of its range."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All the indexes of some ranges, range after range."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each consecutive range, 0 for an empty one. Sums of hashes wrap around."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs over which all ``keys`` stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal ranges that some ranges cover, in order. Ranges that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and the bounds of its values."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each consecutive range of the rows of ``items``."""
    width = items.itemsize * int(np.prod(items.shape[1:]))
    data = np.ascontiguousarray(items).reshape(-1)
    buffers = [None, pa.py_buffer(bounds * width), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def remove_ranges(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The values of a :func:`byte_view` less some ordered ranges, each within one of them."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    gone_before = lengths_to_bounds(ends - starts)[np.searchsorted(starts, bounds)]
    return binary_column(data[stays], bounds - gone_before)


def list_column(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list for each consecutive range of ``items``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Deal consecutive ranges into portions of about ``size`` elements, never cutting a range."""
    return pairwise(run_bounds(bounds[:-1] // size).tolist())


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``size`` bytes of ``text``, to bound a task's work arrays."""
    for batch in batches:
        for first, last in chunk_ranges(byte_view(batch["text"])[1], size):
            yield batch.slice(first, last - first)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by numeric ``keys`` at groups; give each with their bounds."""

    def group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*(batch[key].to_numpy() for key in keys))

    rest = None
    for batch in filter(len, batches):
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        bounds = group_bounds(rows)[:-1]
        rest = rows.slice(bounds[-1])
        if bounds[-1]:
            yield rows.slice(0, bounds[-1]), bounds
    if rest is not None:
        yield rest, group_bounds(rest)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, which reads them eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    counts = np.maximum((lengths + 7) >> 3, 1)
    bounds = lengths_to_bounds(counts)
    ordinals = expand_ranges(0, counts)
    chunks = eights[np.repeat(starts, counts) + 8 * ordinals]
    chunks[bounds[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (counts - 1)]
    chunks += ordinals.view(np.uint64) * _GOLDEN_GAMMA
    return mix64(range_sums(mix64(chunks), bounds) + lengths.view(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def doubling_steps(width: int) -> Iterator[int]:
    """The shifts by which a window of one element, joined with itself, grows to ``width``."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    for step in doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows start that lie within one of some consecutive ranges, and in which."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return expand_ranges(bounds[:-1], counts), segment_ids(lengths_to_bounds(counts))


class Words(NamedTuple):
    """The words of a column of texts: the runs of anything but ASCII white space."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find each word's ``starts`` and ``ends`` in ``data``, and the ``bounds`` of each text."""
        data, text_bounds = byte_view(texts)
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.ones(len(data) + 1, bool)
        edges[1:-1] = inside[1:] != inside[:-1]
        edges[text_bounds] = True
        starts = np.flatnonzero(inside & edges[:-1])
        ends = np.flatnonzero(inside & edges[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)
