"""Self-join on the word k-mers of a corpus, using one packed record per word.

Two positions match if they share a seed of k words and also agree in all but one of the next k
words. Each record stores those words as one byte each, so chance seed matches are filtered out by
sorting within the bucket, and only real matches are emitted as rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    byte_view,
    mix64,
    segment_ids,
    range_sums,
    run_bounds,
    expand_ranges,
)
from firmlake.llm.staging import group_by_bucket

register_pickle_by_value(__name__)

# Role of the seed at each word: unused, source only, or both source and query.
IDLE, OFFERS, ASKS = range(3)
# Seeds are hash-partitioned into this many slots; each pass processes a subset of them.
NUM_SLOTS = 1 << 16
# Number of hash bytes used to encode a word.
CODE_BYTES = 3

_MATCH_SCHEMA = (
    "doc_id long, at int, source_doc_id long, source_at int, crowded boolean"
)
_RECORD_DTYPE = np.dtype(
    [("seed", "<u4"), ("after", "<u4"), ("doc_id", "<i8"), ("at", "<u4")]
)
_QUERY_FLAG = np.uint32(1 << 31)
_SALTED_FLAG = np.uint64(1 << 32)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(5)], np.uint32)
_WORDS_PER_CHUNK = 1 << 19
# Small enough for the hashes to fit in the CPU cache.
_WORDS_PER_STEP = 1 << 14
_RECORDS_PER_BUCKET = 1 << 17
# Size of the bitmap filter that drops most unqueried seeds before a join.
_FILTER_BITS = 1 << 24


class SeedSearchConfig(NamedTuple):
    """Seed width and limits on how many occurrences of a seed are matched.

    A position is hot (``crowded``) if more than ``partners`` others match it or share its seed and
    next word. A hot position is paired only with the previous match in its own document, if any, or
    else with its first ``leaders`` matches. Other positions are paired with all earlier matches. If
    ``leaders`` is nonzero, a position paired with all its earlier matches is not reported as hot.
    """

    width: int
    partners: int
    leaders: int

    @property
    def span(self) -> int:
        """The number of words in which two matching positions agree."""
        return 2 * self.width - 1


def find_seed_matches(
    encoded_df: DataFrame,
    search: SeedSearchConfig,
    slot_mask: np.ndarray,
    num_words: int,
) -> DataFrame:
    """Find seed matches in the slots selected by ``slot_mask``, for a corpus of ``num_words``.

    ``encoded_df`` has ``doc_id``, word codes in ``words``, and one role byte per word in ``parts``.
    Each match has the query's ``doc_id`` and ``at``, ``source_doc_id``, ``source_at`` and the
    ``crowded`` flag for hot positions. An unpaired hot position is reported as a self-match.
    """
    full_buckets = int(num_words * slot_mask.mean()) // _RECORDS_PER_BUCKET + 1
    min_buckets = 2 * int(
        encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pack_blocks = partial(
        _blocks, search, np.packbits(slot_mask), max(full_buckets, min_buckets)
    )
    blocks_df = encoded_df.mapInArrow(pack_blocks, "bucket long, records binary")
    return group_by_bucket(blocks_df, full_buckets).applyInArrow(
        lambda blocks: _match_bucket(search, blocks), _MATCH_SCHEMA
    )


def get_query_seeds(encoded_df: DataFrame, search: SeedSearchConfig) -> DataFrame:
    """Return each query ``seed``, its first position (``leader``, ``leader_at``) and ``last`` doc."""
    positions_df = _places(
        encoded_df, search, ASKS, np.packbits(np.ones(NUM_SLOTS, bool))
    )
    first_position = F.min(F.expr("struct(doc_id as leader, at as leader_at)")).alias(
        "first"
    )
    query_seeds_df = positions_df.groupBy("seed").agg(
        first_position, F.max("doc_id").alias("last")
    )
    return query_seeds_df.select("seed", "first.*", "last")


def find_seed_occurrences(
    encoded_df: DataFrame, search: SeedSearchConfig, query_seeds_df: DataFrame
) -> DataFrame:
    """Find every ``doc_id`` and ``at`` of materialized :func:`get_query_seeds`, up to ``last``."""
    slots_df = query_seeds_df.selectExpr(f"seed & {_FILTER_BITS - 1} as slot")
    bitmask = F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    indices, masks = (
        slots_df.groupBy(F.expr("slot div 64")).agg(bitmask).toArrow().columns
    )
    bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
    bitmap[indices.to_numpy()] = masks.to_numpy()
    positions_df = _places(encoded_df, search, OFFERS, bitmap.view(np.uint8))
    return positions_df.join(query_seeds_df, "seed").filter("doc_id <= last")


def unpack_codes(data: np.ndarray) -> np.ndarray:
    """Unpack a byte array into one integer per word code."""
    codes = np.ndarray(
        len(data) // CODE_BYTES, "<u4", np.pad(data, (0, 4)), 0, (CODE_BYTES,)
    )
    return codes.astype(np.int64) & 256**CODE_BYTES - 1


def _places(
    encoded_df: DataFrame,
    search: SeedSearchConfig,
    min_role: int,
    slot_bitmap: np.ndarray,
) -> DataFrame:
    """Return one row per seed occurrence in the selected slots with at least ``min_role``."""

    def emit_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_mask = np.unpackbits(slot_bitmap, bitorder="little").view(bool)
        for docs in _iter_chunks(batches):
            positions, hashes = _extract_seeds(docs, search, min_role, slot_mask)
            bounds = byte_view(docs["parts"])[1]
            rows = segment_ids(np.searchsorted(positions, bounds))
            columns = (
                hashes.view(np.int64),
                docs["doc_id"].take(rows),
                positions - bounds[rows],
            )
            yield pa.record_batch(list(columns), ["seed", "doc_id", "at"])

    projected_df = encoded_df.select("doc_id", "words", "parts")
    return projected_df.mapInArrow(emit_positions, "seed long, doc_id long, at long")


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into chunks of about ``_WORDS_PER_CHUNK`` words, each sorted by id."""
    buffer, num_words = [], 0
    for batch in batches:
        bounds = byte_view(batch["parts"])[1]
        start = 0
        while start < len(batch):
            end = min(
                np.searchsorted(bounds, bounds[start] + _WORDS_PER_CHUNK - num_words),
                len(batch),
            )
            buffer.append(batch.slice(start, end - start))
            num_words = num_words + bounds[end] - bounds[start]
            start = end
            if num_words >= _WORDS_PER_CHUNK:
                yield pa.concat_batches(buffer).sort_by("doc_id")
                buffer, num_words = [], 0
    if buffer:
        yield pa.concat_batches(buffer).sort_by("doc_id")


def _pack_four_grams(docs: pa.RecordBatch, bytes_per_word: int) -> np.ndarray:
    """Pack each word and the next three into one integer, using ``bytes_per_word`` bytes each."""
    codes = byte_view(docs["words"])[0]
    num_words = len(codes) // CODE_BYTES
    padded = np.zeros(num_words + 4, f"<u{bytes_per_word}")
    padded[:num_words] = np.ndarray(
        num_words, padded.dtype, codes, strides=(CODE_BYTES,)
    )
    return np.ndarray(
        num_words + 1, f"<u{4 * bytes_per_word}", padded, strides=(bytes_per_word,)
    )


def _extract_seeds(
    docs: pa.RecordBatch, search: SeedSearchConfig, min_role: int, slot_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each seed in the selected slots with at least ``min_role``."""
    roles, bounds = byte_view(docs["parts"])
    is_eligible = roles >= min_role
    tail_lengths = np.minimum(np.diff(bounds), search.width)
    is_eligible[expand_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    four_grams = _pack_four_grams(docs, 2)[:-1]
    positions = []
    hashes = []
    for start in range(0, len(roles), _WORDS_PER_STEP):
        step = slice(start, start + _WORDS_PER_STEP)
        step_hashes = mix64(four_grams[step] & (1 << 16 * search.width) - 1)
        in_slots = slot_mask.take(step_hashes.view(np.int64) & len(slot_mask) - 1)
        selected = np.flatnonzero(in_slots & is_eligible[step])
        positions.append(selected + start)
        hashes.append(step_hashes[selected])
    return np.concatenate(positions), np.concatenate(hashes)


def _blocks(
    search: SeedSearchConfig,
    slot_bitmap: np.ndarray,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slot_mask = np.unpackbits(slot_bitmap).view(bool)
    for docs in _iter_chunks(batches):
        positions, hashes = _extract_seeds(docs, search, OFFERS, slot_mask)
        roles, bounds = byte_view(docs["parts"])
        rows = segment_ids(np.searchsorted(positions, bounds))
        suffix_lengths = np.minimum(
            bounds[1:][rows] - positions - search.width, search.width
        )
        suffixes = (
            _pack_four_grams(docs, 1)[positions + search.width]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )

        doc_ids = docs["doc_id"].to_numpy()
        indices, hashes = _salt_hot_seeds(hashes, search, mix64(doc_ids[:1]))
        bucket_ids = (hashes >> 16).view(np.int64) % buckets
        order = _stable_argsort(bucket_ids)
        indices = indices[order]
        bucket_ids = bucket_ids[order]
        flagged_offsets = (positions - bounds[rows]).astype(np.uint32) | (
            roles[positions] == ASKS
        ) * _QUERY_FLAG
        fields = (
            (hashes[order] >> 32).astype(np.uint32),
            suffixes[indices],
            doc_ids[rows[indices]],
            flagged_offsets[indices],
        )

        # Splitting records into byte planes makes the ids and positions highly compressible.
        planes = np.empty((_RECORD_DTYPE.itemsize, len(indices)), np.uint8)
        np.concatenate(
            [field[:, None].view(np.uint8).T for field in fields], out=planes
        )
        bucket_bounds = run_bounds(bucket_ids)
        blocks = [
            planes[:, start:end].copy().tobytes()
            for start, end in pairwise(bucket_bounds)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_bounds[:-1]],
                "records": pa.array(blocks, pa.binary()),
            }
        )


def _salt_hot_seeds(
    hashes: np.ndarray, search: SeedSearchConfig, salt: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a chunk's records to shuffle, and the hashes to bucket them by.

    If a seed is hot within the chunk, only its first few occurrences go to the unsalted bucket.
    All its occurrences are also emitted under a salted hash, which spreads the seed across buckets.
    """
    bins = (hashes >> 32).view(np.int64) & (1 << len(hashes).bit_length()) - 1
    candidates = np.flatnonzero(np.bincount(bins)[bins] > search.partners + 2)
    order = candidates[np.argsort(hashes[candidates], kind="stable")]
    counts = np.diff(run_bounds(hashes[order]))
    unsalted = np.ones(len(hashes), bool)
    unsalted[order[expand_ranges(0, counts) > search.partners + 1]] = False
    unsalted = np.flatnonzero(unsalted)
    salted = order[np.repeat(counts > search.partners + 2, counts)]
    shuffle_keys = (
        hashes[unsalted] & ~_SALTED_FLAG,
        mix64(hashes[salted] ^ salt) | _SALTED_FLAG,
    )
    return np.append(unsalted, salted), np.concatenate(shuffle_keys)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys. Sorting packed key-index integers is fastest."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def _match_bucket(search: SeedSearchConfig, blocks: pa.Table) -> pa.Table:
    records = _filter_candidate_records(blocks["records"], search.partners)
    keys, record_indices = _build_match_keys(records, search.width)
    counts = np.diff(run_bounds(keys))
    extended_seeds = records["seed"].astype(np.int64) << 8 | records["after"] & 0xFF
    is_salted = records["seed"] & (_SALTED_FLAG >> 32) > 0
    is_hot = is_salted | _count_exceeds(extended_seeds, search.partners + 1)
    is_hot[record_indices[np.repeat(counts > search.partners + 1, counts)]] = True

    num_earlier = expand_ranges(0, counts)
    doc_ids = records["doc_id"][record_indices]
    repeats_in_doc = (
        is_hot[record_indices] & (num_earlier > 0) & (doc_ids == np.roll(doc_ids, 1))
    )
    num_pairs = np.where(
        is_hot[record_indices], np.minimum(num_earlier, search.leaders), num_earlier
    )
    num_pairs[repeats_in_doc] = 1
    is_query = records["at"] >= _QUERY_FLAG
    num_pairs *= is_query[record_indices]
    source_starts = np.arange(len(record_indices)) - np.where(
        repeats_in_doc, 1, num_earlier
    )
    matches = (
        np.repeat(record_indices, num_pairs),
        record_indices[expand_ranges(source_starts, num_pairs)],
    )

    def to_mask(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(records)) > 0

    if search.leaders:
        # Only the first few occurrences of a salted seed are also in the unsalted bucket.
        salted_indices = np.flatnonzero(is_salted)[
            _stable_argsort(records["seed"][is_salted])
        ]
        ranks = expand_ranges(0, np.diff(run_bounds(records["seed"][salted_indices])))
        is_hot = to_mask(record_indices[num_earlier > num_pairs]) | to_mask(
            salted_indices[ranks > search.partners + 1]
        )
    unmatched = np.flatnonzero(is_hot & is_query & ~to_mask(matches[0]))
    pairs = np.sort(
        np.append(matches[0], unmatched) << 32 | np.append(matches[1], unmatched)
    )
    pairs = pairs[run_bounds(pairs)[:-1]]
    queries = records.take(pairs >> 32)
    sources = records.take(pairs & 0xFFFFFFFF)
    return pa.table(
        {
            "doc_id": queries["doc_id"].copy(),
            "at": (queries["at"] & ~_QUERY_FLAG).astype(np.int32),
            "source_doc_id": sources["doc_id"].copy(),
            "source_at": (sources["at"] & ~_QUERY_FLAG).astype(np.int32),
            "crowded": is_hot[pairs >> 32],
        }
    )


def _count_exceeds(values: np.ndarray, threshold: int) -> np.ndarray:
    """Return a mask of the values that occur more than ``threshold`` times."""
    sorted_values = np.sort(values)
    frequent = sorted_values[threshold:][
        sorted_values[threshold:] == sorted_values[:-threshold]
    ]
    return pc.is_in(values, pa.array(frequent)).to_numpy(zero_copy_only=False)


def _has_equal_neighbor(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal an adjacent value in a sorted array."""
    equal = np.zeros(len(sorted_values) + 1, bool)
    equal[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equal[1:] | equal[:-1]


def _filter_candidate_records(blocks: pa.ChunkedArray, max_matches: int) -> np.ndarray:
    """Return the records that may match or belong to a hot seed, in corpus order within each seed.

    A seed needs at least one query record. Records after its last query only help detect hot seeds.
    """
    planes = [np.frombuffer(block, np.uint8) for block in blocks.to_pylist()]
    record_bytes = np.concatenate(
        [block.reshape(_RECORD_DTYPE.itemsize, -1).T.copy() for block in planes]
    )
    records = record_bytes.view(_RECORD_DTYPE).ravel()
    seeds = records["seed"].copy()
    order = _stable_argsort(seeds)
    order = order.compress(_has_equal_neighbor(seeds.take(order)))
    repeated = records.take(order)
    bounds = run_bounds(repeated["seed"])
    doc_ids = repeated["doc_id"]
    is_query = repeated["at"] >= _QUERY_FLAG
    counts = np.diff(bounds)
    query_doc_ids = np.where(is_query, doc_ids, np.iinfo(np.int64).min)
    up_to_last_query = doc_ids <= np.repeat(
        np.maximum.reduceat(query_doc_ids, bounds[:-1]), counts
    )
    can_match = up_to_last_query & np.repeat(
        range_sums(up_to_last_query, bounds) > 1, counts
    )
    can_be_hot = np.repeat(
        (counts > max_matches + 1) & (range_sums(is_query, bounds) > 0), counts
    )
    # All of a document's records are in one block, where they are already ordered within each seed.
    candidates = np.sort(order.compress(can_match | can_be_hot))
    return records.take(
        candidates[np.argsort(records["doc_id"][candidates], kind="stable")]
    )


def _build_match_keys(records: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return grouped join keys (seed plus all but one next word) and their ordered record indices."""
    seeds = records["seed"].astype(np.uint64) << 32
    suffixes = records["after"].astype(np.uint64)
    variants = [
        suffixes >> shift + 8 << shift | suffixes & (1 << shift) - 1
        for shift in range(0, 8 * width, 8)
    ]
    keys = np.column_stack([seeds | variant for variant in variants]).ravel()
    # Sorting hashes packed with their indices groups the keys more cheaply than a stable sort.
    index_bits = len(keys).bit_length()
    packed = np.sort(mix64(keys) << index_bits | np.arange(len(keys), dtype=np.uint64))
    packed = packed.compress(_has_equal_neighbor(packed >> index_bits))
    order = packed.view(np.int64) & (1 << index_bits) - 1
    if len(run_bounds(keys[order])) > len(run_bounds(packed >> index_bits)):
        order = order[np.argsort(keys[order], kind="stable")]
    distinct = order[run_bounds(keys[order], order // width)[:-1]]
    return keys[distinct], distinct // width
