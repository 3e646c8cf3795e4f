"""Compare each occurrence of a frequent seed with all earlier ones, without a row per pair.

Occurrences of a phrase are grouped, with their context, into a cluster (the ``crowd`` column). Large
clusters are split into blocks and compared block by block. Two lossless filters prune the pairs:

1. Prefix filter: a passage shares many bigrams with its source, so it must share some of its rarer
   ones (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
   Cleaning", 2006). Occurrences that share only a short phrase never become a candidate pair.
2. Edit distance filter: vectorized edit distances bound how far a passage extends around the phrase.

The remaining pairs are chained and aligned only if they could cover a word that is still uncovered.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    byte_view,
    hash_ranges,
    mix64,
    segment_ids,
    chunk_ranges,
    run_bounds,
    expand_ranges,
    rebatch_by_group,
)
from firmlake.llm.chaining import (
    Match,
    Passage,
    PassageRules,
    align,
    build_chains,
    margin_words,
)
from firmlake.llm.seeding import ASKS, CODE_BYTES, unpack_codes

register_pickle_by_value(__name__)

PASSAGE_COLUMNS = ("doc_id", "source_doc_id", *Passage._fields)
PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in PASSAGE_COLUMNS)

_EXCERPT_SCHEMA = """crowd long, doc_id long, shift long, base long, start long, end long, asks boolean,
    words binary, covered binary"""
_CELL_KEY = ["crowd", "low", "high"]
# Limit task memory: a task holds two blocks at a time, and long phrases are split into short excerpts.
_EXCERPTS_PER_BLOCK = 1 << 13
_PHRASE_SEEDS = 128
_ITEMS_PER_STEP = 1 << 19
_PAIRS_PER_STEP = 1 << 11
# The prefix is extended beyond the minimum so that a pair must share this many bigrams, not just one.
_PREFIX_HITS = 4


def build_excerpts(
    marked_docs: DataFrame, occurrences: DataFrame, rules: PassageRules
) -> DataFrame:
    """Build one row per phrase: a run of ``occurrences`` consecutive in both document and leader.

    The phrase spans ``start`` to ``end`` in its document and is ``shift`` words earlier in its leader.
    ``words`` holds it with a context margin, from offset ``base``; ``covered`` flags covered words.
    Phrases that share a seed have the same cluster key (``crowd``) and overlap in their leader.
    """
    positions = F.collect_list(F.struct("at", "leader", "leader_at")).alias("places")
    doc_positions = occurrences.groupBy("doc_id").agg(positions).hint("merge")
    return marked_docs.join(doc_positions, "doc_id").mapInArrow(
        partial(_extract_excerpts, rules), _EXCERPT_SCHEMA
    )


def find_cluster_passages(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find passages that add coverage around query excerpts (those with ``asks`` set).

    ``excerpts`` is the materialized output of :func:`build_excerpts`.
    """
    num_blocks = F.ceil(F.count("*") / _EXCERPTS_PER_BLOCK).alias("blocks")
    large_clusters = excerpts.groupBy("crowd").agg(num_blocks).filter("blocks > 1")
    cells = (
        excerpts.join(F.broadcast(large_clusters), "crowd", "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.expr("pmod(xxhash64(doc_id, start), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    sorted_cells = cells.repartition(*_CELL_KEY).sortWithinPartitions(
        *_CELL_KEY, "doc_id", "shift", "start"
    )
    return sorted_cells.mapInArrow(partial(_compare_excerpts, rules), PASSAGE_SCHEMA)


def _extract_excerpts(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    margin = margin_words(rules.min_words, rules.min_identity)
    for docs in filter(len, batches):
        roles, bounds = byte_view(docs["parts"])
        words = byte_view(docs["words"])[0].view(f"V{CODE_BYTES}")
        covered = byte_view(docs["covered"])[0]
        query_cumsum = lengths_to_bounds(roles == ASKS)
        rows = segment_ids(lengths_to_bounds(docs["places"].value_lengths().to_numpy()))
        pos, leader, leader_pos = (
            field.to_numpy() for field in docs["places"].flatten().flatten()
        )
        cluster = mix64(leader).view(np.int64) ^ leader_pos // _PHRASE_SEEDS
        shift = pos - leader_pos
        order = np.argsort(bounds[rows] + pos)
        runs = run_bounds(
            rows[order], cluster[order], shift[order], pos[order] - np.arange(len(pos))
        )
        heads, ends = order[runs[:-1]], pos[order[runs[1:] - 1]] + rules.seed_words
        bases = np.maximum(pos[heads] - margin, 0)
        sizes = np.minimum(ends + margin, np.diff(bounds)[rows[heads]]) - bases
        for first, last in chunk_ranges(lengths_to_bounds(sizes), _ITEMS_PER_STEP):
            head, end, base, size = (
                values[first:last] for values in (heads, ends, bases, sizes)
            )
            doc_offset = bounds[rows[head]]
            word_indices = expand_ranges(doc_offset + base, size)
            yield pa.record_batch(
                {
                    "crowd": cluster[head],
                    "doc_id": docs["doc_id"].take(rows[head]),
                    "shift": shift[head],
                    "base": base,
                    "start": pos[head],
                    "end": end,
                    "asks": query_cumsum[doc_offset + end - rules.seed_words + 1]
                    > query_cumsum[doc_offset + pos[head]],
                    "words": binary_column(
                        words.take(word_indices), lengths_to_bounds(size)
                    ),
                    "covered": binary_column(
                        covered.take(word_indices), lengths_to_bounds(size)
                    ),
                }
            )


def _compare_excerpts(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, bounds in rebatch_by_group(batches, _CELL_KEY):
        if passages := list(_Cells(rows, bounds, rules).passages()):
            yield pa.record_batch(
                list(np.array(passages, np.int64).T), list(PASSAGE_COLUMNS)
            )


class _Cells:
    """A batch of complete cells, each holding two blocks of a cluster's excerpts in corpus order."""

    def __init__(
        self, rows: pa.RecordBatch, cell_bounds: np.ndarray, rules: PassageRules
    ) -> None:
        def get_column(name: str) -> np.ndarray:
            return rows[name].to_numpy(zero_copy_only=False)

        data, byte_bounds = byte_view(rows["words"])
        self._rules = rules
        self._cell = segment_ids(cell_bounds)
        self._codes = unpack_codes(data).astype(np.int32)
        self._bounds = byte_bounds // CODE_BYTES
        self._open = byte_view(rows["covered"])[0] == 0
        self._doc_id, self._base, self._asks = map(
            get_column, ("doc_id", "base", "asks")
        )
        self._block = get_column("block")
        self._other = get_column("other")
        # Each phrase's span in its leader, and the offset that maps leader positions to code indices.
        self._start, self._end = (
            get_column(name) - get_column("shift") for name in ("start", "end")
        )
        self._origin = self._bounds[:-1] + get_column("shift") - self._base

        # Deduplicate sources: only the first of a set of identical excerpts is needed.
        hashes = hash_ranges(data, byte_bounds[:-1], byte_bounds[1:]).view(np.int64)
        for key in (
            self._cell,
            self._block,
            self._start,
            self._end,
            get_column("start") - self._base,
        ):
            hashes = mix64(hashes ^ key).view(np.int64)
        self._offers = np.zeros(len(rows), bool)
        self._offers[np.unique(hashes, return_index=True)[1]] = True

    def passages(self) -> Iterator[tuple[int, ...]]:
        """Yield passages that cover new words, trying each range's most similar sources first."""
        for query, source in self._candidates():
            splits = range(_PAIRS_PER_STEP, len(query), _PAIRS_PER_STEP)
            extents = map(
                self._extents, np.split(query, splits), np.split(source, splits)
            )
            start, end, score = map(np.concatenate, zip(*extents))
            order = np.flatnonzero(end > start)
            order = order[np.argsort(-score[order], kind="stable")]
            candidates = np.column_stack([query, source, start, end])[order]
            aligned_ranges = set()
            for row, source_row, first, last in candidates.tolist():
                if (first, last) in aligned_ranges or not self._open[first:last].any():
                    continue
                uncovered = self._open[self._bounds[row] : self._bounds[row + 1]]
                for passage in self._align(row, source_row):
                    aligned_ranges.add((first, last))
                    span = slice(
                        passage.start - self._base[row], passage.end - self._base[row]
                    )
                    if uncovered[span].any():
                        uncovered[span] = False
                        yield self._doc_id[row], self._doc_id[source_row], *passage

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (query, earlier source) excerpt pairs that pass the prefix filter."""
        rules = self._rules
        rows = segment_ids(self._bounds)
        ngrams = self._cell[rows] << 16 * CODE_BYTES | self._codes
        min_shared = rules.least_bigrams
        if min_shared > 0:
            ngrams[:-1] |= self._codes[1:].astype(np.int64) << 8 * CODE_BYTES
        else:
            # An identity threshold this low guarantees no shared bigram, so fall back to unigrams.
            min_shared = math.ceil(round(rules.min_identity * rules.min_words, 9))
        row_bits = len(self._cell).bit_length()
        ngrams = mix64(ngrams) << row_bits | rows.view(np.uint64)
        ngrams.sort()
        rows = ngrams.view(np.int64) & (1 << row_bits) - 1

        # Each n-gram's posting list is sorted, so earlier excerpts are at the start of the list.
        is_new = np.append(True, ngrams[1:] != ngrams[:-1])
        is_source = self._offers[rows]
        runs = run_bounds(ngrams >> row_bits)
        postings = rows[is_new & is_source]
        posting_offsets = lengths_to_bounds(is_new & is_source)[:-1]
        list_starts = np.repeat(posting_offsets[runs[:-1]], np.diff(runs))
        num_earlier = posting_offsets - list_starts - (is_source & ~is_new)

        shared = np.flatnonzero(self._asks[rows] & (num_earlier > 0))
        shared = shared[np.bincount(rows[shared])[rows[shared]] >= min_shared]
        shared = shared[np.argsort((rows[shared] << 32) - num_earlier[shared])]
        min_hits = min(_PREFIX_HITS, min_shared)
        prefix = shared[
            expand_ranges(0, np.diff(run_bounds(rows[shared]))) >= min_shared - min_hits
        ]
        rows = rows[prefix]
        list_starts = list_starts[prefix]
        num_earlier = num_earlier[prefix]

        row_bounds = run_bounds(rows)
        for first, last in chunk_ranges(
            lengths_to_bounds(num_earlier)[row_bounds], _ITEMS_PER_STEP
        ):
            chunk = slice(row_bounds[first], row_bounds[last])
            hits = postings[expand_ranges(list_starts[chunk], num_earlier[chunk])]
            hits = np.sort(np.repeat(rows[chunk] << 32, num_earlier[chunk]) | hits)
            runs = run_bounds(hits)
            pairs = hits[runs[:-1][np.diff(runs) >= min_hits]]
            query, source = pairs >> 32, pairs & 0xFFFFFFFF
            start, end = self._overlap(query, source)
            is_valid = (end - start >= rules.seed_words) & (
                self._other[query] == self._block[source]
            )
            if is_valid.any():
                yield query[is_valid], source[is_valid]

    def _overlap(
        self, query: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection of each pair's phrases, as word positions in their leader."""
        start = np.maximum(self._start[query], self._start[source])
        return start, np.minimum(self._end[query], self._end[source])

    def _extents(self, query: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the code range each pair's passage can cover (possibly empty) and its best score."""
        min_words = self._rules.min_words
        min_identity = self._rules.min_identity
        lengths = np.arange(margin_words(min_words, min_identity) + 1)[:, None]
        start, end = self._overlap(query, source)
        core_len = end - start
        pairs = np.arange(len(query))

        def get_codes(rows: np.ndarray, pos: np.ndarray, fill_value: int) -> np.ndarray:
            pos = pos + self._origin[rows]
            in_bounds = (pos >= self._bounds[rows]) & (pos < self._bounds[rows + 1])
            return np.where(in_bounds, self._codes.take(pos, mode="clip"), fill_value)

        def remaining_edits(length: np.ndarray, edits: np.ndarray) -> np.ndarray:
            return (1 - min_identity) * length + 1e-9 - edits

        def find_max_extension(
            edits: np.ndarray, opposite_edits: np.ndarray
        ) -> np.ndarray:
            """Return the longest extension that forms a passage with some opposite one, or -1."""
            slack = np.maximum.accumulate(
                remaining_edits(lengths, opposite_edits)[::-1]
            )[::-1]
            shortfall = np.maximum(min_words - core_len - lengths, 0)
            is_feasible = (
                remaining_edits(core_len + lengths, edits) + slack[shortfall, pairs]
                >= 0
            )
            return np.where(is_feasible, lengths, -1).max(axis=0)

        left_edits, right_edits = (
            _prefix_edit_distances(
                get_codes(query, pos, -1), get_codes(source, pos, -2)
            )
            for pos in (start - lengths[1:], end + lengths[:-1])
        )
        # As in alignment, use the highest-scoring extensions if they form a valid passage.
        left_len, right_len = (
            len(lengths) - 1 - (lengths - 2 * edits)[::-1].argmax(axis=0)
            for edits in (left_edits, right_edits)
        )
        length = left_len + core_len + right_len
        edits = left_edits[left_len, pairs] + right_edits[right_len, pairs]
        use_greedy = (length >= min_words) & (remaining_edits(length, edits) >= 0)
        left_len = np.where(
            use_greedy, left_len, find_max_extension(left_edits, right_edits)
        )
        right_len = np.where(
            use_greedy, right_len, find_max_extension(right_edits, left_edits)
        )
        first = self._origin[query] + start - left_len
        return (
            first,
            first + (left_len >= 0) * (left_len + core_len + right_len),
            length - 2 * edits,
        )

    def _align(self, query: int, source: int) -> Iterator[Passage]:
        """Align two excerpts and yield their passages with document-level offsets."""
        rules = self._rules
        words, source_words = (
            self._codes[slice(*self._bounds[i : i + 2])] for i in (query, source)
        )
        base, source_base = self._base[[query, source]].tolist()
        # Within one document, the source must come first.
        shift_limit = (
            base - source_base
            if self._doc_id[query] == self._doc_id[source]
            else math.inf
        )
        matches = _find_exact_matches(words, source_words, rules.seed_words)
        texts = words.tolist(), source_words.tolist()
        for chain in build_chains(
            [m for m in matches if m.source_at - m.at < shift_limit], len(words)
        ):
            for start, end, source_start, source_end, edits in align(
                chain, *texts, rules.min_words, rules.min_identity
            ):
                if max(source_start - start, source_end - end) < shift_limit:
                    source_span = source_base + source_start, source_base + source_end
                    yield Passage(base + start, base + end, *source_span, edits)


def _prefix_edit_distances(words: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance from each prefix of ``words`` to any prefix of ``source``.

    The prefix's last word must match; where it cannot, the distance is infinite. Each column is one
    pair. The dynamic programming table is filled by antidiagonals, whose cells are independent.
    """
    max_len, num_pairs = words.shape
    dtype = np.min_scalar_type(2 * max_len + 2).type
    prev2, prev1, min_edits = (
        np.full((max_len + 1, num_pairs), fill, dtype) for fill in (0, 1, max_len)
    )
    min_edits[0] = 0
    for diagonal in range(2, 2 * max_len + 1):
        low = max(diagonal - max_len, 1)
        high = min(diagonal, max_len + 1)
        current = slice(low, high)
        above = slice(low - 1, high - 1)
        mismatch = (
            words[above] != source[diagonal - high : diagonal - low][::-1]
        ).view(np.uint8)
        np.minimum(
            min_edits[current],
            prev2[above] + mismatch * dtype(max_len),
            out=min_edits[current],
        )
        prev2[current] = np.minimum(
            prev2[above] + mismatch, np.minimum(prev1[above], prev1[current]) + 1
        )
        prev2[0] = prev2[diagonal : diagonal + 1] = diagonal
        prev2, prev1 = prev1, prev2
    return np.where(min_edits < max_len, min_edits, np.inf)


def _find_exact_matches(
    words: np.ndarray, source: np.ndarray, min_length: int
) -> list[Match]:
    """Return the maximal exact matches of at least ``min_length`` words."""
    is_equal = np.zeros((len(words) + 2, len(source) + 2), bool)
    is_equal[1:-1, 1:-1] = words[:, None] == source
    pos, source_pos = np.divmod(
        np.flatnonzero(is_equal[1:, 1:] != is_equal[:-1, :-1]), len(source) + 1
    )
    starts, ends = np.argsort(pos - source_pos, kind="stable").reshape(-1, 2).T
    matches = np.column_stack(
        [pos[starts], source_pos[starts], pos[ends] - pos[starts]]
    )
    return list(map(Match._make, matches[matches[:, 2] >= min_length].tolist()))
