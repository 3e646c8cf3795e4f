"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

The corpus suffix array is built in independent blocks. Suffixes are partitioned by their anchor, a
minimizer: the minimum hash of any short substring in their first ``min_bytes``. Suffixes that share
a prefix of that length therefore always have the same anchor. Adjacent suffixes usually share an
anchor and are shuffled together as one text fragment. A fragment whose anchor occurs nowhere else
cannot be a duplicate, so its bytes are not shuffled to a block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    lengths_to_bounds,
    byte_view,
    doubling_steps,
    hash_ranges,
    list_column,
    merge_ranges,
    mix64,
    segment_ids,
    chunk_ranges,
    run_bounds,
    expand_ranges,
    chunk_text_batches,
    rebatch_by_group,
    window_minima,
    remove_ranges,
)
from firmlake.llm.staging import (
    prefilter_texts,
    select_texts,
    with_group_aggregates,
    workspace,
)
from firmlake.llm.suffix_array import longest_previous_factors
from firmlake.operators.frames import union_all
from firmlake.store.scratch import materialize

register_pickle_by_value(__name__)

_SUFFIX_SORT_BATCH_SIZE = 1 << 13
# A fragment is a run of ``suffixes`` beginning at ``start``. A null anchor marks a confirmed repeat.
_FRAGMENT_SCHEMA = (
    "doc_id long, start long, suffixes long, anchor long, periodic boolean"
)


def remove_exact_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    block_suffixes: int = 1 << 18,
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs at an earlier position.

    Positions are ordered by ``doc_id`` and offset. If ``keep_first`` is false, the first occurrence
    is removed too. Occurrences may overlap or be in the same document, but never span documents.

    Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` UTF-8 byte ranges, the
    ``kept`` bytes, and those bytes decoded as ``text``, with split characters replaced by U+FFFD.

    An anchor with more than ``block_suffixes`` suffixes is sorted in slices. Only the first
    occurrence of a substring in each slice remains unresolved; these are compared in another pass,
    using the hash of the full substring as the anchor.

    Null texts are treated as empty, and long texts are not truncated. For null and duplicate IDs,
    see ``deduplicate_by_id``. Other columns are ignored, and empty input produces empty output.
    """
    if block_suffixes < 16:
        raise ValueError("a block must hold at least 16 suffixes")
    with workspace(docs.sparkSession) as ws:
        texts = select_texts(docs)
        extract_fragments = partial(
            _extract_fragments, min_bytes, max(block_suffixes >> 6, 1)
        )
        candidates = ws.stage(
            texts.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
        ).rows
        repeats = []
        while True:
            sliced = ws.stage(_filter_shared_anchors(candidates, block_suffixes))
            # Later passes usually touch few texts, so prefilter to avoid reshuffling all of them.
            candidate_texts = prefilter_texts(texts, sliced) if repeats else texts
            classified = ws.stage(
                _with_bytes(sliced.rows, candidate_texts, min_bytes)
                .repartition("anchor", "slice")
                .sortWithinPartitions("anchor", "slice")
                .mapInArrow(
                    partial(_find_repeats_in_blocks, min_bytes, keep_first),
                    _FRAGMENT_SCHEMA,
                ),
                in_doubt=F.count("anchor"),
            )
            repeats.append(classified.rows.filter("anchor is null"))
            if not classified.measures["in_doubt"]:
                break
            candidates = classified.rows.filter("anchor is not null")
        covered = F.expr(
            f"collect_list(struct(start, start + suffixes + {min_bytes - 1} as end))"
        )
        ranges = materialize(
            union_all(repeats).groupBy("doc_id").agg(covered.alias("ranges"))
        )

    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    deduplicated = texts.join(ranges, "doc_id", "left").mapInArrow(
        _remove_byte_ranges, schema
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _filter_shared_anchors(fragments: DataFrame, block_suffixes: int) -> DataFrame:
    """Keep fragments that may repeat, adding the anchor's ``slices`` count and a ``slice`` index."""
    shared = with_group_aggregates(
        fragments,
        "anchor",
        having="may_repeat",
        may_repeat="count(*) > 1 or bool_or(periodic)",
        slices=f"ceil(sum(suffixes) / {block_suffixes})",
    )
    slice_index = F.expr("pmod(xxhash64(anchor, doc_id, start), slices)")
    return shared.drop("may_repeat", "periodic").withColumn("slice", slice_index)


def _with_bytes(fragments: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    fragments_by_doc = fragments.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("fragments")
    )
    schema = fragments.withColumn("bytes", F.lit(b"")).schema
    return texts.join(fragments_by_doc, "doc_id").mapInArrow(
        partial(_fetch_bytes, min_bytes), schema
    )


def _extract_fragments(
    min_bytes: int, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = max(min_bytes // 3, 1)
    steps = list(doubling_steps(anchor_bytes))
    byte_hashes = mix64(np.arange(256))
    factors = mix64(np.arange(len(steps))) << 3 | np.uint64(3)
    for texts in chunk_text_batches(batches, 1 << 16):
        data, bounds = byte_view(texts["text"])
        hashes = byte_hashes.take(data)
        for step, factor in zip(steps, factors):
            hashes = hashes[:-step] * factor + hashes[step:]
        anchors = window_minima(hashes, min_bytes - anchor_bytes + 1)

        limits = np.maximum(bounds[1:] - min_bytes + 1, bounds[:-1])
        split_points = [
            run_bounds(anchors),
            bounds,
            limits,
            np.arange(0, len(data), longest),
        ]
        split_points = np.unique(np.concatenate(split_points))
        # A fragment can repeat internally only if the minimum hash is unchanged after one of its
        # occurrences slides out of the window.
        anchor_recurs = (hashes[: len(anchors)] == anchors)[:-1] & (
            anchors[1:] == anchors[:-1]
        )
        periodic = (
            np.diff(np.searchsorted(np.flatnonzero(anchor_recurs), split_points)) > 0
        )
        rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] < limits[rows]
        starts = split_points[:-1][in_bounds]
        rows = rows[in_bounds]
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"].to_numpy()[rows],
                "start": starts - bounds[rows],
                "suffixes": np.diff(split_points)[in_bounds],
                "anchor": anchors[starts].view(np.int64),
                "periodic": periodic[in_bounds],
            }
        )


def _fetch_bytes(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in chunk_text_batches(batches):
        data, bounds = byte_view(texts["text"])
        fragments = pa.RecordBatch.from_struct_array(texts["fragments"].flatten())
        offsets = np.repeat(bounds[:-1], texts["fragments"].value_lengths().to_numpy())
        starts = offsets + fragments["start"].to_numpy()
        ends = starts + fragments["suffixes"].to_numpy() + min_bytes - 1
        fragment_bytes = map(
            data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        for chunk in batched(fragment_bytes, 1 << 13):
            yield fragments.slice(0, len(chunk)).append_column(
                "bytes", pa.array(chunk, pa.binary())
            )
            fragments = fragments.slice(len(chunk))


def _find_repeats_in_blocks(
    min_bytes: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, group_bounds in rebatch_by_group(batches, ["anchor", "slice"]):
        suffix_bounds = lengths_to_bounds(batch["suffixes"].to_numpy())[group_bounds]
        blocks = (
            batch.slice(group_bounds[start], group_bounds[end] - group_bounds[start])
            for start, end in chunk_ranges(suffix_bounds, _SUFFIX_SORT_BATCH_SIZE)
        )
        for block in blocks:
            yield from _find_repeats_in_block(block, min_bytes, keep_first)


def _find_repeats_in_block(
    fragments: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated suffixes, then one row per suffix that may repeat in another slice."""
    data, bounds = byte_view(fragments["bytes"])
    doc_ids, starts, counts, num_slices = (
        fragments[name].to_numpy() for name in ("doc_id", "start", "suffixes", "slices")
    )
    order = np.lexsort((starts, doc_ids))
    positions = expand_ranges(bounds[order], counts[order])
    rows = np.repeat(order, counts[order])
    lengths, sources = longest_previous_factors(data, positions, min_bytes)

    def build_fragments(
        run_starts: np.ndarray, run_lengths: np.ndarray, anchors: pa.Array
    ) -> pa.RecordBatch:
        row = rows[run_starts]
        return pa.record_batch(
            {
                "doc_id": doc_ids[row],
                "start": starts[row] + positions[run_starts] - bounds[row],
                "suffixes": run_lengths,
                "anchor": anchors,
                "periodic": np.zeros(len(row), bool),
            }
        )

    is_repeat = lengths == min_bytes
    unresolved = np.flatnonzero(~is_repeat & (num_slices[rows] > 1))
    if not keep_first:
        is_repeat[sources[is_repeat]] = True
    repeat_indices = np.flatnonzero(is_repeat)
    runs = run_bounds(
        rows[repeat_indices], repeat_indices - np.arange(len(repeat_indices))
    )
    yield build_fragments(
        repeat_indices[runs[:-1]], np.diff(runs), pa.nulls(len(runs) - 1, pa.int64())
    )
    for offset in range(0, len(unresolved), _SUFFIX_SORT_BATCH_SIZE):
        chunk = unresolved[offset : offset + _SUFFIX_SORT_BATCH_SIZE]
        anchors = hash_ranges(
            data, positions[chunk], positions[chunk] + min_bytes
        ).view(np.int64)
        yield build_fragments(chunk, np.ones_like(chunk), pa.array(anchors))


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in chunk_text_batches(batches):
        data, bounds = byte_view(texts["text"])
        rows = segment_ids(
            lengths_to_bounds(texts["ranges"].value_lengths().fill_null(0).to_numpy())
        )
        # Leave a one-byte gap between texts so ranges from adjacent documents are not merged.
        padded_bounds = bounds + np.arange(len(bounds))
        ranges = (
            field.to_numpy() + padded_bounds[rows]
            for field in texts["ranges"].flatten().flatten()
        )
        starts, ends = merge_ranges(*ranges)
        range_bounds = np.searchsorted(starts, padded_bounds)
        rows = segment_ids(range_bounds)
        endpoints = [starts - padded_bounds[rows], ends - padded_bounds[rows]]
        removed = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": list_column(removed, range_bounds),
                "kept": remove_ranges(data, bounds, starts - rows, ends - rows),
            }
        )
