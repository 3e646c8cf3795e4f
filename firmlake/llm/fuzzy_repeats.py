"""Near-duplicate passage removal using seed-chain-align.

Every word k-mer is a seed, and k is small enough that every passage satisfying the rules has a seed
match; see :mod:`firmlake.llm.seeding`. Matches are chained per document pair, and only the words in
and around a chain are fetched for alignment; see :mod:`firmlake.llm.chaining`.

The search runs in rounds, skipping matches that earlier rounds have mostly covered:

1. Match a sample of seeds against their first occurrence, which covers exact copies cheaply.
2. Match all seeds except high-frequency ones against all their earlier occurrences.
3. Match high-frequency seeds against all their earlier occurrences; see :mod:`firmlake.llm.crowds`.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    Words,
    binary_column,
    lengths_to_bounds,
    byte_view,
    list_column,
    merge_ranges,
    segment_ids,
    range_sums,
    run_bounds,
    expand_ranges,
    chunk_text_batches,
    rebatch_by_group,
    remove_ranges,
)
from firmlake.llm.chaining import Match, PassageRules, align, build_chains, margin_words
from firmlake.llm.crowds import (
    PASSAGE_COLUMNS,
    PASSAGE_SCHEMA,
    find_cluster_passages,
    build_excerpts,
)
from firmlake.llm.seeding import (
    ASKS,
    CODE_BYTES,
    OFFERS,
    NUM_SLOTS,
    SeedSearchConfig,
    get_query_seeds,
    unpack_codes,
    find_seed_occurrences,
    find_seed_matches,
)
from firmlake.llm.staging import (
    StagedTable,
    Workspace,
    prefilter_texts,
    salted_join,
    configure_small_batches,
    select_texts,
    workspace,
)
from firmlake.operators.frames import union_all
from firmlake.store.scratch import materialize

register_pickle_by_value(__name__)

_PAGE_WORDS = 128
_PAGE_BYTES = CODE_BYTES * _PAGE_WORDS
_CHAIN_SCHEMA = "doc_id long, source_doc_id long, chain array<int>"
_PAIR_KEY = ["doc_id", "source_doc_id"]
_CHAIN_KEY = [*_PAIR_KEY, "head"]
_NOT_SELF_MATCH = "doc_id <> source_doc_id or at <> source_at"
_MARKED_SCHEMA = "doc_id long, words binary, parts binary, covered binary"
# The first round samples one in every N seeds.
_FIRST_ROUND_STRIDE = 16
# Process seeds in N passes so that at most 1/N of them are on disk at a time.
_PASSES = 3
# Word range kinds: covered by a detected passage, or every word starts a high-frequency seed.
_COVERED, _CROWDED = range(2)


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find passages that repeat text from a lower-ID document or from earlier in the same document.

    Each output row has ``doc_id``, ``source_doc_id``, the word ranges ``start`` to ``end`` and
    ``source_start`` to ``source_end``, and the number of ``edits`` between them. Words are split on
    ASCII whitespace and compared case-insensitively. A passage may be reported as overlapping rows,
    and a passage with a long insertion is reported as the parts on either side of it.

    Each seed is matched against all its earlier occurrences, without limit, unless it lies in a
    passage found in an earlier round. The cost is therefore quadratic in the number of occurrences
    for boilerplate that is over half a passage long but does not qualify as a passage itself.

    Among identical copies, the one with the lowest ID and position is the original. If a range
    matches several sources, the one with the fewest edits is reported, with ties going to the
    earliest. Null and empty texts produce no passages, and long texts are not truncated. For null
    and duplicate IDs, see ``deduplicate_by_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    return _find_passages(select_texts(docs), rules)


def remove_fuzzy_repeats(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages detected by :func:`find_repeated_passages`, keeping first occurrences.

    Return one row per document with ``doc_id``, ``n_words``, ``n_removed_words``, the removed
    ``passages`` and the remaining ``text``. A null text becomes an empty string.
    """
    texts = select_texts(docs)
    passage = F.struct(
        "start", "end", "source_doc_id", "source_start", "source_end", "edits"
    )
    grouped = _find_passages(texts, rules).groupBy("doc_id")
    passages_by_doc = grouped.agg(
        F.sort_array(F.collect_set(passage)).alias("passages")
    )
    joined = texts.join(passages_by_doc, "doc_id", "left")
    passages_type = dict(passages_by_doc.dtypes)["passages"]
    return joined.withColumn("passages", F.coalesce("passages", F.array())).mapInArrow(
        _remove_passages,
        f"doc_id long, n_words long, n_removed_words long, passages {passages_type}, text string",
    )


def _find_passages(texts: DataFrame, rules: PassageRules) -> DataFrame:
    configure_small_batches(texts.sparkSession)
    with workspace(texts.sparkSession) as ws:
        state = _PassageSearchState(ws, texts, rules)
        config = SeedSearchConfig(rules.seed_words, partners=1, leaders=1)
        slot_mask = np.arange(NUM_SLOTS) % _FIRST_ROUND_STRIDE == 0
        state.align(
            state.match(state.marked(), config, slot_mask), config, _FIRST_ROUND_STRIDE
        )

        config = SeedSearchConfig(rules.seed_words, rules.partners, leaders=0)
        marked_docs = ws.stage(state.marked().drop("covered"))
        state.go_on_with(marked_docs)
        match_tables = state.match(marked_docs.rows, config, np.ones(NUM_SLOTS, bool))
        state.align(match_tables, config)
        if any(table.measures["crowded"] for table in match_tables):
            state.search_crowds(match_tables, config)

        best_source = F.min(
            F.struct("edits", "source_doc_id", "source_start", "source_end")
        )
        ranges = (
            union_all(state.found)
            .groupBy("doc_id", "start", "end")
            .agg(best_source.alias("one"))
        )
        return materialize(ranges.select("*", "one.*").select(*PASSAGE_COLUMNS))


class _PassageSearchState:
    """Holds the encoded corpus and, in ``found``, the passages detected in each round."""

    def __init__(self, ws: Workspace, texts: DataFrame, rules: PassageRules) -> None:
        has_min_length = F.length("words") > CODE_BYTES * int(
            rules.min_identity * rules.min_words - 1
        )
        encoded = ws.stage(
            texts.mapInArrow(_encode_words, "doc_id long, words binary").filter(
                has_min_length
            ),
            bytes=F.sum(F.length("words")),
        )
        self._work = ws
        self._rules = rules
        self._folder = encoded.folder
        self._coded = encoded.rows
        self._words = (encoded.measures["bytes"] or 0) // CODE_BYTES
        self.found: list[DataFrame] = []

    def marked(self, frequent_ranges: DataFrame | None = None) -> DataFrame:
        """Return the encoded documents with each seed's role in the ``parts`` column.

        If ``frequent_ranges`` is given, only seeds in those ranges can be query seeds.
        """
        known_ranges = [(_COVERED, passages) for passages in self.found]
        if frequent_ranges is not None:
            known_ranges.append((_CROWDED, frequent_ranges))
        if not known_ranges:
            all_query_roles = (
                f"binary(repeat(char({ASKS}), length(words) div {CODE_BYTES}))"
            )
            return self._coded.withColumn("parts", F.expr(all_query_roles))
        tagged_ranges = (
            ranges.selectExpr(
                "doc_id", f"struct(int(start) start, int(end) end, {kind} kind) one"
            )
            for kind, ranges in known_ranges
        )
        grouped = union_all(tagged_ranges).groupBy("doc_id")
        ranges_by_doc = grouped.agg(F.collect_list("one").alias("ranges")).hint("merge")
        joined = self._coded.join(ranges_by_doc, "doc_id", "left")
        return joined.mapInArrow(
            partial(_assign_seed_roles, self._rules, frequent_ranges is not None),
            _MARKED_SCHEMA,
        )

    def go_on_with(self, marked_docs: StagedTable) -> None:
        """Switch to reading encoded words from ``marked_docs`` and delete the previous table."""
        self._folder.remove()
        self._coded, self._folder = (
            marked_docs.rows.select("doc_id", "words"),
            marked_docs.folder,
        )

    def match(
        self, marked_docs: DataFrame, config: SeedSearchConfig, slot_mask: np.ndarray
    ) -> list[StagedTable]:
        """Match the seeds in the selected slots and return one staged table per pass."""
        num_passes = math.ceil(slot_mask.mean() * _PASSES)
        pass_masks = (
            slot_mask & (np.arange(NUM_SLOTS) % num_passes == i)
            for i in range(num_passes)
        )
        counts = {
            "crowded": F.count_if("crowded"),
            "met": F.count_if(F.expr(_NOT_SELF_MATCH)),
        }
        return [
            self._work.stage(
                find_seed_matches(marked_docs, config, mask, self._words), **counts
            )
            for mask in pass_masks
        ]

    def align(
        self, match_tables: list[StagedTable], config: SeedSearchConfig, stride: int = 1
    ) -> None:
        """Chain the matches of seeds sampled at a rate of 1/``stride``, then align the chains."""
        if self.found and not any(table.measures["met"] for table in match_tables):
            return
        ws, rules = self._work, self._rules
        chains = ws.stage(
            union_all(table.rows for table in match_tables)
            .filter(_NOT_SELF_MATCH)
            .repartition(*_PAIR_KEY)
            .sortWithinPartitions(*_PAIR_KEY)
            .mapInArrow(partial(_build_chain_batches, rules, stride), _CHAIN_SCHEMA)
        )
        if self.found and not chains.size:
            return
        margin = margin_words(rules.min_words, rules.min_identity)
        doc_ids = chains.rows.select(F.explode(F.array(*_PAIR_KEY)).alias("doc_id"))
        encoded = prefilter_texts(
            self._coded, chains._replace(rows=doc_ids, size=2 * chains.size)
        )
        segments = _pieces(chains.rows, encoded, margin, hot_sources=config.leaders > 0)
        aligned = segments.mapInArrow(partial(_align_chains, rules), PASSAGE_SCHEMA)
        self.found.append(ws.stage(aligned).rows)

    def search_crowds(
        self, match_tables: list[StagedTable], config: SeedSearchConfig
    ) -> None:
        """Compare high-frequency seeds that are not yet covered with all earlier occurrences."""
        ws, rules = self._work, self._rules
        marked_docs = ws.stage(self.marked(_merge_frequent_ranges(match_tables)))
        self.go_on_with(marked_docs)
        for table in match_tables:
            table.folder.remove()
        query_seeds = ws.stage(get_query_seeds(marked_docs.rows, config))
        if query_seeds.size:
            occurrences = find_seed_occurrences(
                marked_docs.rows, config, query_seeds.rows
            )
            excerpts = ws.stage(build_excerpts(marked_docs.rows, occurrences, rules))
            marked_docs.folder.remove()
            self.found.append(
                ws.stage(find_cluster_passages(excerpts.rows, rules)).rows
            )


def _merge_frequent_ranges(match_tables: list[StagedTable]) -> DataFrame:
    """Merge the positions of high-frequency seeds into maximal contiguous ranges."""

    def merge_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions, bounds in rebatch_by_group(batches, ["doc_id"]):
            packed_positions = (
                bounds[segment_ids(bounds)] << 32 | positions["at"].to_numpy()
            )
            starts, ends = merge_ranges(packed_positions, packed_positions + 1)
            ranges = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
            yield pa.record_batch(
                {"doc_id": positions["doc_id"].take(starts >> 32), **ranges}
            )

    frequent_seeds = (
        union_all(table.rows for table in match_tables)
        .filter("crowded")
        .select("doc_id", "at")
    )
    partitioned = frequent_seeds.repartition("doc_id").sortWithinPartitions("doc_id")
    return partitioned.mapInArrow(merge_positions, "doc_id long, start int, end int")


def _pieces(
    chains: DataFrame, encoded: DataFrame, margin: int, hot_sources: bool
) -> DataFrame:
    """Fetch the ``words`` spanned by each chain plus a margin, as one segment per page.

    A chain's segments are consecutive rows, target side before source side, and the first carries
    the ``chain`` itself. Only pages containing a frequent seed's first occurrence can join to an
    unbounded number of chains, so the join is salted only when ``hot_sources`` is set.
    """

    def build_extent_expr(side: int, doc_id_col: str) -> str:
        start = f"greatest(chain[{side}] - {margin}, 0)"
        end = f"element_at(chain, {side - 3}) + element_at(chain, -1) + {margin}"
        return f"named_struct('side', {side}, 'holder', {doc_id_col}, 'start', {start}, 'end', {end})"

    extents = chains.selectExpr(
        "*",
        "shiftleft(bigint(chain[0]), 32) + chain[1] as head",
        f"inline(array({build_extent_expr(0, 'doc_id')}, {build_extent_expr(1, 'source_doc_id')}))",
    )
    page_expr = f"explode(sequence(start div {_PAGE_WORDS}, (end - 1) div {_PAGE_WORDS})) as page"
    page_requests = extents.selectExpr("*", page_expr).selectExpr(
        *_CHAIN_KEY,
        "side",
        "holder",
        "page",
        f"int(greatest(start - page * {_PAGE_WORDS}, 0)) * {CODE_BYTES} as skip",
        f"int(least(end - page * {_PAGE_WORDS}, {_PAGE_WORDS})) * {CODE_BYTES} as stop",
        f"if(side = 0 and page = start div {_PAGE_WORDS}, chain, null) as chain",
    )
    pages = encoded.mapInArrow(_paginate_words, "holder long, page long, words binary")
    join_keys = ["holder", "page"]
    joined = (
        salted_join(page_requests, pages, join_keys)
        if hot_sources
        else page_requests.join(pages, join_keys)
    )
    slice_expr = "substring(words, skip + 1, stop - skip) as words"
    return (
        joined.selectExpr(*_CHAIN_KEY, "side", "page", "chain", slice_expr)
        .repartition(*_CHAIN_KEY)
        .sortWithinPartitions(*_CHAIN_KEY, "side", "page")
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode words as truncated hashes, with a collision rate of one in 16 million word pairs."""
    for texts in chunk_text_batches(batches):
        words = Words.of(pc.utf8_lower(texts["text"]))
        hashes = words.hashes().view(np.uint8).reshape(-1, 8)
        codes = binary_column(hashes[:, :CODE_BYTES], words.bounds)
        yield pa.record_batch({"doc_id": texts["doc_id"], "words": codes})


def _paginate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        data, doc_bounds = byte_view(docs["words"])
        counts = -(-np.diff(doc_bounds) // _PAGE_BYTES)
        rows = segment_ids(lengths_to_bounds(counts))
        pages = expand_ranges(0, counts)
        words = binary_column(
            data, np.append(doc_bounds[rows] + _PAGE_BYTES * pages, len(data))
        )
        yield pa.record_batch(
            {"holder": docs["doc_id"].take(rows), "page": pages, "words": words}
        )


def _assign_seed_roles(
    rules: PassageRules, frequent_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Mark each seed as a query or as source-only, based on its document's known ``ranges``."""
    width = rules.seed_words

    def count_in_windows(flags: np.ndarray, window_size: int) -> np.ndarray:
        """Count the flagged words in the sliding window starting at each position."""
        padded = np.append(flags, np.zeros(window_size, bool)).view(np.uint8)
        return sum(
            padded[offset : offset + len(flags)] for offset in range(window_size)
        )

    for docs in batches:
        bounds, ranges = (
            byte_view(docs["words"])[1] // CODE_BYTES,
            docs["ranges"].flatten(),
        )
        offsets = np.repeat(
            bounds[:-1], docs["ranges"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends, kinds = (field.to_numpy() for field in ranges.flatten())
        is_covered, is_frequent = (
            _ranges_to_mask(
                (starts + offsets)[kinds == kind],
                (ends + offsets)[kinds == kind],
                bounds[-1],
            )
            for kind in (_COVERED, _CROWDED)
        )
        is_query = count_in_windows(is_covered, 2 * width - 1) < width
        roles = np.full(bounds[-1], OFFERS, np.uint8)
        roles[is_query & is_frequent if frequent_only else is_query] = ASKS
        marked_docs = docs.drop_columns("ranges").append_column(
            "parts", binary_column(roles, bounds)
        )
        yield marked_docs.append_column(
            "covered", binary_column(is_covered.view(np.uint8), bounds)
        )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask over ``size`` words that is true inside any of the ranges."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_ranges(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _build_chain_batches(
    rules: PassageRules, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chain, flattening its (position, source position, length) matches."""
    max_gap = 2 * rules.min_words + 4 * stride
    for seeds, seed_bounds in rebatch_by_group(batches, _PAIR_KEY):
        matches, bounds = _merge_overlapping_seeds(seeds, seed_bounds, rules.seed_words)
        # Fast path: most document pairs have a single match, which forms a chain by itself.
        is_single = np.diff(bounds) == 1
        rows = seed_bounds[:-1][is_single].tolist()
        chained_matches = matches[bounds[:-1][is_single]].tolist()
        sizes = [1] * len(rows)
        for pair in np.flatnonzero(~is_single):
            pair_matches = map(
                Match._make, matches[bounds[pair] : bounds[pair + 1]].tolist()
            )
            for chain in build_chains(list(pair_matches), max_gap, stride):
                rows.append(seed_bounds[pair])
                sizes.append(len(chain))
                chained_matches += chain
        chains = list_column(
            np.array(chained_matches, np.int32).ravel(), 3 * lengths_to_bounds(sizes)
        )
        yield seeds.select(_PAIR_KEY).take(rows).append_column("chain", chains)


def _merge_overlapping_seeds(
    seeds: pa.RecordBatch, bounds: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping seeds on each diagonal; return the matches and their bounds per pair."""
    rows = segment_ids(bounds)
    pos = seeds["at"].to_numpy()
    source_pos = seeds["source_at"].to_numpy()
    order = np.lexsort((pos, pos - source_pos, rows))
    pos, source_pos = pos[order], source_pos[order]
    runs = run_bounds(
        rows, pos - source_pos, lengths_to_bounds(np.diff(pos) > seed_words)
    )
    first_idx, last_idx = runs[:-1], runs[1:] - 1
    lengths = pos[last_idx] + seed_words - pos[first_idx]
    return np.column_stack(
        [pos[first_idx], source_pos[first_idx], lengths]
    ), run_bounds(rows[first_idx])


def _align_chains(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop spurious chains with a vectorized shared-bigram filter, then align the rest."""
    for segments, bounds in rebatch_by_group(batches, _CHAIN_KEY):
        data, segment_bounds = byte_view(segments["words"])
        codes = unpack_codes(data)
        side_bounds = (
            segment_bounds[run_bounds(segments["side"].to_numpy())] // CODE_BYTES
        )
        rows, passages, chains = [], [], segments["chain"]
        for chain_idx in np.flatnonzero(
            _count_shared_bigrams(codes, side_bounds) >= rules.least_bigrams
        ):
            start, split, end = side_bounds[2 * chain_idx : 2 * chain_idx + 3]
            chain = chains[bounds[chain_idx]].values.to_numpy().reshape(-1, 3)
            for passage in _align_chain(
                chain, codes[start:split], codes[split:end], rules
            ):
                rows.append(bounds[chain_idx])
                passages.append(passage)
        if rows:
            pairs = segments.select(_PAIR_KEY).take(rows).columns
            yield pa.record_batch(
                [*pairs, *np.array(passages, np.int64).T], list(PASSAGE_COLUMNS)
            )


def _count_shared_bigrams(codes: np.ndarray, side_bounds: np.ndarray) -> np.ndarray:
    """Return, per chain, an upper bound on the number of target bigrams found in the source."""
    target_sizes, source_sizes = np.diff(side_bounds).reshape(-1, 2).T
    chain_prefixes = np.repeat(
        np.arange(len(target_sizes)) << 16 * CODE_BYTES, target_sizes + source_sizes
    )
    bigrams = chain_prefixes | codes << 8 * CODE_BYTES | np.roll(codes, -1)
    in_source = np.repeat(
        np.arange(len(side_bounds) - 1) % 2 == 1, np.diff(side_bounds)
    )
    target = bigrams[~in_source]
    source = np.sort(bigrams[in_source])
    is_shared = source.take(np.searchsorted(source, target), mode="clip") == target
    return range_sums(is_shared, lengths_to_bounds(target_sizes))


def _align_chain(
    chain: np.ndarray, target: np.ndarray, source: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, ...]]:
    """Align a chain and return its passages. Both word arrays start one margin before the chain."""
    margin = margin_words(rules.min_words, rules.min_identity)
    target_offset, source_offset = (
        max(pos - margin, 0) for pos in chain[0, :2].tolist()
    )
    matches = list(
        map(Match._make, (chain - (target_offset, source_offset, 0)).tolist())
    )
    offsets = (target_offset, target_offset, source_offset, source_offset, 0)
    passages = align(
        matches, target.tolist(), source.tolist(), rules.min_words, rules.min_identity
    )
    return (tuple(map(sum, zip(passage, offsets))) for passage in passages)


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in chunk_text_batches(batches):
        words, passages = Words.of(texts["text"]), texts["passages"].flatten()
        rows = segment_ids(
            lengths_to_bounds(texts["passages"].value_lengths().to_numpy())
        )
        # Add each text's end offset as a sentinel. Words are removed with their trailing whitespace.
        offsets = np.insert(words.starts, words.bounds[1:], words.text_bounds[1:])
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        ranges = (
            passages.field(name).to_numpy() + padded_bounds[rows]
            for name in ("start", "end")
        )
        starts, ends = merge_ranges(*ranges)
        remaining_bytes = remove_ranges(
            words.data, words.text_bounds, offsets[starts], offsets[ends]
        )
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed_words": range_sums(
                    ends - starts, np.searchsorted(starts, padded_bounds)
                ),
                "passages": texts["passages"],
                "text": remaining_bytes.view(pa.string()),
            }
        )
