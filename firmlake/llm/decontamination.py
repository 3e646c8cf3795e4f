"""Detect benchmark contamination in training text using spaced seeds and only Spark built-ins.

A mask selects which words of a window are hashed, so a substitution under a ``0`` does not change
the hash (Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on
these hashes, and each hit is verified by comparing its context word by word.

To avoid join fan-out, a seed shared by many items, such as one from a common instruction, is never
expanded to all of them. A hit on it is compared once with each distinct boilerplate context, and
with an individual item only if it also matches one of that item's secondary keys. These are the
item's longest non-boilerplate words, enough of them that every overlap contains at least one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.expressions import let
from firmlake.llm.expressions import ngram_hash, ngram_hashes, split_words
from firmlake.llm.staging import (
    StagedTable,
    Workspace,
    broadcast_or_salted_join,
    prefilter_texts,
    select_texts,
    workspace,
)
from firmlake.store.scratch import materialize

# For any two substitutions in a 13-word window, one of these masks fits on unchanged words.
SEED_MASKS = ("111111", "11001010011")

# Thresholds that define an overlap, as (window size in words, maximum substitutions).
TOLERANCES = ((13, 2), (26, 7))

_ITEM_COLUMNS = ["item_id", "words"]
_SEED_INDEX_COLUMNS = [
    "key",
    "seed",
    "common",
    "item_id",
    "n_items",
    "item_words",
    "item_at",
    "item_around",
]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: Sequence[str] = SEED_MASKS,
    tolerances: Sequence[tuple[int, int]] = TOLERANCES,
    common_threshold: int = 8,
) -> DataFrame:
    """Find document spans that overlap benchmark items (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, the ``shift`` from item to document word positions, and the
    ``start`` and ``end`` of the document words covered by verified seeds. Boilerplate shared by more
    than ``common_threshold`` items produces one row, with the smallest id among its ``n_items``.

    Matching ignores case and punctuation, and scripts without spaces are compared per character. An
    item shorter than a tolerance's window must match in the same proportion over all its words.
    The default masks guarantee full recall at the first tolerance; looser overlaps are found only
    where a seed hits. An item shorter than every mask must occur in full. Since that can happen by
    chance, it is flagged ``is_mention`` unless it makes up at least half of the document.

    Null and empty texts never match, and long texts are not truncated. Items are deduplicated, and
    a null ``item_id`` is treated as a regular id. For document ids see ``deduplicate_by_id``. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    radius = max(window for window, _ in tolerances) - 1
    if radius > 31:
        raise ValueError("a tolerance's window may have at most 32 words")
    words = split_words("text")
    min_span = min(map(len, masks))
    with workspace(docs.sparkSession) as work:
        items = work.stage(
            benchmark.selectExpr("item_id", f"{words} as words").distinct(),
            short=F.expr(
                f"bit_or(if(size(words) < {min_span}, shiftleft(1L, size(words)), 0L))"
            ),
        )
        short_masks = [
            "1" * n
            for n in range(1, min_span)
            if (items.measures["short"] or 0) >> n & 1
        ]
        seeds = _seed_hashes([*masks, *short_masks])
        item_seeds = (
            f"filter({seeds}, hit -> hit.span >= least(size(words), {min_span}))"
        )
        seed_index = _build_seed_index(
            work, items.rows, item_seeds, tolerances, common_threshold
        )

        # Join on hashes alone first, so that context is fetched only for the few seeds that match.
        texts = select_texts(docs)
        doc_seeds = _explode_seeds(
            texts.selectExpr("doc_id", f"{words} as words"), [*masks, *short_masks]
        )
        indexed_seeds = seed_index.rows.select("seed", "common").distinct()
        hits = work.stage(
            broadcast_or_salted_join(
                doc_seeds, indexed_seeds, "seed", 32 * seed_index.size
            )
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("seed", "at", "span", "common")).alias("hits"))
        )
        secondary_keys = f"transform(around, (word, i) -> {_secondary_key_hash('hit.seed', 'i', 'word')})"
        hit_contexts = (
            prefilter_texts(texts, hits)
            .join(hits.rows.hint("merge"), "doc_id")
            .selectExpr(
                "doc_id", f"inline({let(_hits_with_context(radius), words=words)})"
            )
            .selectExpr(
                "*",
                f"explode(array(hit.seed) || if(hit.common, {secondary_keys}, array())) as key",
            )
        )
        candidates = broadcast_or_salted_join(
            hit_contexts, seed_index.rows, "key", (160 + 8 * radius) * seed_index.size
        )
        return materialize(
            candidates.filter(_is_overlap(tolerances, radius))
            .groupBy("doc_id", "item_id", F.expr("hit.at - item_at as shift"))
            .agg(
                F.expr("min(hit.at) as start"),
                F.expr("max(hit.at + hit.span) as end"),
                F.expr("max(n_items) as n_items"),
                F.expr(
                    f"every(item_words < {min_span} and 2 * item_words < length) as is_mention"
                ),
            )
        )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per document with its ``contaminated`` flag, ``overlaps`` and ``mentions``.

    ``n_items`` is the number of distinct items in its overlaps or the number of items sharing its
    most common boilerplate, whichever is greater.
    """

    def collect_spans(condition: str) -> str:
        return f"sort_array(collect_set(if({condition}, struct(start, end, item_id), null)))"

    doc_overlaps = (
        find_benchmark_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.expr(collect_spans("not is_mention")).alias("leaks"),
            F.expr(collect_spans("is_mention")).alias("mentions"),
            F.expr("max(if(is_mention, 0, n_items)) as widest"),
        )
    )
    return (
        select_texts(docs)
        .join(doc_overlaps, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(widest > 0, false) as contaminated",
            "greatest(array_size(array_distinct(leaks.item_id)), widest, 0L) as n_items",
            "coalesce(leaks, array()) as `overlaps`",
            "coalesce(mentions, array()) as mentions",
        )
    )


def _build_seed_index(
    work: Workspace,
    items: DataFrame,
    seeds_expr: str,
    tolerances: Sequence[tuple[int, int]],
    common_threshold: int,
) -> StagedTable:
    """Index item contexts by ``key``: a seed, or a ``common`` seed hashed with a secondary key."""
    radius = max(window for window, _ in tolerances) - 1
    seeded_items = items.withColumns(
        {"item": F.xxhash64(*_ITEM_COLUMNS), "hits": F.expr(seeds_expr)}
    )
    item_seeds = seeded_items.selectExpr("item", "inline(hits)")
    common_seeds = work.stage(
        item_seeds.groupBy("seed").count().filter(F.col("count") > common_threshold)
    )
    entries = (
        seeded_items.selectExpr("item_id", f"inline({_hits_with_context(radius)})")
        .selectExpr(
            "hit.seed",
            "hit.seed",
            "false",
            "item_id",
            "1L",
            "length",
            "hit.at",
            "around",
        )
        .toDF(*_SEED_INDEX_COLUMNS)
    )
    if not common_seeds.size:
        return work.stage(entries)

    boilerplate_positions = """array_distinct(flatten(transform(hits, hit -> filter(
        sequence(hit.at, hit.at + hit.span - 1), i -> bit_get(hit.shape, i - hit.at) = 1
    ))))"""
    common_hits = work.stage(
        item_seeds.join(common_seeds.rows, "seed", "left_semi")
        .groupBy("item")
        .agg(F.collect_list(F.struct("seed", "at", "span", "shape")).alias("hits"))
        .withColumn("stock", F.expr(boilerplate_positions))
        .join(seeded_items.drop("hits"), "item")
        .selectExpr(
            "item_id",
            f"inline({_hits_with_context(radius, _boilerplate_and_secondary_keys(tolerances, radius))})",
        )
    ).rows
    secondary_entries = common_hits.selectExpr("*", "explode(clues) as i").selectExpr(
        _secondary_key_hash("hit.seed", "i", "around[i]"),
        *("hit.seed", "true", "item_id", "1L", "length", "hit.at", "around"),
    )
    boilerplate_entries = (
        common_hits.groupBy(
            "hit.seed", "wording", F.least("length", F.lit(radius + 1)).alias("length")
        )
        .agg(
            F.min(F.struct("item_id", "hit.at")).alias("first"), F.count("*").alias("n")
        )
        .selectExpr(
            "seed",
            "seed",
            "true",
            "first.item_id",
            "n",
            "length",
            "first.at",
            "wording",
        )
    )
    rare_entries = entries.join(common_seeds.rows, "seed", "left_anti").select(
        _SEED_INDEX_COLUMNS
    )
    return work.stage(rare_entries.union(secondary_entries).union(boilerplate_entries))


def _mask_offsets(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


def _seed_hashes(masks: Sequence[str]) -> str:
    """Build SQL that hashes ``words`` per mask and position, keeping each mask's span and bits."""
    mask_exprs = (f"""transform(
            {ngram_hashes("words", _mask_offsets(mask))},
            (seed, i) -> named_struct(
                'seed', seed, 'at', i, 'span', {len(mask)}, 'shape', {int(mask[::-1], 2)}L
            )
        )""" for mask in masks)
    return f"concat({', '.join(mask_exprs)})"


def _explode_seeds(docs: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode ``words`` into one row per seed (see :func:`_seed_hashes`), with ``at`` and ``span``.

    Spark interprets higher-order functions, which is too slow at corpus scale. With one row per
    window, the hashing and the join use whole-stage code generation instead.
    """
    used_offsets = sorted({offset for mask in masks for offset in _mask_offsets(mask)})
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
        for i in used_offsets
    )
    seeds = ", ".join(
        f"if(ahead.word_{offsets[-1]} is null, null, {ngram_hash('ahead.word_{}', offsets)})"
        for offsets in map(_mask_offsets, masks)
    )
    span = F.lit([len(mask) for mask in masks])[F.col("mask")]
    return (
        docs.select("doc_id", F.posexplode(F.arrays_zip(*shifted)).alias("at", "ahead"))
        .selectExpr("doc_id", "at", f"posexplode(array({seeds})) as (mask, seed)")
        .filter("seed is not null")
        .select("doc_id", "seed", "at", span.alias("span"))
    )


def _hits_with_context(radius: int, extra_fields: str = "") -> str:
    """Build SQL that pairs each hit with the text's ``length`` and the word hashes ``around`` it."""
    return let(
        f"""transform(hits, hit -> named_struct(
            'hit', hit,
            'length', size(codes),
            'around', transform(sequence(hit.at - {radius}, hit.at + {radius}), i -> get(codes, i))
            {extra_fields}
        ))""",
        codes="transform(words, word -> hash(word))",
    )


def _boilerplate_and_secondary_keys(
    tolerances: Sequence[tuple[int, int]], radius: int
) -> str:
    """Build SQL fields for a hit's boilerplate (``wording``) and secondary key offsets (``clues``).

    Each window contributes one more key than its allowed substitutions, or all its non-boilerplate
    words if there are fewer. A text that overlaps the item in that window therefore either contains
    a secondary key or matches the boilerplate alone equally well.
    """
    positions = f"sequence(hit.at - {radius}, hit.at + {radius})"
    longest_first = f"""array_sort(filter(
        transform({positions}, (at, i) -> named_struct('rank', -length(get(words, at)), 'i', i)),
        word -> word.rank < 0 and not array_contains(stock, hit.at - {radius} + word.i)
    )).i"""
    window_keys = ", ".join(f"""transform(
            sequence({radius - window + 1}, {radius}),
            low -> slice(filter(own, i -> i >= low and i < low + {window}), 1, {substitutions + 1})
        )""" for window, substitutions in tolerances)
    return f""",
        'wording', transform({positions}, at -> if(array_contains(stock, at), codes[at], null)),
        'clues', {let(f"array_distinct(flatten(concat({window_keys})))", own=longest_first)}"""


def _secondary_key_hash(seed: str, position: str, word_hash: str) -> str:
    return f"xxhash64({seed}, {position}, {word_hash})"


def _is_overlap(tolerances: Sequence[tuple[int, int]], radius: int) -> str:
    """Build a SQL predicate: some window containing the hit's first word meets a tolerance."""
    match_bitmask = """aggregate(
        transform(around, (word, i) -> if(word = item_around[i], shiftleft(1L, i), 0L)),
        0L,
        (so_far, one) -> so_far | one
    )"""
    predicates = (f"""exists(
            sequence({radius - window + 1}, {radius}),
            i -> {window} * bit_count(shiftright(agreeing, i) & {(1 << window) - 1}L)
                >= {window - substitutions} * least(item_words, {window})
        )""" for window, substitutions in tolerances)
    return let(" or ".join(predicates), agreeing=match_bitmask)
