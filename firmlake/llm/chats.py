"""Convert chat logs to training text using only Spark's built-in functions.

A service that logs the full history on every request stores the same conversation many times, each
copy a turn or two longer. Rolling hashes of the turns identify conversations that are a prefix of
another, and only the maximal ones are rendered.

Conversations are hashed in slices of ``slice_turns`` turn numbers, so none has to fit in one task.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.staging import workspace
from firmlake.store.scratch import materialize

SLICE_TURNS = 1024
# Approximate limit on the text that one row can safely hold.
PART_BYTES = 1 << 27

# ChatML turn delimiters.
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"

_SLICE_KEY = ["conv_id", "slice"]
_ORDER_COLUMNS = ["turn", "speaker", "digest"]
_PREFIX_KEY = ["length", "hash_a", "hash_b"]


def format_chats(
    turns: DataFrame, slice_turns: int = SLICE_TURNS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render the :func:`maximal_conversations` of (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and the ChatML ``text``, with one row
    per conversation regardless of turn numbering. A conversation larger than ``part_bytes`` may be
    split into several rows, to be concatenated in ``part`` order. ChatML delimiters inside a turn
    are escaped by inserting a space.
    """
    conversations = maximal_conversations(turns, slice_turns)
    # Bucket slices by starting byte offset, and merge each bucket into its first slice ("home").
    slice_window = Window.partitionBy("conv_id").orderBy("slice")
    byte_bucket = F.floor(
        (F.sum("bytes").over(slice_window) - F.col("bytes")) / part_bytes
    )
    slices = conversations.select("conv_id", "n_copies", F.inline("slices")).withColumn(
        "stretch", byte_bucket
    )
    slices = slices.withColumns(
        {
            "home": F.min("slice").over(Window.partitionBy("conv_id", "stretch")),
            "part": F.dense_rank().over(
                Window.partitionBy("conv_id").orderBy("stretch")
            )
            - 1,
        }
    )
    reassigned_slices = materialize(
        slices.filter("slice <> home").select(*_SLICE_KEY, "home")
    )
    turn_text = F.concat_ws("\n", "role", "text")
    escaped = F.regexp_replace(turn_text, r"<(?=\|im_(?:start|end)\|>)", "< ")
    rendered = F.concat(F.lit(_TURN_START), escaped, F.lit(f"{_TURN_END}\n"))
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(*_ORDER_COLUMNS, rendered.alias("text")))
    )
    return (
        _normalize_turns(turns, slice_turns)
        .join(reassigned_slices, _SLICE_KEY, "left")
        .withColumn("slice", F.coalesce("home", "slice"))
        .join(
            slices.filter("slice = home").select(*_SLICE_KEY, "part", "n_copies"),
            _SLICE_KEY,
        )
        .groupBy(*_SLICE_KEY, "part", "n_copies")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            "n_copies",
            F.array_join("turns.text", "").alias("text"),
        )
    )


def maximal_conversations(
    turns: DataFrame, slice_turns: int = SLICE_TURNS
) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Returns ``conv_id``, ``n_copies`` and ``slices``. Roles and texts are compared in ``turn`` order,
    ignoring the turn numbers themselves. Among duplicates the smallest id is kept, and ``n_copies``
    counts them all.

    Duplicate rows count once. Ties on ``turn`` are ordered by role (system, user, assistant, others)
    and then by hash. A null turn becomes -1, a null text empty and a null role ``unknown``. Rows with
    a null ``conv_id`` are dropped. Other columns are ignored, and empty input gives empty output.
    """
    with workspace(turns.sparkSession) as scratch:
        digests = (
            _normalize_turns(turns, slice_turns)
            .select(*_SLICE_KEY, *_ORDER_COLUMNS, "bytes")
            .distinct()
        )
        numbered = _add_running_aggregates(
            scratch.stage(digests).rows, F.sum, operator.add, length=F.lit(1)
        )
        # Hash each turn with its position so that the running XOR is order-sensitive.
        terms = {
            name: F.xxhash64(F.lit(name), "length", "digest")
            for name in _PREFIX_KEY[1:]
        }
        hashed = _add_running_aggregates(
            scratch.stage(numbered).rows, F.bit_xor, Column.bitwiseXOR, **terms
        )
        previous_hashes = (
            F.col(name).bitwiseXOR(term).alias(name) for name, term in terms.items()
        )
        prefixes = scratch.stage(
            hashed.select(
                *_SLICE_KEY,
                "bytes",
                F.struct(*_PREFIX_KEY).alias("prefix"),
                F.struct((F.col("length") - 1).alias("length"), *previous_hashes).alias(
                    "continues"
                ),
            )
        ).rows

        slices = F.sort_array(F.collect_list(F.struct("slice", "bytes"))).alias(
            "slices"
        )
        conversations = (
            prefixes.groupBy(_SLICE_KEY)
            .agg(F.max("prefix").alias("prefix"), F.sum("bytes").alias("bytes"))
            .groupBy("conv_id")
            .agg(F.max("prefix").alias("prefix"), slices)
        )
        # Reduce both sides to one row per hash so that a common prefix cannot skew the join.
        deduplicated = conversations.groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_copies"),
            F.min_by("slices", "conv_id").alias("slices"),
        )
        proper_prefixes = prefixes.select(F.col("continues").alias("prefix")).distinct()
        return materialize(
            deduplicated.join(proper_prefixes, "prefix", "left_anti").drop("prefix")
        )


def _normalize_turns(turns: DataFrame, slice_turns: int) -> DataFrame:
    """Drop turns without ``conv_id``, fill nulls, and add the slice, size and sort columns."""
    filled = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return filled.withColumns(
        {
            "slice": F.call_function("div", F.col("turn"), F.lit(slice_turns)),
            "bytes": F.octet_length("role") + F.octet_length("text"),
            "speaker": -F.find_in_set("role", F.lit("assistant,user,system")),
            "digest": F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)),
        }
    )


def _add_running_aggregates(
    turns: DataFrame,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    **terms: Column,
) -> DataFrame:
    """Add each term's running aggregate per conversation, carrying totals from earlier slices."""
    running_window = (
        Window.partitionBy(_SLICE_KEY)
        .orderBy(_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_window = Window.partitionBy("conv_id").orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_totals = turns.groupBy(_SLICE_KEY).agg(
        *(aggregate(terms[name]).alias(name) for name in terms)
    )
    preceding_totals = (
        F.coalesce(aggregate(name).over(preceding_window), F.lit(0)).alias(name)
        for name in terms
    )
    joined = turns.join(
        slice_totals.select(*_SLICE_KEY, F.struct(*preceding_totals).alias("carried")),
        _SLICE_KEY,
    )
    running_totals = {
        name: combine(F.col("carried")[name], aggregate(term).over(running_window))
        for name, term in terms.items()
    }
    return joined.withColumns(running_totals).drop("carried")
