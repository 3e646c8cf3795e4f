"""Split JSON files into documents, processing each file's blocks in parallel.

A file is either a single JSON array or JSON Lines. Document boundaries depend only on whether a
block starts inside a string and at what nesting depth. Each block is first summarized for both
string states, prefix sums over the summaries give its actual start state, and then it is split.
Documents are never parsed, so there are no limits on their size, depth or content.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.store.scratch import materialize

register_pickle_by_value(__name__)

_WHITESPACE = " \t\r\n"
_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_OUTLINE_SCHEMA = "opening string, has_newline boolean, quotes long, rise array<long>, low array<long>"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


class _Signs(NamedTuple):
    """Offsets, byte values and running quote counts for a block's quotes, brackets and commas."""

    places: np.ndarray
    signs: np.ndarray
    quotes: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "_Signs":
        masked = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        offsets = np.flatnonzero(
            np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool)
        )
        tokens = np.frombuffer(masked, np.uint8)[offsets]
        return cls(offsets, tokens, np.cumsum(tokens == ord('"')))

    def outside_strings(
        self, starts_in_string: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return unquoted bracket and comma offsets, their container depths and net depth change."""
        is_unquoted = (self.quotes & 1 == starts_in_string) & (self.signs != ord('"'))
        deltas = _DEPTH_DELTA[self.signs[is_unquoted]]
        return (
            self.places[is_unquoted],
            deltas.cumsum() + (deltas < 0),
            int(deltas.sum()),
        )


@contextmanager
def few_blocks_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the session already sets a limit.

    The default suits narrow rows. With blocks, one batch would hold most of a task's input.
    """
    with ExitStack() as cleanup:
        if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
            cleanup.callback(spark.conf.unset, _BATCH_BYTES_KEY)
        yield


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize a DataFrame that processes blocks in Python, using small Arrow batches."""
    with few_blocks_at_a_time(blocks.sparkSession):
        return materialize(blocks)


def with_outline(blocks: DataFrame) -> DataFrame:
    """Add an ``outline`` summary of each block's ``text``, which must not end mid-escape."""

    @F.arrow_udf(f"struct<{_OUTLINE_SCHEMA}>")
    def compute_outlines(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_outline(text.as_py()) for text in texts)

    return blocks.withColumn("outline", compute_outlines("text"))


def split_documents(
    blocks: DataFrame, file_key: list[str], order_by: list[str]
) -> DataFrame:
    """Split outlined blocks into ``doc`` rows per ``file_key``, ordering blocks by ``order_by``.

    An array that is truncated or contains anything but documents and commas yields a malformed doc.
    """
    file_window = Window.partitionBy(*file_key).orderBy(*order_by)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    has_separator = "if(is_array, depth + low[inside] <= 1, has_newline)"
    first_char = F.expr("first(nullif(opening, ''), true)")

    def sum_preceding(expr: str) -> Column:
        return F.coalesce(F.expr(f"sum({expr})").over(preceding_window), F.lit(0))

    start_states = materialize(
        blocks.select(*file_key, *order_by, "outline.*")
        .withColumn("is_array", first_char.over(file_window).eqNullSafe("["))
        .withColumn("inside", (sum_preceding("quotes") % 2).cast("int"))
        .withColumn("depth", sum_preceding("rise[inside]"))
        .withColumn("item", sum_preceding(f"int({has_separator})"))
        .withColumn("is_last", F.lead("quotes").over(file_window).isNull())
    )
    blocks_with_state = blocks.join(start_states, [*file_key, *order_by]).select(
        F.struct(*file_key, *order_by, "is_array").alias("block"),
        "item",
        "text",
        "inside",
        "depth",
    )
    schema = blocks_with_state.drop("inside", "depth").schema.toNullable()
    block_parts = materialize_blocks(
        blocks_with_state.mapInArrow(_split_blocks, schema)
    )
    parts = block_parts.select("block.*", "item", "text")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(*order_by, F.expr("string(text) as text")))
    )
    reassembled = (
        parts.filter("item is not null")
        .groupBy(*file_key, "is_array", "item")
        .agg(F.array_join(sorted_parts["text"], "").alias("text"))
    )
    intact = parts.filter("item is null").selectExpr(
        *file_key, "is_array", "item", "string(text) text"
    )

    # Each array item includes the preceding bracket or comma, which must be stripped.
    doc_sql = """case
        when not is_array or trimmed = '' then nullif(trimmed, '')
        when trimmed in ('[', ']') then null
        when left(trimmed, 1) in ('[', ',') then substr(trimmed, 2)
        else trimmed
    end"""
    unclosed_arrays = start_states.filter(
        "is_array and is_last and depth + rise[inside] <> 0"
    )
    return (
        intact.union(reassembled)
        .withColumn("trimmed", F.btrim("text", F.lit(_WHITESPACE)))
        .select(*file_key, F.ltrim(F.expr(doc_sql), F.lit(_WHITESPACE)).alias("doc"))
        .filter("doc is not null")
        .union(unclosed_arrays.select(*file_key, F.lit("[")))
    )


def _compute_outline(text: bytes) -> dict:
    tokens = _Signs.of(text)
    cases = [tokens.outside_strings(starts_in_string) for starts_in_string in (0, 1)]
    return {
        "opening": text.lstrip()[:1].decode(errors="replace"),
        "has_newline": b"\n" in text,
        "quotes": int(tokens.quotes.max(initial=0)),
        "rise": [depth_change for _, _, depth_change in cases],
        "low": [int(depths.min(initial=2**31)) for _, depths, _ in cases],
    }


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches of any size to about ``_BATCH_BYTES`` of text, keeping blocks intact."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            (sizes.cumsum() - sizes) // _BATCH_BYTES, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each block before every separator, tagging its first and last parts with item IDs."""
    for batch in _split_batches(batches):
        indices, item_ids, parts = [], [], []
        for index, row in enumerate(batch.to_pylist()):
            text, item_id = row["text"], row["item"]
            if row["block"]["is_array"]:
                offsets, depths, _ = _Signs.of(text).outside_strings(row["inside"])
                bounds = offsets[depths + row["depth"] <= 1].tolist()
            else:
                bounds = np.flatnonzero(
                    np.frombuffer(text, np.uint8) == ord("\n")
                ).tolist()
            indices += [index] * (len(bounds) + 1)
            item_ids += (
                [item_id, *[None] * (len(bounds) - 1), item_id + 1]
                if bounds
                else [item_id]
            )
            parts += (
                text[start:end] for start, end in pairwise([0, *bounds, len(text)])
            )
        columns = [
            batch["block"].take(indices),
            pa.array(item_ids, pa.int64()),
            pa.array(parts),
        ]
        yield pa.record_batch(columns, ["block", "item", "text"])
