"""Compute the per-text counts used by the quality rules in a single pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    Words,
    hash_ranges,
    mix64,
    segment_ids,
    range_sums,
    chunk_text_batches,
    window_hashes,
    window_starts,
)

register_pickle_by_value(__name__)

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": b"!\"'()+,-./:;=?@[\\]^_`{}~",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3
_RECURRENCE_WINDOW = 16

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_echoes",
)


def compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with ``COUNT_COLUMNS``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram occurring more than once in the text.
    ``n_short_words`` counts words of up to three bytes, and ``n_echoes`` counts words that match
    one of the previous 16 words.
    """
    count_fields = [StructField(name, LongType()) for name in COUNT_COLUMNS]
    return texts.mapInArrow(
        _count_batches, StructType([*texts.drop("text").schema, *count_fields])
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        words = Words.of(batch["text"])
        word_bytes = range_sums(words.ends - words.starts, words.bounds)
        hashes = words.hashes()
        counts = (
            np.diff(words.bounds),
            word_bytes - _count_characters(words, _UTF8_CONTINUATIONS),
            *(
                _count_characters(words, char_class)
                for char_class in _CHARACTER_CLASSES.values()
            ),
            *_count_lines(words),
            _count_repeated_words(words, hashes),
            range_sums(words.ends - words.starts <= _SHORT_WORD_BYTES, words.bounds),
            _count_recurrences(words, hashes),
        )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *counts], [*passthrough.schema.names, *COUNT_COLUMNS]
        )


def _count_characters(words: Words, char_class: bytes) -> np.ndarray:
    lookup_table = bytes(byte in char_class for byte in range(256))
    is_match = np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
    return np.diff(np.searchsorted(np.flatnonzero(is_match), words.text_bounds))


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_bounds[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    row_ids = np.searchsorted(words.text_bounds, starts, "right") - 1
    _, first_indices = np.unique(
        hash_ranges(words.data, starts, ends) + mix64(row_ids), return_index=True
    )
    line_counts = np.bincount(row_ids, minlength=len(words.bounds) - 1)
    return line_counts, line_counts - np.bincount(
        row_ids[first_indices], minlength=len(line_counts)
    )


def _count_recurrences(words: Words, hashes: np.ndarray) -> np.ndarray:
    keys = hashes + segment_ids(words.bounds).view(np.uint64)
    is_recurrence = np.zeros(len(keys), bool)
    for lag in range(1, _RECURRENCE_WINDOW + 1):
        is_recurrence[lag:] |= keys[lag:] == keys[:-lag]
    return range_sums(is_recurrence, words.bounds)


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts, row_ids = window_starts(words.bounds, _REPEAT_WINDOW)
    keys = window_hashes(hashes, _REPEAT_WINDOW)[starts] + mix64(row_ids)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(words.starts), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return range_sums(covered, words.bounds)
