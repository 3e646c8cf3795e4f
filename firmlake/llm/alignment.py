"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Each tokenization is represented as a sparse token-by-byte incidence matrix, A or B. Multiplying A
by the transpose of B links the tokens that overlap. A group ends wherever two linked tokens end at
the same byte, and the product of the token-by-group incidence matrices links tokens within a group.

Each text is encoded once into a table of token ids. One pass over that table counts the links per
id pair across the corpus, and a second pass scores each document's links against those counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm import staging
from firmlake.llm.arrays import (
    binary_column,
    byte_view,
    list_column,
    chunk_ranges,
    range_sums,
    chunk_text_batches,
)
from firmlake.llm.sparse import Csr
from firmlake.llm.vocabularies import JointEncoder, Vocabulary
from firmlake.store.scratch import materialize, materialize_measured

register_pickle_by_value(__name__)

AlignmentRule = Literal["overlap", "group", "end"]

_ENCODED_SCHEMA = "doc_id long, a binary, b binary"
_ALIGNED_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_links array<int>, b_links array<int>,"
    " n_groups long, groups string"
)
_SCORES_SCHEMA = "n_best long, count_sum long"
# Small enough for a chunk's matrices to fit in the CPU cache.
_ID_BYTES_PER_CHUNK = 1 << 15
_PAIR_BUFFER_SIZE = 1 << 18


class Alignment(NamedTuple):
    """The aligned ``documents`` and the token id ``pairs`` linked in any of them.

    Each pair has ``a_id``, ``b_id``, its number of ``links``, and ``is_best``, which marks the most
    frequent pairs for each ``b_id``, including ties. This maps one vocabulary to the other.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    vocab_a: Vocabulary,
    vocab_b: Vocabulary,
    rule: AlignmentRule = "end",
) -> Alignment:
    """Link tokens of two vocabularies that overlap, share a group or end together, per ``rule``.

    Each output document has ``doc_id``, the token ids ``a_ids`` and ``b_ids``, and links as indexes
    into them, ``a_links`` and ``b_links``. Its ``n_groups`` groups are serialized in ``groups``,
    e.g. ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts the links that are best pairs, and ``count_sum``
    sums the corpus frequency of each link.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers has no
    tokens and yields empty lists, an empty string and zeros. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input gives empty
    output. Texts are never truncated or split. With ``group``, an m-by-n group has m * n links.
    """
    if rule not in ("overlap", "group", "end"):
        raise ValueError(f"unknown rule {rule!r}; choose from overlap, group and end")
    staging.configure_small_batches(docs.sparkSession)
    vocabs = vocab_a, vocab_b
    encoded = materialize(
        staging.select_texts(docs).mapInArrow(
            partial(_encode_batches, vocabs), _ENCODED_SCHEMA
        )
    )
    partial_counts = encoded.mapInArrow(
        partial(_count_pair_links, vocabs, rule), "pair long, links long"
    )
    # Each window partition is bounded by the size of vocabulary A.
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    pairs, metrics = materialize_measured(
        partial_counts.groupBy("pair")
        .agg(F.sum("links").alias("links"))
        .selectExpr(
            "*", "int(shiftright(pair, 32)) as a_id", "int(pair & 4294967295) as b_id"
        )
        .withColumn("is_best", F.col("links") == max_links)
    )
    if 17 * metrics["rows"] <= staging.BROADCAST_BYTES:
        pair_table = pairs.select("pair", "links", "is_best").toArrow().sort_by("pair")
        pair_counts = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in pair_table]
        )
        aligned = encoded.mapInArrow(
            partial(_align, vocabs, rule, pair_counts),
            f"{_ALIGNED_SCHEMA}, {_SCORES_SCHEMA}",
        )
    else:
        aligned = encoded.mapInArrow(
            partial(_align, vocabs, rule, None), _ALIGNED_SCHEMA
        )
        aligned = _score_with_salted_join(aligned, pairs)
    return Alignment(aligned, pairs.select("a_id", "b_id", "links", "is_best"))


class _TokenizedTexts(NamedTuple):
    """One tokenizer's output: flat ``ids``, per-text token offsets and per-token byte offsets."""

    ids: np.ndarray
    text_bounds: np.ndarray
    byte_bounds: np.ndarray


class _TokenLinks(NamedTuple):
    """The linked token positions and the group boundaries for each tokenizer."""

    links: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]


def _link_tokens(
    a: _TokenizedTexts, b: _TokenizedTexts, rule: AlignmentRule
) -> _TokenLinks:
    """Link the tokens of many texts at once, which is safe as both sides share text boundaries."""
    overlaps = Csr.of_ranges(a.byte_bounds).times(
        Csr.of_ranges(b.byte_bounds).transposed()
    )
    a_indexes = overlaps.rows()
    b_indexes = overlaps.columns
    same_end = a.byte_bounds[1:][a_indexes] == b.byte_bounds[1:][b_indexes]
    end_links = a_indexes[same_end], b_indexes[same_end]
    groups = np.append(0, end_links[0] + 1), np.append(0, end_links[1] + 1)
    if rule == "group":
        group_links = (
            Csr.of_ranges(groups[0]).transposed().times(Csr.of_ranges(groups[1]))
        )
        return _TokenLinks((group_links.rows(), group_links.columns), groups)
    return _TokenLinks(end_links if rule == "end" else (a_indexes, b_indexes), groups)


def _encode_batches(
    vocabs: tuple[Vocabulary, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in chunk_text_batches(batches, 1 << 20):
        encoder = encoder or JointEncoder(vocabs)
        a, b = encoder.encode(chunk["text"])
        yield pa.record_batch({"doc_id": chunk["doc_id"], "a": a, "b": b})


def _decode_batches(
    vocabs: tuple[Vocabulary, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, _TokenizedTexts, _TokenizedTexts]]:
    """Yield the document ids and both tokenizations for each chunk of encoded documents."""
    token_lengths = [vocab.lengths() for vocab in vocabs]

    def unpack_tokens(chunk: pa.RecordBatch, side: int) -> _TokenizedTexts:
        ids, bounds = vocabs[side].unpack(chunk["ab"[side]])
        return _TokenizedTexts(
            ids.astype(np.int32),
            bounds,
            np.append(0, token_lengths[side][ids].cumsum()),
        )

    for batch in batches:
        for start, end in chunk_ranges(byte_view(batch["a"])[1], _ID_BYTES_PER_CHUNK):
            chunk = batch.slice(start, end - start)
            yield chunk["doc_id"], unpack_tokens(chunk, 0), unpack_tokens(chunk, 1)


def _pack_id_pairs(
    a: _TokenizedTexts, b: _TokenizedTexts, token_links: _TokenLinks
) -> np.ndarray:
    """Pack each link's two token ids into the high and low 32 bits of an int64."""
    return (
        a.ids[token_links.links[0]].astype(np.int64) << 32 | b.ids[token_links.links[1]]
    )


def _count_pair_links(
    vocabs: tuple[Vocabulary, ...],
    rule: AlignmentRule,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate link counts per pair across documents to reduce the rows shuffled."""

    def count_pairs(buffer: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch(list(columns), ["pair", "links"])

    buffer, buffer_size = [], 0
    for _, a, b in _decode_batches(vocabs, batches):
        buffer.append(_pack_id_pairs(a, b, _link_tokens(a, b, rule)))
        buffer_size += len(buffer[-1])
        if buffer_size >= _PAIR_BUFFER_SIZE:
            yield count_pairs(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield count_pairs(buffer)


def _align(
    vocabs: tuple[Vocabulary, ...],
    rule: AlignmentRule,
    pair_counts: Broadcast | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the aligned documents, including scores if ``pair_counts`` is provided."""
    formatter = _GroupFormatter(max(len(vocab.spellings) for vocab in vocabs))
    for doc_ids, a, b in _decode_batches(vocabs, batches):
        token_links = _link_tokens(a, b, rule)
        link_bounds = np.searchsorted(token_links.links[0], a.text_bounds)
        columns = {"doc_id": doc_ids}
        for side, tokens in zip("ab", (a, b), strict=True):
            columns[f"{side}_ids"] = list_column(tokens.ids, tokens.text_bounds)
        for side, tokens, positions in zip(
            "ab", (a, b), token_links.links, strict=True
        ):
            relative_positions = positions - np.repeat(
                tokens.text_bounds[:-1], np.diff(link_bounds)
            )
            columns[f"{side}_links"] = list_column(
                relative_positions.astype(np.int32), link_bounds
            )
        columns["n_groups"] = np.diff(
            np.searchsorted(token_links.groups[0], a.text_bounds)
        )
        columns["groups"] = formatter.of_groups(a, b, *token_links.groups)
        if pair_counts is not None:
            pair_keys, link_counts, is_best = pair_counts.value
            encoded_pairs = pa.array(
                _pack_id_pairs(a, b, token_links)
            ).dictionary_encode()
            pair_indexes = np.searchsorted(pair_keys, encoded_pairs.dictionary)[
                encoded_pairs.indices
            ]
            columns["n_best"] = range_sums(is_best[pair_indexes], link_bounds)
            columns["count_sum"] = range_sums(link_counts[pair_indexes], link_bounds)
        yield pa.record_batch(columns)


class _GroupFormatter:
    """Serializes groups using a lookup table of comma-terminated decimal token ids."""

    def __init__(self, ids: int) -> None:
        self._table = pa.array(
            [f"{token_id}," for token_id in range(ids)], pa.large_binary()
        )

    def of_groups(
        self,
        a: _TokenizedTexts,
        b: _TokenizedTexts,
        a_bounds: np.ndarray,
        b_bounds: np.ndarray,
    ) -> pa.Array:
        """Format each document's groups as a string, given the group boundaries on both sides."""
        # Within each group, the tokens of A precede those of B.
        merged = np.empty(len(a.ids) + len(b.ids), np.int32)
        merged[np.arange(len(a.ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = (
            a.ids
        )
        merged[np.arange(len(b.ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = (
            b.ids
        )
        text, offsets = byte_view(self._table.take(merged))
        text = text.copy()
        text[offsets[a_bounds[1:] + b_bounds[:-1]] - 1] = ord("|")
        text[offsets[a_bounds[1:] + b_bounds[1:]] - 1] = ord(";")
        bounds = offsets[a.text_bounds + b.text_bounds]
        trailing_separators = np.unique(bounds)[1:] - 1
        trimmed = np.delete(text, trailing_separators), bounds - np.searchsorted(
            trailing_separators, bounds
        )
        return binary_column(*trimmed).view(pa.string())


def _score_with_salted_join(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score documents when ``pairs`` is too large to broadcast, salting skewed join keys."""
    pair_expr = "zip_with(a_links, b_links, (i, j) -> shiftleft(bigint(a_ids[i]), 32) | b_ids[j])"
    doc_pairs = aligned.select("doc_id", F.explode(F.expr(pair_expr)).alias("pair"))
    scores = (
        staging.salted_join(
            doc_pairs.groupBy("doc_id", "pair").count(), pairs, ["pair"]
        )
        .groupBy("doc_id")
        .agg(
            F.expr("sum(if(is_best, count, 0)) n_best"),
            F.expr("sum(count * links) count_sum"),
        )
    )
    return aligned.join(scores, "doc_id", "left").fillna(0, ["n_best", "count_sum"])
