"""Pack documents into training sequences with the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum solver then selects the
multiset of remaining lengths that leaves the least unused capacity (Gupta and Ho, "A New Heuristic
Algorithm for the One-Dimensional Bin-Packing Problem", 1999).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    byte_view,
    expand_ranges,
    chunk_text_batches,
)
from firmlake.llm.staging import select_texts
from firmlake.llm.tokens import Encoder

register_pickle_by_value(__name__)

_ROW_BYTES = 128
_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    max_slack: int = 16,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack into sequences of ``capacity`` tokens.

    Each output row is a piece of a document with ``doc_tokens`` tokens: ``length`` tokens from
    position ``start``, placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as
    little-endian 32-bit integers. Documents are split every ``capacity`` tokens, and otherwise only
    when no combination of whole pieces fills a sequence to within ``max_slack``.

    Texts are tokenized once. A single shuffle hash-partitions the pieces into shards of about
    ``shard_bytes`` of text, which are packed independently; only the last sequence of each shard
    may be underfilled. The result does not depend on input partitioning or row order.

    Null and empty texts produce only ``eos_id``, long texts are not truncated, and duplicate texts
    are each packed. Ties between equal-length pieces are broken by document id and start. See
    ``deduplicate_by_id`` for null and duplicate ids. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    max_token_id = max(eos_id, *tokenizer.get_vocab().values())
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )

    texts_df = select_texts(docs)
    total_bytes = (
        texts_df.select(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(total_bytes // shard_bytes + 1))
    return (
        texts_df.mapInArrow(
            partial(_tokenize_and_split, shared, eos_id, capacity, id_dtype),
            _PIECE_SCHEMA,
        )
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(
            lambda pieces: _pack_shard(pieces, capacity, max_slack, id_dtype),
            _PACKED_SCHEMA,
        )
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_sum: int
) -> list[int]:
    """Select lengths from (length, count) pairs with the largest sum not exceeding ``max_sum``.

    Bit ``n`` of the bitset is set if some subset sums to ``n``. Repeated lengths are added in
    batches of 1, 2, 4, ... (binary splitting), and backtracking recovers which batches were used.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in length_counts:
        count = min(count, max_sum // length)
        batch_size = 1
        while count:
            batch_size = min(batch_size, count)
            steps.append((reachable, length, batch_size))
            reachable = (reachable | reachable << length * batch_size) & mask
            count = count - batch_size
            batch_size = 2 * batch_size
        if reachable >> max_sum:
            break
    selected, target = [], reachable.bit_length() - 1
    for prev_reachable, length, batch_size in reversed(steps):
        if not prev_reachable >> target & 1:
            selected += [length] * batch_size
            target -= length * batch_size
    return selected


class _PendingPieces:
    """Pieces not yet packed, indexed by length and stored as (item index, token offset)."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[tuple[int, int]]] = {}

    def add(self, length: int, item: int, offset: int) -> None:
        if length not in self._pieces:
            insort(self.lengths, length)
        self._pieces.setdefault(length, []).append((item, offset))

    def take(self, length: int) -> tuple[int, int, int]:
        item, offset = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self.lengths[bisect_left(self.lengths, length)]
        return item, offset, length

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) pairs that fit, longest first to save short ones for later gaps."""
        for length in reversed(self.lengths[: bisect_right(self.lengths, max_length)]):
            yield length, len(self._pieces[length])


def pack_sequences(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Pack items by length, yielding sequences as lists of (item index, token offset, length)."""
    pending = _PendingPieces()
    for item, length in enumerate(lengths):
        pending.add(length, item, 0)
    while pending.lengths:
        remaining_capacity = capacity - pending.lengths[-1]
        sequence = [pending.take(pending.lengths[-1])]
        selected = solve_subset_sum(
            pending.stock(remaining_capacity), remaining_capacity
        )
        sequence += map(pending.take, selected)
        slack = remaining_capacity - sum(selected)
        if slack > max_slack and pending.lengths:
            item, offset, length = pending.take(pending.lengths[-1])
            sequence.append((item, offset, slack))
            pending.add(length - slack, item, offset + slack)
        yield sequence


def _tokenize_and_split(
    shared: Broadcast,
    eos_id: int,
    capacity: int,
    id_dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = shared.value
    for batch in chunk_text_batches(batches):
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, bounds = state["encoder"].encode(batch["text"])
        ids = np.insert(ids.astype(id_dtype), bounds[1:], eos_id)
        n_tokens = np.diff(bounds) + 1
        n_pieces = -(-n_tokens // capacity)
        starts = expand_ranges(0, n_pieces) * capacity
        doc_tokens = np.repeat(n_tokens, n_pieces)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
                "start": starts,
                "doc_tokens": doc_tokens,
                "ids": binary_column(
                    ids, lengths_to_bounds(np.minimum(doc_tokens - starts, capacity))
                ),
            }
        )


def _pack_shard(
    pieces: pa.Table, capacity: int, max_slack: int, id_dtype: np.dtype
) -> pa.Table:
    data, byte_bounds = byte_view(pieces["ids"])
    ids = data.view(id_dtype)
    bounds = byte_bounds // id_dtype.itemsize
    doc_ids = pieces["doc_id"].to_numpy()
    starts = pieces["start"].to_numpy()
    order = np.lexsort((starts, doc_ids))
    sequences = list(
        pack_sequences(np.diff(bounds)[order].tolist(), capacity, max_slack)
    )

    items, offsets, lengths = np.array(
        [piece for sequence in sequences for piece in sequence]
    ).T
    rows = order[items]
    sizes = np.array(list(map(len, sequences)))
    ends = lengths_to_bounds(lengths)
    slices = [
        ids[start : start + length]
        for start, length in zip(bounds[rows] + offsets, lengths)
    ]
    sequence_ids = (pieces["shard"][0].as_py() << 32) + np.arange(len(sequences))
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "start": starts[rows] + offsets,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].to_numpy()[rows],
            "sequence_id": np.repeat(sequence_ids, sizes),
            "offset": ends[:-1] - np.repeat(ends[lengths_to_bounds(sizes)[:-1]], sizes),
            "ids": binary_column(np.concatenate(slices, dtype="<u4"), ends),
        }
    )
