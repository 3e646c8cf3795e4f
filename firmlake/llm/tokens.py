"""Token ids for whole texts, from a tokenizer file of the ``tokenizers`` library."""

import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import Words, lengths_to_bounds, expand_ranges

register_pickle_by_value(__name__)

_PROBE_TEXT = "One, two\n three's\t4 "
_WORD_SEPARATOR = " \x01 "
_WORDS_PER_CALL = 64


class Encoder:
    """Encodes columns of texts, without adding special tokens.

    A tokenizer that drops white space encodes a text word by word. The ids of recent words are then
    kept in a table of fixed size, found by a 64-bit hash, and only new words reach the tokenizer.
    """

    def __init__(self, definition: str, slots: int = 1 << 22) -> None:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._ids([_PROBE_TEXT])[0], self._ids(_PROBE_TEXT.split())[0]
        )
        self._divider_id = self._ids([_WORD_SEPARATOR])[0]
        self._table = np.zeros(
            slots, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._pool = np.zeros(4 * slots, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in them."""
        if not self._by_word:
            return self._ids(texts.to_pylist())
        if self._used > 3 * len(self._table):
            self._table[:], self._used = 0, 0
        words = Words.of(texts)
        hashes = words.hashes()
        slots = (hashes % np.uint64(len(self._table))).view(np.int64)
        entries = self._table.take(slots)
        missed = np.flatnonzero(entries["hash"] != hashes)
        _, firsts, alike = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )
        new = missed[firsts]
        learned = self._learn(words, new, hashes[new])
        self._table[slots[new]], entries[missed] = learned, learned[alike]
        ids = self._pool[expand_ranges(entries["start"], entries["count"])]
        return ids, lengths_to_bounds(entries["count"])[words.bounds]

    def _learn(self, words: Words, new: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Add the ids of some words to the pool, and return their entries for the table."""
        data = words.data.tobytes()
        places = zip(words.starts[new].tolist(), words.ends[new].tolist())
        spelt = [data[start:end].decode(errors="replace") for start, end in places]
        ids, bounds = self._word_ids(spelt)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return np.rec.fromarrays(
            [hashes, start + bounds[:-1], np.diff(bounds)], self._table.dtype
        )

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_ids``, but many words to a text, since each text costs as much as a word or two.

        A divider after each word shows where its ids end, unless that id occurs elsewhere too.
        """
        if len(self._divider_id) == 1:
            texts = [
                _WORD_SEPARATOR.join([*some, ""])
                for some in batched(words, _WORDS_PER_CALL)
            ]
            ids, _ = self._ids(texts)
            dividers = np.flatnonzero(ids == self._divider_id)
            if len(dividers) == len(words):
                return np.delete(ids, dividers), np.append(
                    0, dividers - np.arange(len(words))
                )
        return self._ids(words)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for some in batched(texts, 256)
            for encoding in self._tokenizer.encode_batch_fast(
                list(some), add_special_tokens=False
            )
        ]
        bounds = lengths_to_bounds(np.fromiter(map(len, encoded), np.int64))
        return np.fromiter(chain.from_iterable(encoded), np.uint32), bounds
