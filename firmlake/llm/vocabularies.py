"""Tokenizers whose tokens stand for bytes, so that two of them can be laid over the same text.

Both kinds encode a text with a space before it, add no special tokens, and take the spellings of
such tokens within a text as plain text.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    byte_view,
    hash_ranges,
    range_sums,
)

register_pickle_by_value(__name__)

EncodeFn = Callable[[list[str]], list[list[int]]]

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# In UTF-8, every white space character beyond ASCII starts with one of these bytes.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
# The first byte of U+0180, from which on tokenizers may differ by their version of Unicode.
_FIRST_NON_LATIN_BYTE = 0xC6
_MAX_JOINED_WORD_LENGTH = 256
# How byte-level tokenizers split a text before they merge.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Vocabulary(NamedTuple):
    """The bytes of each id, and a way to ``open`` the tokenizer within a task.

    ``by_word`` says that no token reaches from a word into the space after it. ``open_latin``, if
    given, opens a faster encoder that gives the same ids for one text in the Latin script.
    """

    spellings: pa.Array
    open: Callable[[], EncodeFn]
    by_word: bool
    open_latin: Callable[[], Callable[[str], np.ndarray]] | None = None

    @property
    def id_type(self) -> np.dtype:
        """The narrowest type that holds every id."""
        return np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4")

    def lengths(self) -> np.ndarray:
        """The number of bytes of each id."""
        return np.diff(byte_view(self.spellings)[1])

    def unpack(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids in a binary column, all in a row, and the bounds of each value in them."""
        data, bounds = byte_view(column)
        return data.view(self.id_type), bounds // self.id_type.itemsize


def load_byte_level_bpe(path: str) -> Vocabulary:
    """A byte-level tokenizer file of the ``tokenizers`` library."""
    definition = Path(path).read_text(encoding="utf-8")
    settings = json.loads(definition)
    # A byte that is a visible Latin-1 character stands for itself, and the rest follow from U+0100.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    stand_ins = dict(enumerate(sorted({*range(256)} - {*visible}), 0x100))
    added = {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    spelt = added | {
        number: entry.translate(stand_ins).encode("latin-1")
        for entry, number in settings["model"]["vocab"].items()
        if number not in added
    }
    splitter = settings["pre_tokenizer"] or {}
    by_word = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    spellings = pa.array([spelt.get(number, b"") for number in range(max(spelt) + 1)])
    ranked = partial(_load_ranked_encoder, spellings, set(added))
    faster = ranked if by_word and _is_merge_ordered_bpe(settings) else None
    return Vocabulary(
        spellings, partial(_load_byte_level_encoder, definition), by_word, faster
    )


def load_sentencepiece(path: str) -> Vocabulary:
    """A model file of the ``sentencepiece`` library that adds the first space by itself."""
    model = Path(path).read_bytes()
    pieces = SentencePieceProcessor(model_proto=model)

    def spelling(number: int) -> bytes:
        piece = pieces.id_to_piece(number)
        if pieces.is_byte(number):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()

    spellings = list(map(spelling, range(pieces.vocab_size())))
    by_word = not any(b" " in each.lstrip(b" ") for each in spellings)
    return Vocabulary(
        pa.array(spellings), partial(_load_sentencepiece_encoder, model), by_word
    )


class JointEncoder:
    """Encodes columns of texts by several vocabularies.

    If all of them encode word by word, the ids of up to ``capacity`` bytes of words are remembered,
    and only new words reach the tokenizers.
    """

    def __init__(
        self, vocabularies: Sequence[Vocabulary], capacity: int = 6 << 20
    ) -> None:
        self._vocabularies = vocabularies
        self._capacity = capacity
        self._encoders = list(map(_WordEncoder, vocabularies))
        self._by_word = all(vocabulary.by_word for vocabulary in vocabularies)
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """For each vocabulary, a binary column with the ids of each text.

        A text has no ids at all if it is empty, or if those of any vocabulary do not spell it.
        """
        data, bounds = byte_view(texts)
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 0x20)
        bounds = bounds + lengths_to_bounds(filled)
        cuts = _find_word_bounds(data, bounds) if self._by_word else np.unique(bounds)
        words = binary_column(data, cuts).dictionary_encode()
        places = self._places_of(words.dictionary)[words.indices.to_numpy()]

        word_bounds = np.searchsorted(cuts, bounds)
        is_spelt = np.diff(lengths_to_bounds(~self._is_spelt[places])[word_bounds]) == 0
        places = places[np.repeat(is_spelt, np.diff(word_bounds))]
        word_bounds = lengths_to_bounds(np.diff(word_bounds) * is_spelt)
        gathered = (byte_view(ids.take(places)) for ids in self._ids)
        return [
            binary_column(ids, id_bounds[word_bounds]) for ids, id_bounds in gathered
        ]

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = [self._words] * len(self._vocabularies)
        self._is_spelt = np.zeros(0, bool)
        # The sorted hashes of the words, and the place of each one's word.
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words is remembered, after encoding those that were not."""
        if self._words.nbytes > self._capacity:
            self._forget()
        data, bounds = byte_view(words)
        hashes = hash_ranges(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        places = np.zeros(len(words), np.int64)
        is_new = np.ones(len(words), bool)
        if len(self._words):
            places = self._places.take(slots, mode="clip")
            is_new = ~_equal(self._words.take(places), words)
        places[is_new] = len(self._words) + np.arange(is_new.sum())
        self._hashes = np.insert(self._hashes, slots[is_new], hashes[is_new])
        self._places = np.insert(self._places, slots[is_new], places[is_new])

        new = words.filter(is_new)
        ids, is_spelt = zip(
            *(encoder.encode(new) for encoder in self._encoders), strict=True
        )
        self._words = pa.concat_arrays([self._words, new])
        self._ids = [
            pa.concat_arrays(both) for both in zip(self._ids, ids, strict=True)
        ]
        self._is_spelt = np.append(self._is_spelt, np.all(is_spelt, axis=0))
        places[order] = places.copy()
        return places


class _WordEncoder:
    """Encodes words, each with its space, and opens only the tokenizers that they need."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._lengths = vocabulary.lengths()
        self._open = cache(vocabulary.open)
        self._open_latin = vocabulary.open_latin and cache(vocabulary.open_latin)

    def encode(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The packed ids of each word, and whether they spell it."""
        data, bounds = byte_view(words)
        is_latin = (range_sums(data >= _FIRST_NON_LATIN_BYTE, bounds) == 0) & bool(
            self._open_latin
        )
        # Only a word with no white space but its first can be joined to others and keep its tokens.
        is_latin &= range_sums((data <= 0x20) | (data == 0xC2), bounds) == 1
        is_latin &= np.diff(bounds) <= _MAX_JOINED_WORD_LENGTH
        both = self._joined(words.filter(is_latin)), self._one_by_one(
            words.filter(~is_latin)
        )
        places = (
            np.where(is_latin, is_latin.cumsum(), len(both[0]) + (~is_latin).cumsum())
            - 1
        )
        packed = pa.concat_arrays(both).take(places)
        ids, id_bounds = self._vocabulary.unpack(packed)
        letters, letter_bounds = byte_view(self._vocabulary.spellings.take(ids))
        return packed, _equal(binary_column(letters, letter_bounds[id_bounds]), words)

    def _joined(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return words
        data, bounds = byte_view(words)
        ids = self._open_latin()(data.tobytes().decode(errors="replace"))
        id_bounds = np.searchsorted(lengths_to_bounds(self._lengths[ids]), bounds)
        return binary_column(ids.astype(self._vocabulary.id_type), id_bounds)

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return words
        bare = [
            word[1:].decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        lists = pa.array(self._open()(bare), pa.large_list(pa.uint32()))
        ids = lists.values.to_numpy().astype(self._vocabulary.id_type)
        return binary_column(ids, lists.offsets.to_numpy())


def _equal(a: pa.Array, b: pa.Array) -> np.ndarray:
    return pc.equal(a, b).to_numpy(zero_copy_only=False)


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Cut texts before each first space of a run, unless white space may be on both its sides."""
    before = data[:-2]
    here = data[1:-1]
    after = data[2:]
    follows_ascii = (before > 0x20) & (before < 0x7F)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-2] = (
        (here == 0x20)
        & (before != 0x20)
        & (follows_ascii | _IS_NON_SPACE_LEAD_BYTE[after])
    )
    is_cut[text_bounds] = True
    # A space alone would be an empty text to a tokenizer, so it stays with the word before it.
    is_cut[:-1] &= ~is_cut[1:]
    return np.flatnonzero(is_cut)


def _is_merge_ordered_bpe(settings: dict) -> bool:
    """Whether a tokenizer is plain BPE whose entries are numbered in the order of their merges."""
    model = settings["model"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if settings["normalizer"] or "merges" not in model or any(map(model.get, options)):
        return False
    merged = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    special = {token["id"] for token in settings["added_tokens"] if token["special"]}
    entries = sorted({*model["vocab"].values()} - special)
    return len(special) == len(settings["added_tokens"]) and entries == [
        *range(256),
        *merged,
    ]


def _load_ranked_encoder(
    spellings: pa.Array, added: set[int]
) -> Callable[[str], np.ndarray]:
    entries = enumerate(spellings.to_numpy(zero_copy_only=False))
    ranks = {spelling: number for number, spelling in entries if number not in added}
    encoding = Encoding(
        "ranked", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return partial(encoding.encode_to_numpy, disallowed_special=())


def _load_byte_level_encoder(definition: str) -> EncodeFn:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        encoding.ids
        for some in batched((" " + text for text in texts), 256)
        for encoding in tokenizer.encode_batch_fast(
            list(some), add_special_tokens=False
        )
    ]


def _load_sentencepiece_encoder(model: bytes) -> EncodeFn:
    pieces = SentencePieceProcessor(model_proto=model)
    return lambda texts: pieces.encode(texts, num_threads=1) if texts else []
