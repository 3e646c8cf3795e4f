"""Tests that sequence packing round-trips token IDs exactly and keeps padding low."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmlake.llm.packing import solve_subset_sum, pack_sequences, pack_documents
from firmlake.llm.queries import resolve_tokenizer_path
from firmlake.llm.tokens import Encoder
from tests.llm.made_up import TextGenerator, documents, make_edge_case_documents

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 12\xa0345 ΟΔΟΣ İ",
    "e ́é\x0b😀\x1c\0",
    "a<|endoftext|>b",
]


def test_round_trips_token_ids_with_low_padding(spark):
    text_gen = TextGenerator(8)
    prose = [text_gen.prose(text_gen.randint(1, 90)) for _ in range(300)]
    texts = dict(
        enumerate([*prose, *prose[:20], None, *EDGE_CASE_TEXTS, text_gen.prose(30_000)])
    )
    docs = make_edge_case_documents(spark, texts)

    def pack_and_collect(df) -> list:
        return sorted(
            pack_documents(df, resolve_tokenizer_path(), 2, 512, 4, 200_000).collect()
        )

    segments = pack_and_collect(docs)

    ids = defaultdict(list)
    sequence_lengths = Counter()
    for segment in segments:
        assert (segment.start, 4 * segment.length) == (
            len(ids[segment.doc_id]),
            len(segment.ids),
        )
        ids[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    encode = Tokenizer.from_file(resolve_tokenizer_path()).encode
    assert ids == {
        i: [*encode(texts[i] or "", add_special_tokens=False).ids, 2] for i in texts
    }
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        assert segment.doc_tokens == len(ids[segment.doc_id])
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == 512
    assert (
        sum(size < 508 for size in sequence_lengths.values())
        <= len({key >> 32 for key in sequence_lengths})
        == 2
    )
    assert pack_and_collect(docs.repartition(5)) == segments


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer.to_str(), slots=64)
    text_gen = TextGenerator(9)
    vocabulary = text_gen.words(40)
    for _ in range(30):
        texts = [
            *EDGE_CASE_TEXTS,
            " ".join(text_gen.choices(vocabulary, k=30) + text_gen.words(5)),
        ]
        texts += text_gen.choice([[], ["a \x01 b"]])
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_subset_sum_finds_optimal_multiset():
    rng = random.Random(10)
    for _ in range(300):
        length_counts = {
            length: rng.randint(1, 5) for length in rng.sample(range(5, 60), 4)
        }
        capacity = rng.randint(0, 150)
        choices = product(
            *(range(0, length * n + 1, length) for length, n in length_counts.items())
        )
        selected = solve_subset_sum(length_counts.items(), capacity)
        assert sum(selected) == max(
            total for total in map(sum, choices) if total <= capacity
        )
        assert Counter(selected) <= Counter(length_counts)


def test_splits_documents_only_to_avoid_excess_padding():
    # Greedy longest-first packing would need a third sequence for these lengths.
    unsplit = list(pack_sequences([5, 4, 3, 3, 3, 2], 10, 0))
    assert sorted(sorted(segment[2] for segment in seq) for seq in unsplit) == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    assert [
        sum(segment[2] for segment in seq) for seq in pack_sequences([6] * 5, 10, 0)
    ] == [10] * 3


def test_empty_input(spark):
    assert (
        pack_documents(documents(spark, {}), resolve_tokenizer_path(), 2).collect()
        == []
    )
