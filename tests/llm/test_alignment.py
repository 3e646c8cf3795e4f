"""Test token alignment against a reference that encodes full texts and compares all token pairs."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmlake.llm.alignment import align_tokens
from firmlake.llm.arrays import lengths_to_bounds
from firmlake.llm.queries import aligned_tokens, resolve_tokenizer_path
from firmlake.llm.sparse import Csr
from firmlake.llm.vocabularies import (
    JointEncoder,
    load_byte_level_bpe,
    load_sentencepiece,
)
from tests.llm.made_up import TextGenerator, documents, make_edge_case_documents

TOKENIZER_A_FILE = resolve_tokenizer_path(name="byte_bpe_50k.json")
TOKENIZER_B_FILE = resolve_tokenizer_path(name="piece_bpe_32k.model")

TEXTS = {
    1: "Tokenizers disagree, don't they? 12345 times.",
    2: "  blåbær 😀\n\n\t日本語 <|endoftext|> </s> <0x41> ",
    3: None,
    4: "",
    5: "a \N{LOWER ONE EIGHTH BLOCK} is no space",
    6: "=" * 300,
    7: "Tokenizers disagree",
    8: " ",
}


@pytest.fixture(scope="module")
def sides():
    return load_byte_level_bpe(TOKENIZER_A_FILE), load_sentencepiece(TOKENIZER_B_FILE)


@cache
def tokenizers() -> tuple:
    a = Tokenizer.from_file(TOKENIZER_A_FILE)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=TOKENIZER_B_FILE)


def spans_of(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return the (token id, start byte, end byte) spans produced by each tokenizer."""
    a, b = tokenizers()
    if not text or "\N{LOWER ONE EIGHTH BLOCK}" in text:
        return [[], []]
    encoded = a.encode(" " + text, add_special_tokens=False)
    pieces = [(i, b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    token_lengths = (
        list(zip(encoded.ids, map(len, encoded.tokens))),
        [(i, 1 if b.is_byte(i) else len(piece)) for i, piece in pieces],
    )
    return [
        [
            (i, *span)
            for (i, _), span in zip(
                side, pairwise([0, *accumulate(n for _, n in side)])
            )
        ]
        for side in token_lengths
    ]


def format_groups(a: list, b: list) -> str:
    ends = {end for *_, end in a} & {end for *_, end in b}
    sides = (
        "".join(f"{i}{';' if end in ends else ','}" for i, _, end in spans)
        for spans in (a, b)
    )
    return ";".join(map("|".join, zip(*(side.split(";")[:-1] for side in sides))))


def find_links(a: list, b: list, rule: str) -> list[tuple[int, int]]:
    ends = {end for *_, end in a} & {end for *_, end in b}
    is_linked = {
        "overlap": lambda x, y: max(x[1], y[1]) < min(x[2], y[2]),
        "group": lambda x, y: sum(e < x[2] for e in ends)
        == sum(e < y[2] for e in ends),
        "end": lambda x, y: x[2] == y[2],
    }[rule]
    return [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if is_linked(x, y)]


def compute_scores(
    pairs: dict[int, list[tuple[int, int]]],
) -> dict[int, tuple[int, int]]:
    counts = Counter(pair for doc_pairs in pairs.values() for pair in doc_pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        doc_id: (
            sum(counts[p] == max_counts[p[1]] for p in doc_pairs),
            sum(map(counts.get, doc_pairs)),
        )
        for doc_id, doc_pairs in pairs.items()
    }


def test_sparse_product_matches_dense_product():
    def to_csr(dense: np.ndarray) -> Csr:
        rows, columns = np.nonzero(dense)
        bounds = lengths_to_bounds(np.count_nonzero(dense, axis=1))
        return Csr(bounds, columns, dense[rows, columns], dense.shape[1])

    rng = np.random.default_rng(1)
    for density in (0, 0.1, 0.6):
        a, b = (
            rng.integers(1, 9, (n, 12)) * (rng.random((n, 12)) < density)
            for n in (9, 7)
        )
        actual = to_csr(a).times(to_csr(b).transposed())
        expected = to_csr(a @ b.T)
        assert all(map(np.array_equal, actual, expected))


@pytest.mark.parametrize("by_word", [True, False])
def test_cached_word_encoding_matches_full_text_encoding(sides, by_word):
    rng = random.Random(3)
    fragments = [
        *"    \n\n\t\r.'s7é\0\x1c\x85\xa0 　語😀",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    encoder = JointEncoder(
        [side._replace(by_word=by_word) for side in sides], capacity=5000
    )
    assert all(side.by_word for side in sides)
    for batch in (texts[:3000], [""], [*texts[3000:], TEXTS[5]]):
        expected = list(map(spans_of, batch))
        for side, column in enumerate(encoder.encode(pa.array(batch))):
            actual = [np.frombuffer(ids, "<u2").tolist() for ids in column.to_pylist()]
            assert actual == [[token[0] for token in spans[side]] for spans in expected]


def test_vocabulary_has_one_token_per_byte(sides):
    vocab = json.loads(Path(TOKENIZER_A_FILE).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    byte_tokens = [
        sides[0].spellings[i].as_py() for token, i in vocab.items() if len(token) == 1
    ]
    assert sorted(byte_tokens) == [bytes([byte]) for byte in range(256)]


def assert_matches_brute_force(spark, sides, rule: str) -> None:
    result = align_tokens(make_edge_case_documents(spark, TEXTS), *sides, rule)
    spans = {doc_id: spans_of(text) for doc_id, text in TEXTS.items()}
    links = {
        doc_id: find_links(*doc_spans, rule) for doc_id, doc_spans in spans.items()
    }
    pairs = {
        n: [(spans[n][0][i][0], spans[n][1][j][0]) for i, j in links[n]] for n in TEXTS
    }
    scores = compute_scores(pairs)
    rows = sorted(result.documents.collect())
    assert [row.doc_id for row in rows] == list(TEXTS)
    for row in rows:
        assert [row.a_ids, row.b_ids] == [
            [i for i, *_ in side] for side in spans[row.doc_id]
        ]
        assert list(zip(row.a_links, row.b_links)) == links[row.doc_id]
        assert row.groups == format_groups(*spans[row.doc_id])
        assert row.n_groups == row.groups.count("|")
        assert (row.n_best, row.count_sum) == scores[row.doc_id]
    counts = Counter(pair for doc_pairs in pairs.values() for pair in doc_pairs)
    assert {(row.a_id, row.b_id): row.links for row in result.pairs.collect()} == counts


@pytest.mark.parametrize("rule", ["overlap", "group", "end"])
def test_edge_case_alignment_matches_brute_force(spark, sides, rule):
    assert_matches_brute_force(spark, sides, rule)


def test_scores_match_without_broadcast_joins(spark, sides, without_broadcasts):
    assert_matches_brute_force(spark, sides, "overlap")


def test_empty_input_returns_no_rows(spark, sides):
    assert [df.count() for df in align_tokens(documents(spark, {}), *sides)] == [0, 0]


def test_aligned_tokens_query_handles_very_long_text(spark, data_root, tmp_path):
    source = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    texts = dict(zip(source["doc_id"], source["text"])) | {
        -1: TextGenerator(1).prose(40_000),
        -2: None,
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans = {doc_id: spans_of(text) for doc_id, text in texts.items()}
    pairs = {}
    for doc_id, (a, b) in spans.items():
        b_id_by_end = {end: i for i, _, end in b}
        pairs[doc_id] = [(i, b_id_by_end[end]) for i, _, end in a if end in b_id_by_end]
    scores, expected = compute_scores(pairs), []
    for doc_id, (a, b) in sorted(spans.items()):
        digest = hashlib.sha256(format_groups(a, b).encode()).hexdigest() if a else ""
        n_links = len(pairs[doc_id])
        expected.append(
            (doc_id, len(a), len(b), n_links, n_links, *scores[doc_id], digest)
        )
    assert sorted(aligned_tokens(spark, str(tmp_path)).collect()) == expected
