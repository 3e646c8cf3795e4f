"""Test longest previous factors and exact substring deduplication against brute force."""

import os
import random

import numpy as np
import pytest

from firmlake.llm.exact_repeats import remove_exact_repeats
from firmlake.llm.suffix_array import longest_previous_factors
from tests.llm import brute_force
from tests.llm.made_up import TextGenerator, documents, make_edge_case_documents


def assert_exact(
    docs_df, texts: dict, min_bytes: int, keep_first: bool, **limits
) -> None:
    rows = remove_exact_repeats(docs_df, min_bytes, keep_first, **limits).collect()
    actual = {row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in rows}
    assert len(rows) == len(texts)
    assert actual == brute_force.exact_repeats(texts, min_bytes, keep_first)
    for row in rows:
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
        assert row.text == row.kept.decode(errors="replace")


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 9, 64, 257])
def test_longest_previous_factors(size):
    depth = 6
    text = bytes(random.Random(size).choices([0, 1, 200], k=size + depth - 1))

    def common_prefix_length(i: int, j: int) -> int:
        return len(os.path.commonprefix([text[i : i + depth], text[j : j + depth]]))

    actual = longest_previous_factors(
        np.frombuffer(text, np.uint8), np.arange(size), depth
    )

    for i, (length, source) in enumerate(zip(*actual)):
        assert length == max((common_prefix_length(i, j) for j in range(i)), default=0)
        assert length == 0 or source < i and common_prefix_length(i, source) == length


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_boundaries_and_edge_case_rows(spark, keep_first):
    generator = TextGenerator(16)
    at_threshold, below_threshold, split_text = (
        "".join(generator.choices("abcdef", k=size)) for size in (200, 199, 300)
    )
    passage = generator.prose(70)
    long_text = generator.prose(40_000)
    texts = [
        at_threshold,
        f"x{at_threshold}y",
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        f"é{passage}é",
        f"ĩ{passage}è",
        f"{at_threshold}{passage}",
        long_text + long_text[5000:5300],
    ]
    texts += [
        None,
        "",
        "tiny",
        "tiny",
        "q" * 200,
        "z" * 201,
        "ab" * 101,
        "The " * 5000,
        "\0" * 250,
    ]
    texts = dict(enumerate(texts, -4))
    assert_exact(make_edge_case_documents(spark, texts), texts, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_are_sorted_in_slices(spark, without_broadcasts, keep_first):
    rng = random.Random(17)

    def make_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 12)))

    texts = {
        rng.getrandbits(40): f"{make_noise()}a common line{make_noise()}"
        for _ in range(300)
    }
    assert_exact(documents(spark, texts), texts, 16, keep_first, block_suffixes=256)


def test_empty_input_returns_no_rows(spark):
    assert remove_exact_repeats(documents(spark, {})).collect() == []
