"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from firmlake.llm import jaccard
from firmlake.llm.jaccard import group_near_duplicates
from firmlake.llm.signature_tree import Node, find_spanning_edges
from tests.llm import brute_force
from tests.llm.made_up import TextGenerator, documents, make_edge_case_documents


def collect_duplicate_groups(docs, **limits) -> dict[int, tuple[int, int]]:
    rows = group_near_duplicates(docs, **limits).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    text_gen = TextGenerator(6)
    at_threshold, below_threshold, chain, long_doc = (
        text_gen.words(count) for count in (104, 104, 400, 120_000)
    )
    sequences = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        long_doc,
        text_gen.substituted(long_doc, range(0, 9999, 50)),
    ]
    sequences += [chain[start : start + 100] for start in range(0, 300, 10)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts = dict(enumerate([*map(" ".join, sequences), *edge_cases], -7))
    texts[2**63 - 1] = texts[-(2**63)] = " ".join(at_threshold).upper()

    assert collect_duplicate_groups(
        make_edge_case_documents(spark, texts)
    ) == brute_force.find_near_duplicate_groups(texts)


def test_split_trees_and_oversized_buckets_preserve_connectivity(
    spark, without_broadcasts
):
    text_gen = TextGenerator(7)
    template = text_gen.words(80)
    passage = text_gen.words(40)
    sequences = [template] * 30 + [passage + text_gen.words(i % 12) for i in range(60)]
    for _ in range(200):
        parent = text_gen.choice([template, sequences[-1]])
        sequences.append(
            text_gen.substituted(
                parent, text_gen.sample(range(80), text_gen.randint(1, 3))
            )
        )
    texts = dict(
        zip(text_gen.sample(range(10**12), len(sequences)), map(" ".join, sequences))
    )

    actual = collect_duplicate_groups(
        documents(spark, texts), block_shingles=800, bucket_shingles=64
    )

    assert actual == brute_force.find_near_duplicate_groups(texts)
    assert 10 < len({component for _, component in actual.values()}) < 200


def make_near_duplicates(
    text_gen: TextGenerator, template: list[str], size: int
) -> list[list[str]]:
    return [template + text_gen.words(2) for _ in range(size)]


@pytest.mark.parametrize("common_words", [0, 80])
def test_prunes_comparisons_between_large_dissimilar_groups(
    spark, monkeypatch, common_words
):
    text_gen = TextGenerator(8)
    common = text_gen.words(common_words)
    template_a, template_b = (
        common + text_gen.words(100 - common_words) for _ in range(2)
    )
    # The first document contains both templates, which puts both groups in its tree.
    sequences = [
        template_a + template_b,
        *make_near_duplicates(text_gen, template_a, 150),
        *make_near_duplicates(text_gen, template_b, 150),
    ]
    texts = dict(enumerate(map(" ".join, sequences)))
    shuffle_row_counts = []
    original_links = jaccard._links

    def spy_links(work, blocks, *args):
        shuffle_row_counts.append(blocks.count())
        return original_links(work, blocks, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    actual = collect_duplicate_groups(documents(spark, texts), block_shingles=2000)

    assert actual == brute_force.find_near_duplicate_groups(texts)
    assert max(shuffle_row_counts) < 3 * len(texts)


def test_finds_single_edge_between_large_groups(spark, monkeypatch, without_broadcasts):
    text_gen = TextGenerator(9)
    common = text_gen.words(80)
    left = text_gen.words(20)
    right = text_gen.words(20)
    template_a = left + common
    template_b = common + right
    sequences = [
        template_a + right + text_gen.words(200),
        *make_near_duplicates(text_gen, template_a, 59),
        template_a + right[:6],
        left[-6:] + template_b,
        *make_near_duplicates(text_gen, template_b, 59),
    ]
    texts = dict(enumerate(map(" ".join, sequences)))
    # Force the first pass to miss the edge, as it usually does in a tree with very many blocks.
    disjoint_block_exprs = ("doc_id", "doc_id as label", "bigint(doc_id > 60) as block")
    monkeypatch.setattr(
        jaccard,
        "_overlapping_blocks",
        lambda members: members.selectExpr(*disjoint_block_exprs).distinct(),
    )

    actual = collect_duplicate_groups(documents(spark, texts), block_shingles=2000)

    assert actual == brute_force.find_near_duplicate_groups(texts)
    assert {component for _, component in actual.values()} == {0, 1}


@pytest.mark.parametrize("seed", range(20))
def test_spanning_edges_match_all_pairs_connectivity(seed):
    rng = random.Random(seed)
    sets = [(rng.getrandbits(9) | 1, rng.randint(0, 1)) for _ in range(45)]
    leaves = [
        Node(bits, bits.bit_count() + n_unique, i)
        for i, (bits, n_unique) in enumerate(sets)
    ]
    similar_pairs = {
        (i, j)
        for (i, (a, n_unique_a)), (j, (b, n_unique_b)) in combinations(
            enumerate(sets), 2
        )
        if 4 * (a & b).bit_count()
        >= 3 * ((a | b).bit_count() + n_unique_a + n_unique_b)
    }

    labels = list(range(len(sets)))
    for a, b in find_spanning_edges(leaves, 75):
        assert (min(a, b), max(a, b)) in similar_pairs and labels[a] != labels[b]
        labels = [labels[a] if label == labels[b] else label for label in labels]

    assert all(labels[a] == labels[b] for a, b in similar_pairs)


def test_large_groups_avoid_all_pairs_comparison():
    comparisons = 0

    class CountingBitmap(int):
        def __or__(self, other):
            return CountingBitmap(int(self) | int(other))

        def __and__(self, other):
            nonlocal comparisons
            comparisons += 1
            return int(self) & int(other)

    # Two groups of near-duplicates with no shingles in common.
    bitmaps = [(2**100 - 1 ^ 1 << i % 100) << 100 * (i // 2048) for i in range(4096)]
    leaves = [Node(CountingBitmap(bitmap), 100, i) for i, bitmap in enumerate(bitmaps)]

    assert len(list(find_spanning_edges(leaves, 75))) == len(leaves) - 2
    assert comparisons < 4 * len(leaves)


def test_empty_input(spark):
    assert collect_duplicate_groups(documents(spark, {})) == {}


def test_prunes_below_threshold_pairs_sharing_a_template(spark, monkeypatch):
    text_gen = TextGenerator(31)
    shuffle_row_counts = []
    original_links = jaccard._links
    template = text_gen.words(104)
    # Only the shortest document and those nearly as short meet the similarity threshold.
    suffix_lengths = [10, 20, 22, *[25] * 1500]
    texts = {
        i: " ".join(template + text_gen.words(count))
        for i, count in enumerate(suffix_lengths)
    }
    texts |= {5000 + i: texts[i] for i in range(0, 1500, 100)}

    def spy_links(work, blocks, *args):
        shuffle_row_counts.append(blocks.count())
        return original_links(work, blocks, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    rows = jaccard.group_near_duplicates(
        documents(spark, texts), block_shingles=3000
    ).collect()

    assert {row[0]: row[1:] for row in rows} == brute_force.find_near_duplicate_groups(
        texts
    )
    assert sum(shuffle_row_counts) < 4 * len(texts)
