"""Tests for fuzzy passage deduplication, with chaining and alignment checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from firmlake.llm.chaining import Match, align, compute_chain_scores, edit_distance
from firmlake.llm.fuzzy_repeats import (
    PassageRules,
    remove_fuzzy_repeats,
    find_repeated_passages,
)
from firmlake.llm.seeding import (
    ASKS,
    CODE_BYTES,
    IDLE,
    OFFERS,
    NUM_SLOTS,
    SeedSearchConfig,
    find_seed_matches,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    TextGenerator,
    documents,
    make_df,
    make_edge_case_documents,
)


def test_fenwick_chaining_matches_quadratic_recurrence():
    rng = random.Random(18)
    for _ in range(100):
        positions = ((rng.randrange(90), rng.randrange(90)) for _ in range(30))
        matches = sorted(Match(*pair, rng.randint(1, 6)) for pair in positions)
        expected = []
        for pos, source_pos, length in matches:
            candidate_scores = (
                score - (pos - m.at - m.length) - (source_pos - m.source_at - m.length)
                for m, score in zip(matches, expected)
                if m.at + m.length <= pos and m.source_at + m.length <= source_pos
            )
            expected.append(8 * length + max([0, *candidate_scores]))
        assert compute_chain_scores(matches)[0] == expected


def test_edit_distance_matches_brute_force():
    rng = random.Random(19)
    for _ in range(2000):
        a, b = (rng.choices("abc", k=rng.randint(0, 9)) for _ in range(2))
        assert edit_distance(a, b, 4) == min(brute_force.edit_distance(a, b), 5)


def test_finds_edited_passages_with_valid_alignments(spark):
    text_gen = TextGenerator(20)
    words = {}
    for i in range(0, 120, 2):
        passage = text_gen.words(150)
        edited = text_gen.substituted(passage, text_gen.sample(range(150), 4))
        edited[50:52], edited[100:100] = [], text_gen.words(3)
        words[i] = text_gen.words(i * 3) + passage + text_gen.words(40)
        words[i + 1] = text_gen.words(200) + edited + text_gen.words(i)

    texts = {doc_id: " ".join(text) for doc_id, text in words.items()}
    rows = find_repeated_passages(documents(spark, texts)).collect()

    assert {row[:2] for row in rows} == {(i + 1, i) for i in range(0, 120, 2)}
    for doc_id in range(1, 120, 2):
        covered = {
            pos
            for row in rows
            if row.doc_id == doc_id
            for pos in range(row.start, row.end)
        }
        assert set(range(210, 341)) <= covered <= set(range(200, 351))
    for row in rows:
        duplicate = words[row.doc_id][row.start : row.end]
        source = words[row.source_doc_id][row.source_start : row.source_end]
        assert brute_force.edit_distance(duplicate, source) <= row.edits <= 9


def test_finds_passages_at_max_edit_distance(spark):
    text_gen = TextGenerator(26)
    texts = {}
    for i in range(0, 100, 2):
        passage = text_gen.words(54)
        # Ten synthetic edits, spaced so that no 5-gram stays intact.
        edited = text_gen.substituted(passage, range(4, 54, 5))
        texts[i] = " ".join(text_gen.words(i) + passage + text_gen.words(30))
        texts[i + 1] = " ".join(text_gen.words(70) + edited + text_gen.words(i))

    rows = sorted(remove_fuzzy_repeats(documents(spark, texts)).collect())

    assert [row.n_removed_words for row in rows] == [0, 54] * 50


def test_keeps_only_first_occurrence_of_common_passage(spark, without_broadcasts):
    text_gen = TextGenerator(21)
    passage = text_gen.words(50)
    too_short = text_gen.words(49)

    def make_unique_words(i: int, count: int) -> list[str]:
        """Return words unique to document i, so a 49-word match cannot reach 50 by chance."""
        return [f"{word}{i}" for word in text_gen.words(count)]

    contexts = {
        i: (
            make_unique_words(i, 20) + too_short + make_unique_words(i, 30),
            make_unique_words(i, 9),
        )
        for i in range(150)
    }
    texts = {
        i: " ".join(before + passage + after) for i, (before, after) in contexts.items()
    }

    rows = remove_fuzzy_repeats(
        documents(spark, texts), PassageRules(partners=4)
    ).collect()

    expected = {
        i: " ".join(before + after) for i, (before, after) in contexts.items()
    } | {0: texts[0]}
    assert {row.doc_id: row.text for row in rows} == expected
    assert sum(len(row.passages) for row in rows) < 5 * len(rows)


def test_finds_duplicate_despite_earlier_partial_matches(spark):
    passage = TextGenerator(23).words(66)
    texts = dict(enumerate(map(" ".join, [passage[:45], passage[21:], passage] * 2), 1))

    rows = sorted(remove_fuzzy_repeats(documents(spark, texts)).collect())

    assert [row.n_removed_words for row in rows] == [0, 0, 0, 0, 0, 66]
    assert rows[-1].passages == [(0, 66, 3, 0, 66, 0)]


def test_fully_covers_exact_repeats_among_frequent_lines(spark, without_broadcasts):
    text_gen = TextGenerator(24)
    lines = [text_gen.words(18) for _ in range(6)]
    words = {
        i: sum(text_gen.choices(lines, k=text_gen.randint(3, 9)), [])
        for i in range(150)
    }
    docs = documents(spark, {i: " ".join(text) for i, text in words.items()})

    rows = find_repeated_passages(docs, PassageRules(partners=8)).collect()

    seen, repeated = set(), set()
    for doc_id, text in words.items():
        for start in range(len(text) - 49):
            if (window := tuple(text[start : start + 50])) in seen:
                repeated |= {(doc_id, pos) for pos in range(start, start + 50)}
            seen.add(window)
    covered = {(row.doc_id, pos) for row in rows for pos in range(row.start, row.end)}
    assert repeated and not repeated - covered


def test_aligns_exact_repeat_within_low_similarity_context():
    text_gen = TextGenerator(25)
    source = text_gen.words(250)
    # Synthetic edits: replace two of every seven words, except in the middle.
    edited = text_gen.substituted(
        source, (i for i in range(250) if i % 7 in (2, 5) and i // 50 != 2)
    )

    (actual,) = align([Match(100, 100, 50)], edited, source, 50, 0.8)

    assert actual.start <= 100 and actual.end >= 150
    segments = (
        edited[actual.start : actual.end],
        source[actual.source_start : actual.source_end],
    )
    assert brute_force.edit_distance(*segments) == actual.edits <= len(segments[0]) // 5


@pytest.mark.parametrize("holders", [1, 40])
def test_finds_near_duplicate_regardless_of_partial_match_count(spark, holders):
    text_gen = TextGenerator(27)
    passage = text_gen.words(66)
    partials = [
        part + text_gen.words(9) for part in (passage[:45], passage[21:]) * holders
    ]
    later_partials = [
        part + text_gen.words(9) for part in (passage[:45], passage[21:]) * holders
    ]
    texts = [*partials, passage, *later_partials, text_gen.substituted(passage, [33])]

    rows = remove_fuzzy_repeats(
        documents(spark, dict(enumerate(map(" ".join, texts))))
    ).collect()

    expected = [0] * (len(texts) - 1) + [66]
    if holders == 40:
        # Two partial copies also share a later word by chance, forming a 53-word passage.
        assert brute_force.has_passage(texts[68][:53], texts[32], 53, 0.8)
        expected[68] = 53
    assert [row.n_removed_words for row in sorted(rows)] == expected


@pytest.mark.parametrize("block", [20, 10_000])
def test_finds_near_duplicate_seeded_only_by_frequent_phrase(spark, monkeypatch, block):
    monkeypatch.setattr("firmlake.llm.crowds._EXCERPTS_PER_BLOCK", block)
    text_gen = TextGenerator(33)
    phrase = text_gen.words(14)
    texts = [text_gen.words(20) + phrase + text_gen.words(20) for _ in range(60)]
    # Ten synthetic edits, spaced so that no 4-gram outside the phrase stays intact.
    texts += [
        text_gen.substituted(text, [*range(3, 20, 4), *range(34, 54, 4)])
        for text in texts
    ]

    rows = find_repeated_passages(
        documents(spark, dict(enumerate(map(" ".join, texts))))
    ).collect()

    assert sorted(rows) == [(60 + i, i, 0, 54, 0, 54, 10) for i in range(60)]


def test_frequent_phrase_at_passage_boundary_is_compared_with_all_occurrences(spark):
    text_gen = TextGenerator(34)
    passage = text_gen.words(200)
    phrase = text_gen.words(12)
    boundary_texts = [text_gen.words(40) + passage[-8:] + phrase for _ in range(300)]
    texts = [passage, *boundary_texts, passage + phrase, passage + phrase]

    rows = remove_fuzzy_repeats(
        documents(spark, dict(enumerate(map(" ".join, texts))))
    ).collect()

    assert [row.n_removed_words for row in sorted(rows)] == [0] * 301 + [200, 212]


def test_flagged_documents_with_frequent_phrases_match_full_alignment(spark):
    text_gen = TextGenerator(35)
    phrases, words = [text_gen.words(size) for size in (12, 24, 33)], []
    for phrase in phrases * 30:
        start = text_gen.randint(0, 52 - len(phrase))
        text = text_gen.words(start) + phrase + text_gen.words(52 - len(phrase) - start)
        edited = [[word] for word in text]
        context_positions = [*range(start), *range(start + len(phrase), 52)]
        for i in text_gen.sample(context_positions, text_gen.randint(8, 13)):
            edited[i] = text_gen.choice(
                [[], text_gen.words(1), [*text_gen.words(1), text[i]]]
            )
        words += [
            text_gen.words(5) + body + text_gen.words(5)
            for body in (sum(edited, []), text)
        ]

    rows = find_repeated_passages(
        documents(spark, dict(enumerate(map(" ".join, words))))
    ).collect()

    copy_ids = range(1, len(words), 2)
    expected = {
        i for i in copy_ids if brute_force.has_passage(words[i], words[i - 1], 50, 0.8)
    }
    assert len(expected) == 70
    assert {row.doc_id for row in rows} == expected


def test_consecutive_edits_are_limited_only_by_identity_threshold(spark):
    text_gen = TextGenerator(28)
    texts = []
    for edit_positions in (range(45, 54), range(40, 59), range(39, 60)):
        passage = text_gen.words(99)
        texts += [passage, text_gen.substituted(passage, edit_positions)]

    rows = remove_fuzzy_repeats(
        documents(spark, dict(enumerate(map(" ".join, texts))))
    ).collect()

    assert [row.n_removed_words for row in sorted(rows)] == [0, 99, 0, 80, 0, 0]


def test_flagged_documents_match_full_alignment(spark):
    text_gen = TextGenerator(29)
    words = []
    for length, edits in [
        (50, 5),
        (50, 10),
        (50, 11),
        (49, 0),
        (60, 12),
        (60, 15),
        (100, 20),
    ] * 20:
        passage = text_gen.words(length)
        edited = [[word] for word in passage]
        for pos in text_gen.sample(range(1, length - 1), edits):
            edited[pos] = text_gen.choice(
                [[], text_gen.words(1), [*text_gen.words(1), passage[pos]]]
            )
        words += [
            text_gen.words(5) + text + text_gen.words(5)
            for text in (sum(edited, []), passage)
        ]

    rows = find_repeated_passages(
        documents(spark, dict(enumerate(map(" ".join, words))))
    ).collect()

    copy_ids = range(1, len(words), 2)
    expected = {
        i for i in copy_ids if brute_force.has_passage(words[i], words[i - 1], 50, 0.8)
    }
    assert 80 <= len(expected) < 120
    assert {row.doc_id for row in rows} == expected


def test_frequent_phrase_seed_matches_scale_linearly_with_document_count(spark):
    def count_matches(n_docs: int) -> int:
        codes = np.random.default_rng(30).integers(
            256, size=(n_docs, 60, CODE_BYTES), dtype="u1"
        )
        codes[:, 20:40] = codes[0, 20:40]
        rows = [(i, text.tobytes(), bytes([ASKS] * 60)) for i, text in enumerate(codes)]
        encoded_df = make_df(spark, rows, "doc_id long, words binary, parts binary")
        return find_seed_matches(
            encoded_df, SeedSearchConfig(4, 16, 1), np.ones(NUM_SLOTS, bool), codes.size
        ).count()

    assert all(
        14 * n_docs <= count_matches(n_docs) < 60 * n_docs for n_docs in (500, 20_000)
    )


def test_seed_matches_equal_all_pairs_comparison(spark):
    rng = np.random.default_rng(31)
    # A tiny vocabulary makes many positions match by chance. Each word has a distinct first byte.
    words = rng.integers(1, 7, size=(40, 40))
    codes = np.repeat(words[:, :, None], CODE_BYTES, axis=2).astype("u1")
    roles = rng.choice([IDLE, OFFERS, ASKS, ASKS], size=words.shape).astype("u1")
    roles[:, -7:] = IDLE
    rows = [
        (i - 20, codes[i].tobytes(), roles[i].tobytes())
        for i in reversed(range(len(words)))
    ]
    encoded_df = make_df(
        spark, rows, "doc_id long, words binary, parts binary"
    ).repartition(3)

    actual = find_seed_matches(
        encoded_df, SeedSearchConfig(4, 16, 0), np.ones(NUM_SLOTS, bool), words.size
    ).collect()

    def get_deletion_variants(i: int, pos: int) -> set[tuple]:
        return {
            tuple(np.delete(words[i, pos : pos + 8], offset)) for offset in range(4, 8)
        }

    seeds = [
        (i, pos, get_deletion_variants(i, pos))
        for i, pos in np.argwhere(roles > IDLE).tolist()
    ]
    expected = [
        (i - 20, pos, source - 20, source_pos, False)
        for (source, source_pos, source_variants), (i, pos, variants) in combinations(
            seeds, 2
        )
        if variants & source_variants and roles[i, pos] == ASKS
    ]
    assert len(expected) > 5 and sorted(actual) == sorted(expected)


def test_finds_complete_passages_across_word_page_boundaries(spark, without_broadcasts):
    text_gen = TextGenerator(32)
    texts = {}
    starts = [0, 1, 12, 13, 61, 62, 63, 74, 75, 127, 128, 129, 189, 190, 191, 256]
    for i, (start, source_start) in enumerate(zip(starts, reversed(starts))):
        passage = text_gen.words(54)
        phrase = text_gen.words(9)
        edited = text_gen.substituted(passage, range(4, 54, 5))
        texts[3 * i] = (
            text_gen.words(source_start) + passage + text_gen.words(200) + phrase
        )
        texts[3 * i + 1] = text_gen.words(start) + edited
        texts[3 * i + 2] = text_gen.words(start) + phrase + text_gen.words(60)
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )

    rows = sorted(find_repeated_passages(docs).collect())

    assert rows == [
        (3 * i + 1, 3 * i, start, start + 54, source_start, source_start + 54, 10)
        for i, (start, source_start) in enumerate(zip(starts, reversed(starts)))
    ]


def test_edge_cases(spark):
    text_gen = TextGenerator(22)
    long_text, repeated, overlapped, middle = (
        text_gen.prose(count) for count in (60_000, 66, 66, 30)
    )
    head = text_gen.prose(300)
    tail = text_gen.prose(300)
    cases = {
        1: (long_text, 0),
        2: (long_text.upper(), 60_000),
        3: (f"{repeated} between {repeated}", 66),
        4: (" ".join(overlapped.split()[:40]), 0),
        5: (" ".join(overlapped.split()[26:]), 0),
        6: (overlapped, 0),
        7: (overlapped, 66),
        8: (f"{head} {text_gen.prose(30)} {tail}", 0),
        9: (f"{head} {middle} {tail}", 600),
        10: (None, 0),
        11: ("", 0),
        12: ("too short", 0),
        13: ("too short", 0),
    }
    docs = make_edge_case_documents(
        spark, {doc_id: text for doc_id, (text, _) in cases.items()}
    )

    rows = {row.doc_id: row for row in remove_fuzzy_repeats(docs).collect()}

    assert {i: row.n_removed_words for i, row in rows.items()} == {
        i: cases[i][1] for i in cases
    }
    texts = [rows[i].text for i in (1, 2, 3, 9, 10)]
    assert texts == [long_text, "", f"{repeated} between ", f"{middle} ", ""]


def test_empty_input(spark):
    assert remove_fuzzy_repeats(documents(spark, {})).collect() == []
