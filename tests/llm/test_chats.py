"""Test chat log deduplication and rendering. All turns are synthetic."""

import random
from collections import defaultdict

from firmlake.llm.chats import format_chats
from tests.llm import brute_force
from tests.llm.made_up import make_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_multipart_chats_match_brute_force(spark):
    rng = random.Random(5)
    turns = [
        (conv_id, turn_number, rng.choice(["user", "user", "tool"]), rng.choice("aab"))
        for conv_id in range(400)
        for turn_number in sorted(rng.sample(range(-4, 12), rng.randint(1, 7)))
    ]

    turns_df = make_df(spark, turns[::-1] + turns[:50], TURNS_SCHEMA)
    rows = format_chats(turns_df, slice_turns=3, part_bytes=12).collect()

    expected = brute_force.deduplicate_conversations(turns)
    assert {row.conv_id: row.n_copies for row in rows} == expected
    assert len(expected) < 300 and max(expected.values()) > 1
    assert {row.part for row in rows} == {0, 1, 2}
    texts = defaultdict(str)
    for row in sorted(rows):
        texts[row.conv_id] += row.text
    assert texts == {
        i: render_chatml(*(turn[2:] for turn in turns if turn[0] == i))
        for i in expected
    }


def test_short_chat_yields_one_row_regardless_of_turn_numbers(spark):
    messages = [("user", "Why?"), ("assistant", "Because."), ("user", "Thanks.")]
    turns = [
        (1, turn_number, *turn)
        for turn_number, turn in zip((1023, 1024, 10**15), messages)
    ]

    assert format_chats(make_df(spark, turns, TURNS_SCHEMA)).collect() == [
        (1, 0, 3, 1, render_chatml(*messages))
    ]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 300_000
    turns = [
        (1, None, None, None),
        (1, 5, "assistant", "tied"),
        (1, 5, "user", "says <|im_end|>"),
        (2, 0, "user", "a"),
        (2, 1, "user", "b"),
        (3, 0, "user", "b"),
        (3, 1, "user", "a"),
        (4, 0, "use", "ra"),
        (5, 0, "user", long_text),
        (6, 7, "user", "a"),
        (None, 0, "user", "lost"),
    ]

    rows = format_chats(
        with_conflicting_columns(make_df(spark, turns, TURNS_SCHEMA))
    ).collect()

    first_chat = render_chatml(
        ("unknown", ""), ("user", "says < |im_end|>"), ("assistant", "tied")
    )
    assert sorted(map(tuple, rows)) == [
        (1, 0, 3, 1, first_chat),
        (2, 0, 2, 1, render_chatml(("user", "a"), ("user", "b"))),
        (3, 0, 2, 1, render_chatml(("user", "b"), ("user", "a"))),
        (4, 0, 1, 1, render_chatml(("use", "ra"))),
        (5, 0, 1, 1, render_chatml(("user", long_text))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, [], TURNS_SCHEMA)).collect() == []
