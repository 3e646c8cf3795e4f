"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

from firmlake.llm.pii import BASE_PII_RECOGNIZERS, find_pii, redact_pii
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    with_conflicting_columns,
)

BASE_KINDS = {recognizer.kind for recognizer in BASE_PII_RECOGNIZERS}
KEY = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"


def collect_spans(spark, texts: list) -> list[list]:
    rows = find_pii(
        with_conflicting_columns(documents(spark, dict(enumerate(texts))))
    ).collect()
    return [row.spans for row in sorted(rows)]


def test_base_spans_match_brute_force(spark):
    fragments = [
        *"@@..+-_ ()é😀\n",
        "a",
        "b.c",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "x@y.example", " version ", " order "]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "000000000000000000001.2.3.4",
        "99999999999.1.1.1",
    ]

    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        actual = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in BASE_KINDS
        ]
        assert actual == brute_force.find_base_pii_spans(text)
        for span in spans:
            span_bytes = text.encode()[span.byte_start : span.byte_end]
            assert span_bytes.decode() == text[span.start : span.end]


def test_scores_depend_on_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 80)],
        "IBAN: GB82WEST12345698765432": [("iban", 100)],
        "IBAN: GB83WEST12345698765432": [],
        "4111111111111111": [("card", 80)],
        "Visa 4111111111111111": [("card", 100)],
        "order 4111111111111111": [("card", 50)],
        "Visa 4111111111111112": [],
        "01010000110": [("national_id", 60)],
        "01010000111": [],
        "invoice 01010000110": [],
        "123-45-6789": [],
        "SSN 123-45-6789, 234-56-7890": [("ssn", 70), ("ssn", 70)],
        "SSN 000-45-6789": [],
        "555-010-0199 (mobile)": [("local_phone", 60)],
        "hotel 555-010-0199": [],
        f'api_token = "{KEY}"': [("secret", 60)],
        f"see {KEY}": [],
        f"token{' far' * 12} {KEY}": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, [*expected])
    ]
    assert dict(zip(expected, actual)) == expected


def redact_texts(spark, texts) -> dict[str, str]:
    rows = sorted(redact_pii(documents(spark, dict(enumerate(texts)))).collect())
    return {text: row.text for text, row in zip(texts, rows, strict=True)}


def test_iban_and_card_redaction_preserves_adjacent_text(spark):
    expected = {
        "BE68 5390 0754 7034 2024": "[IBAN] 2024",
        "ES91 2100 0418 4502 0005 1332 BANK": "[IBAN] BANK",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "[IBAN]",
        "NO93 8601 11 17947, DE89 3704 0044 0532 0130 00": "[IBAN], [IBAN]",
        "BE69 5390 0754 7034 2024": "BE69 5390 0754 7034 2024",
        "4111 1111 1111 1111 12 26": "[LISTED_CARD] 12 26",
        "4111111111111112 5555555555554444": "4111111111111112 [LISTED_CARD]",
        "3782 822463 10005 12 2026": "[LISTED_CARD] 12 2026",
        "order 4111 1111 1111 1111 12 26": "order 4111 1111 1111 1111 12 26",
    }
    assert redact_texts(spark, expected) == expected


def test_redacts_keys_with_known_prefixes_without_context(spark):
    label = " RSA PRIVATE KEY-----"
    expected = {
        f"x=ghp_{KEY};": "x=[ACCESS_KEY];",
        "AKIA" + "X" * 16: "[ACCESS_KEY]",
        "AKIA is short": "AKIA is short",
        f"a -----BEGIN{label}\nProc-Type: 4\n{KEY}\n-----END{label} b": "a [PRIVATE_KEY] b",
        f"opens with -----BEGIN{label} and so on": f"opens with -----BEGIN{label} and so on",
    }
    assert redact_texts(spark, expected) == expected


def test_long_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "b",
    ]
    texts.append("é 10.0.0.1, " * 10_000)
    spans = collect_spans(spark, texts)
    assert list(map(len, spans)) == [0, 0, 0, 1, 10_000]
    assert (spans[3][0].end, spans[4][-1].end) == (len(texts[3]), len(texts[4]) - 2)


def test_redaction_preserves_all_rows_and_other_columns(spark):
    cases = [
        (1, "😀 an@example.org, then 10.0.0.1.", "😀 [EMAIL], then [IP]."),
        (1, "😀 an@example.org, then 10.0.0.1.", "😀 [EMAIL], then [IP]."),
        (2, "root@10.0.0.1 overlaps", "[EMAIL] overlaps"),
        (None, "nothing at 12 o'clock", "nothing at 12 o'clock"),
        (3, None, None),
        (4, "", ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], DOCUMENTS_SCHEMA)
    )
    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    expected = [(doc_id, text, "extra") for doc_id, _, text in cases]
    assert [
        (row.doc_id, row.text, row.spans) for row in redacted_df.collect()
    ] == expected


def test_empty_input(spark):
    assert collect_spans(spark, []) == []


def test_redacts_phone_lists_ipv6_and_unicode_emails_but_not_dates(spark):
    # All numbers and addresses are synthetic.
    cases = {
        "Call me on 2024-01-15, or call on 15.01.2024 10:30": None,
        "Tel 555-123-4567 555-987-6543.": "Tel [LOCAL_PHONE].",
        "From 2001:db8::8a2e:370:7334 and 2001:db8:0:0:0:0:2:1.": "From [IPV6] and [IPV6].",
        "At 10:30:15, see Face::add and list[1::2]": None,
        "Ask bjørn.ås@example.no or bo@example.no": "Ask [UNICODE_EMAIL] or [EMAIL]",
    }

    rows = sorted(redact_pii(documents(spark, dict(enumerate(cases)))).collect())

    assert [row.text for row in rows] == [
        after or before for before, after in cases.items()
    ]
