"""Test the JSON parser against Python's json module on randomly corrupted documents."""

import json
import random

import pytest
from pyspark.sql import functions as F

from firmlake import documents
from firmlake.functions import json as json_reader
from firmlake.functions.json import document_schema, parse_json
from firmlake.operators.entities import flatten_entities
from firmlake.operators.roles import flatten_roles, build_roles_body_schema
from firmlake.sources.landing import RESPONSES
from tests.made_up import (
    make_roles_body,
    entity_doc,
    make_df,
    make_response,
    statement,
    values,
)

NOISE = [
    *'{}[]",:\\ \n\t0-.e\0',
    "null",
    "tru",
    "NaN",
    "1e999",
    "\\u12",
    "//",
    "{}",
    "[]",
    '""',
]


def corrupt_text(text: str, rng: random.Random) -> str:
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 1, rng.randrange(len(text) + 1)])
        text = text[:start] + rng.choice(["", *NOISE]) + text[end:]
    return text


def is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize(
    ("document", "schema"),
    [
        (
            entity_doc("1", hjemmeside=[1.5], other={"a": [True]}),
            document_schema(documents.ENTITY),
        ),
        ([statement(), {}], f"array<{document_schema(documents.STATEMENT)}>"),
        (make_roles_body("Eva", {}), build_roles_body_schema("struct<person:variant>")),
        (make_roles_body("Eva", {}), build_roles_body_schema("struct<>")),
        (["2020", 2021, None, [0]], "array<string>"),
    ],
)
def test_readable_flag_matches_json_validity(spark, document, schema):
    rng = random.Random(1)
    texts = {corrupt_text(json.dumps(document), rng) for _ in range(8000)}
    parsed = parse_json(make_df(spark, "text string", zip(texts)), "text", value=schema)
    results = values(parsed, "text", "readable")
    assert len(results) == len(texts)
    assert [text for text, readable in results if readable != is_json(text)] == []
    assert 50 < sum(readable for _, readable in results) < len(texts)


DEEP = "[" * 30_000 + '{"leaf":"]"}' + "]" * 30_000
EXTREME_JSON_FIELDS = [
    f'"antallAnsatte": {"7" * 5000}',
    f'"other": 0.{"7" * 1001}',
    f'"{"k" * 50_001}" : 1',
    f'"other": {DEEP}',
]


def test_values_exceeding_parser_limits_do_not_affect_other_columns(spark):
    docs = [f'{{{field}, "navn": "Å [1]"}}' for field in EXTREME_JSON_FIELDS]
    df = make_df(spark, "doc string", zip(docs + [doc[:-1] for doc in docs]))
    actual = values(flatten_entities(df), "is_object", "name", "employees")
    assert actual == [(False, None, None)] * 4 + [(True, "Å [1]", None)] * 4


def test_syntax_error_is_detected_at_any_depth(spark):
    rng = random.Random(2)
    inner = json.dumps({"a": [1, {"b": "]"}, []], "c": {"d": [None]}})
    texts = {corrupt_text(inner, rng) for _ in range(60)} | {
        inner,
        "oops nonsense",
        "[{]}",
        "'a'",
    }
    # Nest each text so that it straddles the parser's depth limit, and again far beyond it.
    cases = [
        (
            '{"navn":"A","deep":' + '{"k":' * depth + text + "}" * depth + "}",
            is_json(text),
        )
        for text in sorted(texts)
        for depth in (897, 1900)
    ]
    df = make_df(spark, "doc string, valid boolean", cases).repartition(8)
    actual = values(flatten_entities(df), "valid", "is_object", "name")
    assert set(actual) == {(False, False, None), (True, True, "A")}


def test_syntax_error_is_detected_in_oversized_token(spark):
    key, number = "k" * 50_001, "7" * 1001
    bad_fields = [f'"{key}\\x": 1', f'"{key}\t": 1', f"{number}: 1"]
    bad_fields += [f'"n": 0{number}', f'"n": {number}.']
    df = make_df(
        spark, "doc string", [(f'{{{field}, "navn": "A"}}',) for field in bad_fields]
    )
    assert values(flatten_entities(df), "is_object", "name") == [(False, None)] * len(
        bad_fields
    )


def test_fragment_valid_only_inside_another_document_is_unreadable(spark):
    texts = [
        '{}, "more": {}',
        '{}}, "entity": {"k": {}',
        '{},"readable":true}',
        "{}}}",
        "{}],[{}",
    ]
    actual = flatten_entities(make_df(spark, "doc string", zip(texts)))
    assert values(actual, "is_object") == [False] * len(texts)


def test_ordinary_document_does_not_need_fallback_parser(spark, monkeypatch):
    def return_null(text, shape, schema):
        return F.lit(None).cast(schema)

    monkeypatch.setattr(json_reader, "_careful_reading", return_null)
    docs = [
        entity_doc(7, antallAnsatte=1.5, hjemmeside=None),
        entity_doc("8", other=[0.10]),
        {},
    ]
    actual = flatten_entities(make_df(spark, "doc string", zip(map(json.dumps, docs))))
    assert values(actual, "org_id", "is_object") == [
        (None, True),
        ("7", True),
        ("8", True),
    ]


def test_number_in_string_column_is_preserved_verbatim(spark):
    numbers = ["-0", "10.000", "1" * 40, "1" * 2000, "68.100"]
    docs = [
        f'{{"navn": "\\"kode\\": 1.0", "naeringskode1": {{"kode" : {n}}}}}'
        for n in numbers
    ]
    actual = values(
        flatten_entities(make_df(spark, "doc string", zip(docs))),
        "industry_code",
        "name",
    )
    assert actual == [(number, '"kode": 1.0') for number in numbers]


def test_invalid_holder_name_lines_are_dropped(spark):
    roles = [
        {"enhet": {"navn": lines}}
        for lines in (["A", {"x": 1}, None, True, 7], [False])
    ]
    responses = make_df(
        spark, RESPONSES, [make_response("roles", "1", make_roles_body(*roles))]
    )
    assert values(flatten_roles(responses), "holder_name") == [None, "A 7"]
