"""Tests for parsing raw JSON into typed rows. The malformed documents are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from firmlake.functions.balance import flag_balance
from firmlake.operators.accounts import flatten_accounts, reconcile_accounts
from firmlake.operators.entities import (
    ENTITY_COLUMNS,
    count_dump_violations,
    flatten_entities,
)
from firmlake.operators.feed import read_change_feed
from firmlake.operators.filings import summarize_filing_coverage
from firmlake.operators.outcomes import classify_responses
from firmlake.operators.responses import answers
from firmlake.operators.roles import flatten_roles, summarize_role_responses
from firmlake.sources.landing import API_PAGES, ENTITY_DUMP, RESPONSES
from firmlake.tables import SAMPLE
from tests.made_up import (
    at,
    make_roles_body,
    change,
    make_dump,
    entity_doc,
    make_feed_page,
    make_df,
    page,
    records,
    make_response,
    sampled,
    seat,
    statement,
    values,
)


def collect_flattened_entities(spark, *docs) -> list[dict]:
    return records(
        flatten_entities(make_df(spark, ENTITY_DUMP, make_dump(20, *docs))).orderBy(
            "doc_no"
        )
    )


def assert_parses_values(spark, key: str, column: str, cases: list[tuple]) -> None:
    """Assert that each raw value under ``key`` parses as expected without affecting ``org_id``."""
    rows = collect_flattened_entities(
        spark, *({key: raw, "organisasjonsnummer": "1"} for raw, _ in cases)
    )
    assert [row[column] for row in rows] == [expected for _, expected in cases]
    assert {row["org_id"] for row in rows} == {"1"}


def answered(spark, source: str, *bodies):
    rows = [make_response(source, str(i), body) for i, body in enumerate(bodies)]
    return answers(make_df(spark, RESPONSES, rows), source)


def test_integers_may_be_quoted_but_must_fit_int32(spark):
    valid = [
        (7, 7),
        ("7", 7),
        (-3, -3),
        (12.0, 12),
        (12345678.0, 12345678),
        (2**31 - 1, 2**31 - 1),
    ]
    invalid = [2**31, 10**40, 12.7, "many", "", " 7", "7\n", True, [7], {"n": 7}, None]
    invalid += [12345678.5, 2.0**31, 1e300]
    assert_parses_values(
        spark, "antallAnsatte", "employees", valid + [(raw, None) for raw in invalid]
    )


def test_dates_must_be_valid_and_complete(spark):
    invalid = [
        "2023-02-29",
        "1987",
        "2024-2-9",
        "2024/02/09",
        "2024-02-09T10:00",
        20240209,
    ]
    cases = [("2024-02-29", date(2024, 2, 29))] + [(raw, None) for raw in invalid]
    assert_parses_values(spark, "stiftelsesdato", "founded_on", cases)


def test_booleans_accept_only_true_or_false(spark):
    cases = [(True, True), ("false", False), ("yes", None), (1, None), ("t", None)]
    assert_parses_values(spark, "konkurs", "bankrupt", cases)


@pytest.mark.parametrize(
    ("key", "column", "wrap"),
    [
        ("navn", "name", lambda raw: raw),
        ("naeringskode1", "industry_text", lambda raw: {"beskrivelse": raw}),
    ],
)
def test_strings_are_preserved_verbatim(spark, key, column, wrap):
    valid = ["", " A\n", '"Q" \\ Ø', "[1]", '{"a":1}', "true"]
    invalid = [[1], {"a": 1}, True, None]
    cases = (
        [(raw, raw) for raw in valid] + [(42, "42")] + [(raw, None) for raw in invalid]
    )
    assert_parses_values(
        spark, key, column, [(wrap(raw), expected) for raw, expected in cases]
    )


def test_string_parsing_is_unaffected_by_malformed_sibling_item(spark):
    roles = [seat("{}", "[]"), seat({}, True)]
    roles_df = flatten_roles(
        answered(spark, "roles", make_roles_body(*roles), make_roles_body(*roles, 7))
    )
    actual = values(roles_df.filter("is_person"), "role_type", "person_name")
    assert actual == [("?", "Dikt")] * 2 + [("[]", "{} Dikt")] * 2


def test_type_mismatch_nulls_only_affected_columns(spark):
    cases = [
        ({"kode": "AS"}, "AS"),
        ({"kode": 3}, "3"),
        ({"kode": ["AS"]}, None),
        ("AS", None),
    ]
    assert_parses_values(
        spark, "organisasjonsform", "legal_form", [*cases, ([], None), ("", None)]
    )


def test_has_website_is_true_when_top_level_key_exists(spark):
    docs = [
        {"hjemmeside": None},
        {"hjemmeside": ""},
        {},
        {"other": {"hjemmeside": "x"}},
    ]
    assert [row["has_website"] for row in collect_flattened_entities(spark, *docs)] == [
        True,
        True,
        False,
        False,
    ]


def test_malformed_or_non_object_json_yields_null_row(spark):
    valid = json.dumps(entity_doc("1"))
    invalid = [
        valid[:-1],
        valid[:30],
        valid + "}",
        valid + " x",
        valid + valid,
        f"[{valid}]",
    ]
    invalid += [
        "",
        "null",
        "7",
        "<html>",
        "{'navn': 'A'}",
        '{"navn": NaN}',
        '{"navn": "A",}',
    ]
    invalid += [
        valid + suffix
        for suffix in (',"more":1', ',"readable":true}', "]", "," + valid)
    ]
    rows = collect_flattened_entities(spark, *invalid)
    assert len(rows) == len(invalid)
    assert {row[column] for row in rows for column in ENTITY_COLUMNS} == {None}


def test_duplicate_json_key_uses_last_value(spark):
    valid = '{"navn":"A","navn":"B"}'
    type_mismatch = '{"navn":"A","navn":"B","naeringskode1":5}'
    assert [
        row["name"] for row in collect_flattened_entities(spark, valid, type_mismatch)
    ] == ["B", "B"]


def test_violations_are_counted_per_dump(spark):
    valid = make_dump(19, entity_doc("1"), entity_doc("01", name=""))
    invalid = make_dump(
        20,
        *[entity_doc("1")] * 3,
        '{"navn": "cut',
        {"navn": "A"},
        entity_doc("2", None),
    )
    violations = count_dump_violations(
        make_df(spark, ENTITY_DUMP, valid + invalid)
    ).drop("min_date", "max_date")
    assert values(violations) == [
        (date(2026, 8, 19), 2, 0, 0, 0, 0, 0, 0, True),
        (date(2026, 8, 20), 6, 1, 2, 2, 2, 1, 2, False),
    ]


def test_statement_is_parsed_using_published_field_names(spark):
    body = statement(
        id="41",
        virksomhet={"organisasjonsnummer": "someone else", "morselskap": "true"},
        regnkapsprinsipper={"smaaForetak": True},
        egenkapitalGjeld={
            "egenkapital": {"innskuttEgenkapital": {"sumInnskuttEgenkaptial": 25}}
        },
        resultatregnskapResultat={
            "aarsresultat": "-1.5e3",
            "driftsresultat": "unknown",
        },
    )
    [row] = records(flatten_accounts(answered(spark, "accounts", body)))
    assert {name: value for name, value in row.items() if value is not None} == {
        "response_id": row["response_id"],
        "item_no": 0,
        "org_id": "0",
        "fiscal_year": 2025,
        "accounts_type": "SELSKAP",
        "accounts_id": 41,
        "period_start": date(2025, 1, 1),
        "period_end": date(2025, 12, 31),
        "currency": "NOK",
        "small_company": True,
        "is_parent": True,
        "net_profit": -1500.0,
        "assets": 500.0,
        "paid_in_equity": 25.0,
        "fetched_at": at(),
    }


def test_items_without_year_are_dropped_without_renumbering(spark):
    year_only = {"regnskapsperiode": {"tilDato": "2021-13-45"}, "regnskapstype": ""}
    items = [
        {},
        5,
        statement(2023, regnskapstype="KONSERN"),
        None,
        year_only,
        [statement()],
    ]
    accounts_df = flatten_accounts(answered(spark, "accounts", items))
    assert values(
        accounts_df, "item_no", "fiscal_year", "accounts_type", "period_end"
    ) == [
        (2, 2023, "KONSERN", date(2023, 12, 31)),
        (4, 2021, "SELSKAP", None),
    ]


def test_amounts_must_be_finite_numbers(spark):
    amounts = ["NaN", "Infinity", "1e999", "12d", "0x1p3", " 1", True, "12.50"]
    accounts_df = flatten_accounts(
        answered(spark, "accounts", [statement(assets=a) for a in amounts])
    )
    assert values(accounts_df, "assets") == [None] * 7 + [12.5]


def test_raw_json_is_preserved_per_statement(spark):
    items = [statement(year) for year in range(2020, 2024)]
    responses = answered(
        spark, "accounts", items[0], f" [ {json.dumps(items[1])}\n]", [7, *items[2:]]
    )
    actual = values(flatten_accounts(responses, keep_raw=True), "fiscal_year", "raw")
    assert [json.loads(raw) for _, raw in actual] == items


def test_balance_sheet_is_flagged_when_gap_exceeds_one_thousandth_of_assets(spark):
    cases = [
        (2e6, 5e5, 1_500_000.0, 0.0, False),
        (2e6, 5e5, 1_499_000.0, 1000.0, False),
        (2e6, 5e5, 1_498_000.0, 2000.0, False),
        (2e6, 5e5, 1_504_000.0, -4000.0, True),
        (0.0, 0.0, -1.0, 1.0, True),
        (2e6, 5e5, None, None, False),
        (None, 5e5, 1.0, None, False),
    ]
    balance_sheets = make_df(
        spark,
        "assets double, equity double, liabilities double",
        [c[:3] for c in cases],
    )
    assert set(values(flag_balance(balance_sheets))) == set(cases)


def test_flattens_person_and_company_roles(spark):
    chair = seat("Eva", "LEDE", rekkefolge=0, fratraadt=False)
    chair["person"]["navn"]["mellomnavn"] = "Opp"
    no_middle_name = seat("Per")
    no_middle_name["person"]["navn"]["mellomnavn"] = ""
    firm = {
        "type": {"kode": ""},
        "enhet": {"organisasjonsnummer": "9", "navn": ["TO", "LINJER"]},
    }
    body = make_roles_body(
        chair,
        no_middle_name,
        firm,
        {"person": {}},
        {"person": None, "enhet": {"navn": []}},
    )
    body["rollegrupper"].insert(0, {"roller": []})
    roles_df = flatten_roles(
        answered(spark, "roles", body, {}, [], {"rollegrupper": [{}]})
    )
    columns = (
        "role_no",
        "role_type",
        "is_person",
        "person_name",
        "holder_org_id",
        "holder_name",
    )
    assert values(roles_df, *columns) == [
        (0, "LEDE", True, "Eva Opp Dikt", None, None),
        (1, "MEDL", True, "Per Dikt", None, None),
        (2, "?", False, None, "9", "TO LINJER"),
        (3, "?", True, None, None, None),
        (4, "?", False, None, None, None),
    ]
    assert set(values(roles_df, "group_no", "role_group", "snapshot_date")) == {
        (1, "STYR", date(2026, 8, 21))
    }


def test_responses_are_classified_by_first_matching_rule(spark):
    cases = [
        (
            make_response("roles", "1", make_roles_body("A"), transport_error="reset"),
            ("failed", None, "reset", 0),
        ),
        (
            make_response("roles", "1", code=503, transport_error="reset"),
            ("failed", None, "reset", 0),
        ),
        (
            make_response("roles", "1", make_roles_body("A"), code=None),
            ("failed", None, None, 0),
        ),
        (
            make_response("roles", "1", make_roles_body("A"), code=410),
            ("empty", None, None, 0),
        ),
        (
            make_response("roles", "1", make_roles_body("A"), code=302),
            ("failed", 302, "HTTP 302", 0),
        ),
        (make_response("roles", "1", "<html>"), ("failed", None, "bad body", 0)),
        (make_response("roles", "1", None, code=204), ("failed", None, "bad body", 0)),
        (make_response("roles", "1", make_roles_body()), ("ok", None, None, 0)),
        (make_response("roles", "1", make_roles_body("A", "A")), ("ok", None, None, 2)),
        (make_response("roles", "1", [make_roles_body("A")]), ("empty", None, None, 0)),
        (make_response("accounts", "1", statement()), ("ok", None, None, 1)),
        (
            make_response("accounts", "1", [statement(), {}, 3, statement()]),
            ("ok", None, None, 2),
        ),
        (make_response("accounts", "1", [{}]), ("empty", None, None, 0)),
        (make_response("accounts", "1", "null"), ("empty", None, None, 0)),
        (
            make_response("filing_years", "1", ["2024", 2024, 2023, {}]),
            ("ok", None, None, 2),
        ),
        (
            make_response("filing_years", "1", ["x", "2020 ", 2019.0, -1]),
            ("empty", None, None, 0),
        ),
        (
            make_response("filing_years", "1", '["2024", "20'),
            ("failed", None, "bad body", 0),
        ),
    ]
    response_rows = [row for row, _ in cases] * 2 + [
        make_response("entities", "1", entity_doc("1"))
    ]
    outcomes = classify_responses(make_df(spark, RESPONSES, response_rows))
    assert values(
        outcomes, "response_id", "status", "http_status", "error", "row_count"
    ) == [(row["response_id"], *expected) for row, expected in cases]


def test_change_feed_deduplicates_and_drops_invalid_update_ids(spark):
    first = make_feed_page(
        change(1, "1"), change("2", None, None, "yesterday"), change(2.5, "3"), 7
    )
    overlapping = make_feed_page(
        change(1, "1"), change(3, "3", time="2026-06-02T01:00:00+02:00")
    )
    truncated = page(
        "changes", make_feed_page(change(4, "4"), change(5, "5"))["body"][:-30]
    )
    pages = make_df(
        spark, API_PAGES, [first, first, overlapping, truncated, page("changes", None)]
    )
    assert values(read_change_feed(pages)) == [
        (1, datetime(2026, 6, 1, 23, 30, 0, 250_000, tzinfo=UTC), "1", "Endring"),
        (2, None, None, None),
        (3, datetime(2026, 6, 1, 23, tzinfo=UTC), "3", "Endring"),
    ]


def test_surveys_use_only_latest_response(spark):
    sample = make_df(spark, SAMPLE, map(sampled, "123"))
    unbalanced_statement = statement(assets=510.0)
    unbalanced_statement["egenkapitalGjeld"]["sumEgenkapitalGjeld"] = 503.0
    role_groups = [
        {"type": {"kode": ""}},
        {},
        *make_roles_body(seat("A", enhet=None), {"person": None})["rollegrupper"],
    ]
    bodies = {
        "accounts": [1, unbalanced_statement, {}],
        "roles": {"rollegrupper": role_groups},
        "filing_years": [9, "2020"],
    }
    response_rows = [
        make_response(source, org_id, body)
        for source, body in bodies.items()
        for org_id in "12"
    ]
    response_rows += [
        make_response(source, "2", when=at(1), code=500) for source in bodies
    ]
    responses = make_df(spark, RESPONSES, response_rows)

    accounts_df = reconcile_accounts(sample, responses)
    assert values(
        accounts_df, "org_id", "statements", "http_error", "assets_gap", "sum_gap"
    ) == [
        ("1", 2, None, 7.0, 3.0),
        ("2", 0, 500, None, None),
        ("3", 0, None, None, None),
    ]
    assert values(summarize_role_responses(sample, responses).drop("stratum")) == [
        ("1", True, 3, 2, 2, 1, 1, ",?,STYR"),
        ("2", False, 0, 0, 0, 0, 0, ""),
        ("3", False, 0, 0, 0, 0, 0, ""),
    ]
    assert values(summarize_filing_coverage(sample, responses).drop("stratum")) == [
        ("1", 2, 9, 2020),
        ("2", 0, None, None),
        ("3", 0, None, None),
    ]
