"""Test operators against plain Python reference implementations and edge cases."""

import hashlib
import json
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlake.config import SampleRule
from firmlake.functions.dates import local_minute, utc_date, weekdays_between
from firmlake.operators.entities import register_diff
from firmlake.operators.joins import asof_join
from firmlake.operators.linking import link_issuers
from firmlake.operators.prices import price_series_quality, prices_to_long
from firmlake.operators.rates import accounts_in_nok
from firmlake.operators.roles import role_history
from firmlake.operators.sampling import head_per_stratum, stratified_sample
from firmlake.sources.landing import ISSUER_QUOTES
from firmlake.tables import ACCOUNTS, ENTITIES, FX_RATES, ROLES, SAMPLE
from tests.made_up import (
    NOW,
    company,
    make_accounts_row,
    make_df,
    role,
    sampled,
    values,
)


@given(st.randoms(use_true_random=True))
def test_stratified_sample_fills_each_quota_in_hash_order(spark, rng):
    companies = [
        company(
            str(n),
            legal_form=rng.choice(["AS", "AS", "ASA", "as"]),
            employees=employees,
        )
        for n, employees in enumerate(rng.choices([None, -1, 0, 1, 9, 10, 50], k=400))
    ]
    rules = [
        SampleRule("small", "AS", max_employees=9, quota=rng.randrange(60)),
        SampleRule("overlapping", "AS", min_employees=0, quota=rng.randrange(2000)),
        SampleRule("nobody", "ASA", quota=0),
        SampleRule("public", "ASA", 1, 10),
    ]
    sorted_by_hash = sorted(
        companies, key=lambda c: hashlib.md5(c["org_id"].encode()).hexdigest()
    )
    expected = {}
    for rule in rules:
        matches = [
            row["org_id"]
            for row in sorted_by_hash
            if row["legal_form"] == rule.legal_form
            and (
                rule.min_employees is None
                or (row["employees"] or 0) >= rule.min_employees
            )
            and (
                rule.max_employees is None
                or (row["employees"] or 0) <= rule.max_employees
            )
        ]
        expected = dict.fromkeys(matches[: rule.quota], rule.name) | expected
    entities = make_df(spark, ENTITIES, companies).repartition(rng.randint(1, 9))
    assert (
        dict(values(stratified_sample(entities, rules, NOW), "org_id", "rule"))
        == expected
    )


def test_exempt_strata_keep_every_company(spark):
    rows = [
        sampled(stratum + number, stratum)
        for stratum in "ab"
        for number in ("9", "10", "11")
    ]
    result = head_per_stratum(make_df(spark, SAMPLE, rows), 2, exempt=["b"])
    assert values(result, "org_id") == ["a10", "a11", "b10", "b11", "b9"]


def find_paths_recursively(value, prefix: str = "", is_root: bool = True) -> set[str]:
    match value:
        case dict():
            children = {
                f"{prefix}.{key}" if prefix else key: child
                for key, child in value.items()
            }
            return set().union(
                *(
                    find_paths_recursively(v, p, False) or {p}
                    for p, v in children.items()
                )
            )
        case [_, *_]:
            return set().union(
                *(find_paths_recursively(item, prefix + "[]", False) for item in value)
            )
        case []:
            return {prefix + "[]"}
    return set() if is_root else {prefix}


JSON_KEYS = st.sampled_from(["a", "B.c", ""])
JSON_VALUES = st.recursive(
    st.sampled_from([None, 1, "x", [], {}]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children),
    max_leaves=12,
)


@given(st.randoms(use_true_random=True))
def test_role_history_matches_sequential_snapshot_replay(spark, rng):
    rows, expected = [], []
    for org_id in map(str, range(25)):
        valid_from = {}
        for offset in sorted(rng.sample(range(900), rng.randint(1, 8))):
            day = date(2023, 1, 1) + timedelta(offset)
            snapshot = [
                role(org_id, day, person)
                for person in rng.choices(["A", "a", "B", None], k=3)
            ]
            rows += snapshot
            active_names = {row["person_name"] for row in snapshot}
            expected += [
                (org_id, name, valid_from.pop(name), day)
                for name in set(valid_from) - active_names
            ]
            valid_from = dict.fromkeys(active_names, day) | valid_from
        expected += [
            (org_id, name, start_date, None) for name, start_date in valid_from.items()
        ]
    history = role_history(make_df(spark, ROLES, rows))
    actual = values(history, "org_id", "person_name", "valid_from", "valid_to")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(st.randoms(use_true_random=True))
def test_link_issuers_matches_brute_force_name_comparison(spark, rng):
    def make_random_name() -> str:
        words = rng.choices(
            ["Blå", "BLÅ", "Bla", "Hav", "3D", "Drift", "Kafé", "&"], k=2
        )
        suffix = rng.choice(
            ["", " ASA", " ASA", " asa", " plc", " plc S.A. ASA", " ASA plc"]
        )
        return rng.choice(" -").join(words[: rng.randint(1, 2)]) + suffix

    def split_words(text: str) -> set[str]:
        return set(re.findall(r"[^\W_]+", text.lower()))

    names = {str(i): make_random_name() for i in range(70)}
    issuers = [(f"T{i:02d}", make_random_name()) for i in range(60)] + [
        ("U", "Ukjent Hav ASA")
    ]
    expected = []
    for ticker, issuer in issuers:
        tokens = split_words(re.sub(r"( plc)?( S\.A\.)?( ASA)?$", "", issuer))
        candidates = [
            org_id
            for org_id in names
            if tokens and tokens <= split_words(names[org_id])
        ]
        exact_matches = [
            org_id for org_id in candidates if names[org_id].lower() == issuer.lower()
        ]
        expected.append(
            (
                ticker,
                min(len(candidates), 5),
                bool(exact_matches),
                min(exact_matches or candidates, default=None),
            )
        )
    links = link_issuers(
        make_df(spark, "ticker string, issuer_name string", issuers),
        make_df(spark, ENTITIES, [company(*item) for item in names.items()]),
    )
    assert values(links, "ticker", "candidates", "exact_match", "org_id") == expected


def test_asof_join_never_matches_future_rows(spark):
    left = make_df(
        spark,
        "key string, day int",
        [("a", day) for day in (None, 1, 2, 3, 9)] + [("b", 9)],
    )
    right = make_df(
        spark,
        "key string, since int, value int",
        [("a", 2, 20), ("a", 4, None), ("a", None, 0)],
    )
    assert values(asof_join(left, right, "key", at="day", since="since")) == [
        ("a", None, None, None),
        ("a", 1, None, None),
        ("a", 2, 2, 20),
        ("a", 3, 2, 20),
        ("a", 9, 4, None),
        ("b", 9, None, None),
    ]


def test_nok_conversion_uses_latest_rate_on_or_before_period_end(spark):
    friday = date(2026, 1, 2)
    monday = date(2026, 1, 5)
    rates = [
        ("USD", friday, 10.0, NOW),
        ("USD", monday, 11.0, NOW),
        ("NOK", friday, 7.0, NOW),
    ]
    cases = [
        ("NOK", None, None, 2.0),
        ("NOK", monday, None, 2.0),
        ("USD", None, None, None),
        ("USD", date(2026, 1, 1), None, None),
        ("USD", date(2026, 1, 4), friday, 20.0),
        ("USD", monday, monday, 22.0),
        ("USD", date(2040, 1, 1), monday, 22.0),
        ("usd", monday, None, None),
    ]
    accounts = [
        make_accounts_row("1", currency=case[0], period_end=case[1], revenue=2.0)
        for case in cases
    ]
    converted = accounts_in_nok(
        make_df(spark, ACCOUNTS, accounts), make_df(spark, FX_RATES, rates)
    )
    assert (
        values(converted, "currency", "period_end", "rate_date", "revenue_nok") == cases
    )


def test_prices_keep_last_non_empty_bar_per_day(spark):
    friday = date(2026, 1, 2)
    tuesday = date(2026, 1, 6)
    bars = [
        {"trade_date": tuesday, "close": 1.0},
        {"trade_date": friday, "close": 2.0},
        None,
        {"close": 3.0},
        {"trade_date": friday},
        {"trade_date": tuesday, "volume": 5},
    ]
    quotes = make_df(
        spark, ISSUER_QUOTES, [("A", "", bars), ("B", "", None), ("C", "", [])]
    )
    assert values(prices_to_long(quotes), "ticker", "trade_date", "close") == [
        ("A", friday, 2.0)
    ]
    assert values(price_series_quality(quotes)) == [
        ("A", 2, friday, tuesday, 1, 0.5, 0.5),
        ("B", 0, None, None, None, None, None),
        ("C", 0, None, None, None, None, None),
    ]


def test_weekdays_between_handles_any_start_day_and_range_length(spark):
    cases = []
    for start_date in (date(2026, 1, 1) + timedelta(shift) for shift in range(7)):
        for length in range(1, 20):
            days = [start_date + timedelta(offset) for offset in range(length)]
            cases.append((start_date, days[-1], sum(day.weekday() < 5 for day in days)))
    ranges = make_df(spark, "a date, b date, weekdays int", cases)
    assert (
        values(ranges.withColumn("weekdays", weekdays_between(F.col("a"), F.col("b"))))
        == cases
    )


@pytest.mark.parametrize(
    ("moment", "in_oslo"),
    [
        (datetime(2026, 3, 29, 0, 59, 59, 999_999, tzinfo=UTC), "29.03.2026 01:59"),
        (datetime(2026, 3, 29, 1, tzinfo=UTC), "29.03.2026 03:00"),
        (datetime(2026, 3, 8, 1, 30, tzinfo=UTC), "08.03.2026 02:30"),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC), "01.01.1970 00:59"),
    ],
)
def test_local_minute_and_utc_date_ignore_session_time_zone(spark, moment, in_oslo):
    df = make_df(spark, "at timestamp", [(moment,), (None,)])
    result = df.select(
        local_minute("at", "Europe/Oslo").alias("text"), utc_date("at").alias("day")
    )
    assert values(result) == [(None, None), (in_oslo, moment.date())]


def test_register_diff_is_null_safe(spark):
    before = [
        company("same"),
        company("gone"),
        company("moved", municipality="", bankrupt=False),
    ]
    after = [company("same", fetched_at=None), company("new"), company("moved")]
    assert values(
        register_diff(make_df(spark, ENTITIES, before), make_df(spark, ENTITIES, after))
    ) == [
        ("gone", "removed", []),
        ("moved", "changed", ["bankrupt", "municipality"]),
        ("new", "added", []),
    ]
