"""Test the reports on an edge-case dataset with boundary values, nulls and duplicate rows.

All values are synthetic and sampled at random from short lists of edge cases.
"""

import random
from dataclasses import replace
from datetime import date
from itertools import product

import pytest

from firmlake import tables
from firmlake.plans import discover_queries
from firmlake.plans.dataset import STORED_FILES
from firmlake.plans.sql import list_statement_names, statement
from firmlake.sources.landing import FX_FILES, ISSUER_QUOTES, REPORT_PAGES
from tests.comparison import assert_same_table, run_selected_queries, run_sql
from tests.made_up import at, land, make_rate_file

ORG_IDS = ["", "007", "7", "Å", *map(str, range(10, 46))]
DAYS = [
    date(1995, 12, 31),
    date(1996, 1, 1),
    date(2021, 6, 6),
    date(2024, 12, 31),
    date(2029, 1, 1),
]
NAMES = [
    "SJØMAT ASA",
    "Sjømat ASA",
    "Sjomat",
    " Sjømat  Nord ",
    "nord-sjømat plc",
    "",
    "&",
    "a\nb",
]

VALUES_BY_TYPE = {
    "string": ["", " ", "x", "X", "ø"],
    "int": [-1, 0, 1, 9, 10, 49, 50, 249, 250, 2**31 - 1],
    "bigint": [0, 1, 2**40],
    "double": [-25e3, -1e3, -999.0, 0.0, 0.5, 1.0, 999.0, 1e3, 2e3, 1e6, 1_001e3, 1e15],
    "boolean": [True, False],
    "date": DAYS,
    "timestamp": [at(days=-30), at(11.99), at(12), at(days=-145, hours=-11)],
}
VALUES_BY_COLUMN = {
    "org_id": ORG_IDS,
    "holder_org_id": ORG_IDS + ["top 1", "top 2"] * 4 + [None] * 40,
    "name": NAMES,
    "legal_form": ["AS", "AS", "ASA", "ENK", "as", "AS ", ""],
    "industry_code": ["64.1", "46.9", "4", "", " 46"],
    "municipality_code": ["0361", "03", "3", "5601", "0101", " 03", ""],
    "stratum": ["asa-alle", "as-0", "AS-0", ""],
    "source": [*tables.HARVESTED_SOURCES, "other"],
    "status": ["ok", "empty", "failed", "OK"],
    "fiscal_year": [2010, 2011, 2023, 2024, 2025, 2026],
    "accounts_type": ["SELSKAP", "KONSERN", "selskap"],
    "currency": ["NOK", "NOK", "USD", "EUR", "nok", "XXX", ""],
    "role_group": ["STYR", "STYR", "DAGL", "REVI", "REGN", "styr", "?"],
    "role_type": ["LEDE", "VARA", "vara"],
    "person_name": [f"Person {number}" for number in range(15)],
}

PAGE_HEADERS = [
    ["Balanse", "KONSERNBALANSE", "Resu1tatregnskap konsern", "Noter"],
    ["Beløp i tusen kroner", "Belop i: EUR", "Beløp i mill. USD", ""],
    ["Note  2024  2023", "31.12.2023\t31.12.2024", "2025  2024", "Beløp i NOK  2O23"],
]
PAGE_LABELS = [
    "Sum eiendeler",
    "Surn gjeld",
    " SUM EGENKAPITAL",
    "Arsresultat",
    "Sum eiendeler i",
]
PAGE_CELLS = ["7", "1O l2O", "1.234 567,5", "(300)", "−45", "-", "12 34", "n/a"]

REPORT_MODULES = ("accounts", "filings", "markets", "overview", "register", "roles")
REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if name in list_statement_names() and query.__module__.endswith(REPORT_MODULES)
}


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    rng = random.Random(2026)

    def make_row(table: tables.Table) -> dict:
        return {
            column: rng.choice(VALUES_BY_COLUMN.get(column, VALUES_BY_TYPE[dtype]))
            for column, dtype in table.columns.items()
            if column in (*table.key, *table.required) or rng.random() > 0.2
        }

    keys = {
        table: table.key
        for table in STORED_FILES
        if table not in (tables.ROLES, tables.RUNS)
    }
    keys[tables.FILING_YEARS] = ("org_id", "fiscal_year")
    rows_by_table = {
        table: [
            make_row(table)
            | dict(zip(key, key_values, strict=True))
            | {"deleted": None}
            for key_values in product(*(VALUES_BY_COLUMN[column] for column in key))
            if rng.random() < 0.75
        ]
        for table, key in keys.items()
    }
    rows_by_table[tables.RUNS] = [
        make_row(tables.RUNS) | {"run_id": run_id} for run_id in range(50)
    ]
    rows_by_table[tables.ROLES] = rng.choices(
        [make_row(tables.ROLES) for _ in range(700)], k=1200
    )
    for table, rows in rows_by_table.items():
        columns = {
            name: dtype
            for name, dtype in table.columns.items()
            if "balance" not in name
        }
        land(folder, replace(table, columns=columns), rows, STORED_FILES[table])

    lines = [
        f"{currency},{day},{day.day},1"
        for currency in ("USD", "EUR")
        for day in DAYS[2:4]
    ]
    land(
        folder,
        FX_FILES,
        [
            make_rate_file(1, *lines),
            make_rate_file(2, "USD,2021-06-06,3,"),
            make_rate_file(3),
        ],
    )
    bars = [
        {"trade_date": day, "close": close}
        for day in (*DAYS, None)
        for close in (1.0, 2.0, None)
    ]
    quotes = [
        (f"T{n}", name, rng.sample(bars, n))
        for n, name in enumerate([*NAMES, "NORD ASA"])
    ]
    land(folder, ISSUER_QUOTES, quotes)

    def make_page(page_id: int) -> dict:
        labels = rng.choices(PAGE_LABELS, k=6)
        cells = (
            [label, *rng.choices(PAGE_CELLS, k=rng.randint(1, 3))] for label in labels
        )
        text = "\r\n".join([*map(rng.choice, PAGE_HEADERS), *map("  ".join, cells)])
        return make_row(REPORT_PAGES) | {
            "page_id": page_id,
            "page_no": page_id % 3 + 1,
            "text": text,
        }

    land(folder, REPORT_PAGES, map(make_page, range(600)))
    return folder


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data):
    yield from run_selected_queries(request, spark, odd_data)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_sql_on_edge_cases(odd_results, odd_data, name):
    expected = run_sql(statement(name), odd_data)
    assert expected.num_rows > 0
    assert_same_table(odd_results[name].result(), expected)
