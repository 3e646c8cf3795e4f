"""Test financial figure extraction using synthetic report pages and OCR errors."""

import json
from firmlake.jobs.report_text import extend_accounts_from_reports
from firmlake.operators.report_text import extract_report_figures
from firmlake.reports.filings import audit_report_figures
from firmlake.sources.landing import REPORT_PAGES, RESPONSES
from firmlake.tables import ACCOUNTS
from tests.made_up import NOW, at, make_accounts_row, make_df, statement, values


def make_report_page(
    org_id: str, year: int, *lines: str, title: str = "Balanse", **overrides
) -> dict:
    page = {"org_id": org_id, "fiscal_year": year, "page_no": 0, "fetched_at": NOW}
    return {**page, "text": "\r\n".join([title, *lines]), **overrides}


def read(spark, pages: list[dict], *columns: str) -> list:
    return values(extract_report_figures(make_df(spark, REPORT_PAGES, pages)), *columns)


def test_parses_common_amount_formats(spark):
    cases = {
        "1 234 567": 1_234_567.0,
        "-1.234": -1234.0,
        "(12 000)": -12_000.0,
        "\N{MINUS SIGN}5,25": -5.25,
        "l O5O": 1050.0,
        "12 34": None,
        "ukjent": None,
    }
    pages = [
        make_report_page(text, 2015, "2015", f"Årsresultat\t{text}") for text in cases
    ]
    actual = values(
        extract_report_figures(make_df(spark, REPORT_PAGES, pages)),
        "org_id",
        "net_profit",
    )
    assert dict(actual) == {
        text: amount for text, amount in cases.items() if amount is not None
    }


def test_detects_unit_and_currency_per_page(spark):
    cases = {
        "": (None, 2.0),
        "Beløp i: USD": ("USD", 2.0),
        "BELØP I TUSEN EUR": ("EUR", 2e3),
        "Belop i 1OOO kroner": ("NOK", 2e3),
        "Beløp i mill. NOK": ("NOK", 2e6),
        "Beløp i tusen NOK er avrundet": (None, 2.0),
    }
    pages = [
        make_report_page(note, 2015, note, "2015", "Sum driftsinntekter  2")
        for note in cases
    ]
    result = extract_report_figures(make_df(spark, REPORT_PAGES, pages))
    assert {
        row[0]: row[1:] for row in values(result, "org_id", "currency", "revenue")
    } == cases


def test_caption_matching_tolerates_ocr_errors_but_rejects_similar_captions(spark):
    lines = [
        "Sum driftskostnader  1",
        "Sum egenkapital og gjeld  2",
        "Sum kortsiktig gjeld  3",
    ]
    lines += [
        "Sum driftsinntckter  4  11",
        "Surn dr1ftslnntekter  4  10",
        "SUM EGENKAPITAL  200",
        "Sum gjeid  300",
        "Sum eiendeler",
    ]
    pages = [
        make_report_page("1", 2015, "Note  2015", *lines),
        make_report_page("1", 2015, "Sum eiendeler  99", page_no=1),
        make_report_page("2", 2015, text=None),
    ]
    actual = read(spark, pages, "revenue", "equity", "liabilities", "assets")
    assert actual == [(10.0, 200.0, 300.0, None)]


def test_comparative_column_only_fills_missing_values(spark):
    pages = [
        make_report_page(
            "1", 2015, "2015  2014", "Sum eiendeler  5#  40", "Sum gjeld  25  20"
        ),
        make_report_page(
            "1", 2016, "2016  2015", "Sum eiendeler  60  50", "Sum gjeld  30  26"
        ),
    ]
    result = extract_report_figures(make_df(spark, REPORT_PAGES, pages * 2))
    assert values(result, "fiscal_year", "assets", "liabilities") == [
        (2014, 40.0, 20.0),
        (2015, 50.0, 25.0),
        (2016, 60.0, 30.0),
    ]


def test_statement_only_uses_figures_in_first_declared_currency(spark):
    pages = [
        make_report_page("1", 2015, "2015", "Sum eiendeler  1", "Sum gjeld  1"),
        make_report_page("1", 2016, "Beløp i EUR  2016  2015", "Sum gjeld  ?  2"),
        make_report_page("1", 2017, "Beløp i USD  2017  2015", "Sum egenkapital  ?  3"),
    ]
    assert read(spark, pages, "currency", "assets", "liabilities", "equity") == [
        ("EUR", None, 2.0, None)
    ]


def test_distinguishes_consolidated_from_company_pages(spark):
    pages = [
        make_report_page(
            "1", 2023, "2023", "Sum eiendeler  900", title="KONSEMBA1ANSE"
        ),
        make_report_page("1", 2023, "2023", "Sum eiendeler  9", page_no=1),
        make_report_page("1", 2023, "2023", "Sum gjeld  5", title="Note 4", page_no=2),
    ]
    actual = read(spark, pages, "accounts_type", "assets", "liabilities")
    assert actual == [("KONSERN", 900.0, None), ("SELSKAP", 9.0, None)]


def test_parses_headings_and_units_and_skips_ambiguous_lines(spark):
    cases = {
        ("Note  2023  2022", "7  500"): [],
        ("2023  2022", "7  500  400"): [],
        ("2023  2028", "500  400"): [(2023, None, 500.0)],
        ("2022  2021", "500  400"): [],
        ("Beløp i: XYZ  2023  2022", "500  400"): [],
        ("Note  2023  2022", "7  5  -"): [(2022, None, 0.0), (2023, None, 5.0)],
        ("Beløp i: USD  Note  2023", "700"): [(2023, "USD", 700.0)],
        ("Note  31.12.2022  31.12.2O23", "100  2"): [
            (2022, None, 100.0),
            (2023, None, 2.0),
        ],
        ("BELØP I MILL NOK\n2023", "1,1"): [(2023, "NOK", 1_100_000.0)],
    }
    pages = [
        make_report_page(str(i), 2023, heading, f"Sum driftsinntekter  {cells}")
        for i, (heading, cells) in enumerate(cases)
    ]
    expected = [(str(i), *row) for i, rows in enumerate(cases.values()) for row in rows]
    assert (
        read(spark, pages, "org_id", "fiscal_year", "currency", "revenue") == expected
    )


def test_uses_latest_page_version_and_logs_pages_without_figures(spark, store):
    pages = [
        make_report_page(
            "1",
            2023,
            "2023",
            f"Sum gjeld  {liabilities}",
            fetched_at=at(hour),
            page_id=page_id,
        )
        for liabilities, hour, page_id in ((1, 0, 9), (2, 1, 5), (3, 1, 4))
    ]
    pages += [make_report_page("1", 2023, "Prose", page_no=1)] * 2
    result = extend_accounts_from_reports(store, make_df(spark, REPORT_PAGES, pages))
    assert values(result, "liabilities") == [2.0]
    assert json.loads(store.runs().first().details)["pages_without_figures"] == 1


def test_audit_counts_new_and_matching_figures(spark):
    lines = "Beløp i NOK  2023", "Sum gjeld  1001"
    pages = [make_report_page(org_id, 2023, *lines) for org_id in "12345"]
    pages = make_df(
        spark,
        REPORT_PAGES,
        [*pages, make_report_page("5", 2023, page_no=1, scanned=True)],
    )
    stored_accounts = [
        make_accounts_row("1", 2023, liabilities=1000.0, currency="nok"),
        make_accounts_row("2", 2023, liabilities=999.0),
        make_accounts_row("3", 2023, liabilities=1001.0, currency="USD"),
        make_accounts_row("4", 2023),
    ]
    extracted = extract_report_figures(pages)
    audit = audit_report_figures(
        extracted, pages, make_df(spark, ACCOUNTS, stored_accounts)
    )
    metrics = {row[:2]: row[2:] for row in values(audit)}
    assert len(metrics) == 28
    assert metrics[False, "liabilities"] == (4, 4, 1, 2, 1, 0.5)
    assert metrics[True, "liabilities"] == (1, 1, 1, 0, 0, None)
    assert metrics[True, "assets"] == (1, 0, 0, 0, 0, None)
