"""Test reports on boundary values against manually calculated results."""

from datetime import UTC, date, datetime

import pytest

from firmlake.operators.entities import filter_entities
from firmlake.reports import accounts, companies, filings, overview, rates, register
from firmlake.tables import (
    ACCOUNTS,
    ENTITIES,
    FETCH_STATUS,
    FILING_YEARS,
    FX_RATES,
    ROLES,
    RUNS,
    SAMPLE,
    SUB_ENTITIES,
)
from tests.made_up import (
    NOW,
    at,
    company,
    make_accounts_row,
    make_df,
    records,
    role,
    sampled,
    status,
    values,
)

OLD, NEW = date(2025, 12, 31), date(2026, 1, 5)


def make_companies_df(spark, column: str, *cells, **common_fields):
    rows = (
        company(str(i), **{column: value}, **common_fields)
        for i, value in enumerate(cells)
    )
    return make_df(spark, ENTITIES, rows)


def make_accounts_df(spark, column: str, *cells, **common_fields):
    rows = (
        make_accounts_row(str(i), **{column: value}, **common_fields)
        for i, value in enumerate(cells)
    )
    return make_df(spark, ACCOUNTS, rows)


def test_age_bands_use_calendar_years(spark):
    years = (2030, 2025, 2024, 2022, 2021, 2017, 2016, 2007, 2006, 1977, 1976)
    df = make_companies_df(
        spark, "founded_on", None, *(date(year, 12, 31) for year in years)
    )
    assert values(
        register.entity_age_bands(df, NOW.date()), "sort_key", "band", "entities"
    ) == [
        (0, "0-1", 2),
        (1, "2-4", 2),
        (2, "5-9", 2),
        (3, "10-19", 2),
        (4, "20-49", 2),
        (5, "50+", 1),
        (99, "unknown", 1),
    ]


def test_employee_bands_require_registered_employee_count(spark):
    employee_counts = (None, -1, 0, 1, 9, 10, 49, 50, 249, 250)
    df = make_companies_df(
        spark, "employees", *employee_counts, has_employee_count=True
    )
    bands = register.employee_bands(df.union(make_companies_df(spark, "employees", 5)))
    expected = {"0": 3, "1-9": 2, "10-49": 2, "50-249": 2, "250+": 1}
    assert dict(values(bands, "band", "entities")) == expected


def test_register_totals(spark):
    bankruptcy_df = make_companies_df(spark, "bankrupt", True, False, None, None)
    assert values(register.register_kpis(bankruptcy_df)) == [(4, 0.25, 0, 0, 0)]
    registration_df = make_companies_df(
        spark, "registered_on", date(1995, 12, 31), date(1996, 1, 1), None
    )
    assert values(register.registrations_per_year(registration_df)) == [(1996, 1)]
    municipality_df = make_companies_df(
        spark, "municipality_code", "0301", "301", "0101", None
    )
    assert values(register.entities_by_county(municipality_df)) == [
        ("Oslo", 1),
        ("Unknown", 3),
    ]


def test_rankings_break_ties_by_lowest_code(spark):
    industries = make_companies_df(
        spark, "industry_code", "68.1", "68.2", "47.1", "46.9", None
    )
    ranking = register.top_industries(industries, 2)
    assert values(ranking) == [("46", 2, 1, None), ("68", 1, 2, None)]
    legal_forms = make_companies_df(spark, "legal_form", "SA", "AS", "ENK", "ENK")
    assert values(register.top_legal_forms(legal_forms, 2)) == [
        ("AS", 2, 1),
        ("ENK", 1, 2),
    ]


def test_cross_county_employment_requires_known_counties(spark):
    parents = make_companies_df(spark, "municipality_code", "0301", "4601", None)
    employee_counts = [
        ("0", 1),
        ("1", 20),
        ("1", -5),
        ("2", 300),
        ("orphan", 4000),
        (None, None),
    ]
    workplaces = [
        {"parent_org_id": org_id, "employees": n, "municipality_code": "0301"}
        for org_id, n in employee_counts
    ]
    result = register.workplace_employment(
        make_df(spark, SUB_ENTITIES, workplaces), parents
    )
    assert values(result) == [("Oslo", "Unknown", 6, 4, 4321, 3, 20)]


def test_magnitude_bins_start_at_powers_of_ten(spark):
    revenues = make_accounts_df(spark, "revenue", None, -5.0, 0.0, 0.5, 999.0, 1000.0)
    assert values(accounts.revenue_magnitudes(revenues)) == [(-1, 1), (2, 1), (3, 1)]
    profits = make_accounts_df(
        spark, "net_profit", None, 999.0, 1000.0, -1000.0, -25_000.0
    )
    assert values(accounts.profit_magnitudes(profits)) == [(-4, 1), (-3, 1), (3, 1)]


def test_equity_ratio_histogram_clamps_outliers_to_edge_bins(spark):
    df = make_accounts_df(
        spark, "equity", -900.0, -100.0, 0.0, 150.0, 900.0, None, assets=100.0
    )
    zero_assets_df = make_accounts_df(spark, "assets", 0.0, equity=1.0)
    histogram = accounts.equity_ratio_histogram(df.union(zero_assets_df))
    assert values(histogram) == [
        (0, -1, -0.95, 2),
        (20, 0, 0.05, 1),
        (49, 1.45, 1.5, 2),
    ]


def test_balance_gap_equal_to_tolerance_is_not_flagged(spark):
    statements = make_accounts_df(
        spark, "equity", 999.0, 998.0, 1002.0, None, assets=1e3, liabilities=0.0
    )
    assert values(accounts.accounts_kpis(statements)) == [(4, 0.5, 0)]
    currencies = make_accounts_df(spark, "currency", "NOK", "nok", "USD", None)
    assert values(accounts.accounts_kpis(currencies)) == [(4, 0, 0.75)]


def test_growth_requires_consecutive_years_and_uses_each_years_fx_rate(spark):
    revenues = {2020: 5.0, 2022: 0.0, 2023: 10.0, 2024: 10.0}
    rows = [
        make_accounts_row("1", year, revenue=revenues[year], currency="USD")
        for year in revenues
    ]
    fx_rates = [
        ("USD", date(2019, 1, 1), 2.0, NOW),
        ("USD", date(2024, 12, 31), 3.0, NOW),
    ]
    growth = accounts.accounts_growth(
        make_df(spark, ACCOUNTS, rows), make_df(spark, FX_RATES, fx_rates)
    )
    actual = values(growth, "fiscal_year", "revenue_nok", "revenue_factor")
    assert actual == [(2023, 20, None), (2024, 30, 1.5)]


def test_filings_outside_sample_count_only_in_totals(spark):
    filing_rows = [("1", 2020), ("1", 2022), ("8", 2011), ("9", 2022)]
    years = make_df(spark, FILING_YEARS, [(*row, NOW) for row in filing_rows])
    sample = make_df(spark, SAMPLE, map(sampled, "12"))
    assert values(filings.filing_kpis(years, sample)) == [(3, 4 / 3, 2011, 1.5)]
    matrix = filings.filing_coverage_matrix(years, sample, [2021, 2022])
    assert records(matrix) == [{"stratum": "as-0", "y2021": None, "y2022": 0.5}]
    catalog = filings.filing_catalog(sample, years, make_df(spark, ENTITIES))
    assert values(catalog) == [("1", "1", [2022, 2020])]


def test_profiles_use_latest_data_and_period_end_roles_are_point_in_time(spark):
    statements = [
        make_accounts_row("0", 2024, revenue=7.0),
        make_accounts_row("0", 2025),
    ]
    statements = make_df(
        spark,
        ACCOUNTS,
        [*statements, make_accounts_row("0", 2026, accounts_type="KONSERN")],
    )
    roles = [role("0", OLD, "Eva"), role("0", OLD, "Per", resigned=True)]
    roles = make_df(spark, ROLES, [*roles, role("0", NEW, role_group="DAGL")])
    entities = make_companies_df(spark, "employees", 1, 2)
    sample = make_df(spark, SAMPLE)
    years = make_df(spark, FILING_YEARS)

    profiles = companies.company_profiles(entities, sample, statements, roles, years)
    columns = (
        "org_id",
        "fiscal_year",
        "revenue",
        "snapshot_date",
        "board_size",
        "filed_years",
    )
    assert values(profiles, *columns) == [
        ("0", 2025, None, NEW, 0, 0),
        ("1", *[None] * 4, 0),
    ]
    assert values(companies.roles_at_period_end(statements, roles)) == [
        ("0", 2024, None, None, None, None),
        ("0", 2025, OLD, 1, False, None),
    ]


def test_latest_fx_is_per_currency_and_year_range_is_inclusive(spark):
    rows = [
        ("USD", date(2024, 12, 31), 1.0, at(1)),
        ("USD", NEW, 2.0, NOW),
        ("EUR", OLD, 3.0, NOW),
    ]
    fx_rates = make_df(spark, FX_RATES, rows)
    assert values(rates.latest_fx(fx_rates)) == [
        ("EUR", OLD, 3.0, 2025, 2025, NOW),
        ("USD", NEW, 2.0, 2024, 2026, at(1)),
    ]
    assert values(rates.fx_series(fx_rates, ["USD", "EUR"], 2025, 2025)) == [
        ("EUR", OLD, 3.0)
    ]


def test_survey_treats_gap_of_one_as_rounding_error(spark):
    rows = [("a", True, None, gap) for gap in (1.0, -1.5, None)]
    rows += [("a", False, 500, None), ("b", False, None, 9.0)]
    survey = make_df(
        spark, "stratum string, found boolean, http_error int, assets_gap double", rows
    )
    assert values(accounts.accounts_hit_rate(survey)) == [
        ("a", 4, 0.75, 1),
        ("b", 1, 0, 0),
    ]
    assert values(accounts.balance_summary(survey)) == [(3, 2, 0.5, 1.5)]


def test_mean_filing_depth_includes_companies_without_filings(spark):
    rows = [("a", 3, 2019), ("a", 0, None), ("b", 0, None)]
    depths = make_df(spark, "stratum string, year_count long, first_year int", rows)
    expected = [("a", 2, 0.5, 1.5, 3, 2019), ("b", 1, 0, 0, 0, None)]
    assert values(filings.filing_depth_by_stratum(depths)) == expected


@pytest.fixture
def statuses(spark):
    """Return fetch statuses: company 4 is unattempted; 9 is no longer sampled or registered."""
    permanent_failure = {
        "state": "failed",
        "permanent": True,
        "http_status": 500,
        "error": "HTTP 500",
    }
    rows = [
        status("1"),
        status("2", **permanent_failure),
        status("3", state="failed"),
        status("9", **permanent_failure),
        status("1", "roles", "empty"),
        status("2", "roles"),
        status("3", "roles"),
    ]
    return make_df(spark, FETCH_STATUS, rows)


def test_coverage_includes_unattempted_and_excludes_removed_companies(spark, statuses):
    sample = make_df(spark, SAMPLE, [sampled("1", "asa"), *map(sampled, "234")])
    assert values(overview.harvest_coverage(sample, statuses)) == [
        ("accounts", 4, 0.25, 1),
        ("filing_years", 4, 0, 0),
        ("roles", 4, 0.5, 0),
    ]
    assert values(overview.status_by_stratum(sample, statuses)) == [
        ("as-0", "failed", 1),
        ("as-0", "not attempted", 1),
        ("as-0", "permanent failure", 1),
        ("asa", "ok", 1),
    ]
    assert values(overview.fetch_status_counts(statuses)) == [
        ("accounts", "failed", False, 1),
        ("accounts", "failed", True, 2),
        ("accounts", "ok", False, 1),
        ("roles", "empty", False, 1),
        ("roles", "ok", False, 2),
    ]


def test_failure_reports_include_companies_missing_from_register(spark, statuses):
    entities = make_companies_df(spark, "industry_code", None, "64.190", "64.201", None)
    assert values(overview.permanent_failures(statuses, entities)) == [
        ("accounts", "2", "PRØVE AS", "64.201", 500, "HTTP 500"),
        ("accounts", "9", None, None, 500, "HTTP 500"),
    ]
    assert overview.permanent_failures(statuses, entities, "roles").isEmpty()
    assert values(overview.failures_by_industry(statuses, entities)) == [
        ("accounts", "64", 2, 1, 1, 0.5),
        ("accounts", "unknown", 2, 2, 1, 1),
        ("roles", "64", 2, 0, 0, 0),
        ("roles", "unknown", 1, 0, 0, 0),
    ]


def test_recent_runs_use_local_time_and_break_ties_by_highest_run_id(spark):
    winter = datetime(2025, 12, 31, 23, 30, tzinfo=UTC)
    summer = at()
    start_times = {1: winter, 2: summer, 3: summer, 4: at(days=-999)}
    runs = make_df(
        spark,
        RUNS,
        [{"run_id": i, "started_at": start} for i, start in start_times.items()],
    )
    columns = "rank", "run_id", "started_local", "finished_local"
    assert values(overview.recent_runs(runs, 3), *columns) == [
        (1, 3, "21.08.2026 14:00", None),
        (2, 2, "21.08.2026 14:00", None),
        (3, 1, "01.01.2026 00:30", None),
    ]


def test_only_limited_companies_are_stratified_by_employee_count(spark):
    limited_companies = make_companies_df(spark, "employees", None, 0, 9, 10, 250)
    other_companies = make_companies_df(spark, "employees", 60, legal_form="ENK")
    population = register.population_by_stratum(
        limited_companies.union(other_companies), ["AS", "ENK", "NUF"]
    )
    band_counts = {"AS 0": 2, "AS 1-9": 1, "AS 10-49": 1, "AS 50-249": 0, "AS 250+": 1}
    assert dict(values(population)) == {"AS": 5, "ENK": 1, "NUF": 0, **band_counts}


@pytest.mark.parametrize(
    ("conditions", "found"),
    [
        ({}, "123"),
        ({"name": "sjømat"}, "12"),
        ({"name": "100%"}, "3"),
        ({"name": "sjømat", "legal_forms": ["ENK", "SA"]}, "2"),
        ({"legal_forms": []}, ""),
        ({"min_employees": 10, "max_employees": 10}, "1"),
        ({"max_employees": 0}, "2"),
        ({"industry_prefix": "03"}, "1"),
        ({"municipality_code": "0301"}, "2"),
        ({"registered_from": OLD, "registered_to": OLD}, "1"),
    ],
)
def test_search_conditions(spark, conditions, found):
    rows = [
        company(
            "1",
            "NORD SJØMAT AS",
            employees=10,
            industry_code="03.211",
            registered_on=OLD,
        ),
        company("2", "Sjømatbua", "ENK", municipality_code="0301"),
        company(
            "3", "100% FISK AS", employees=11, industry_code="10.030", registered_on=NEW
        ),
    ]
    hits = filter_entities(make_df(spark, ENTITIES, rows), **conditions)
    assert sorted(row.org_id for row in hits.collect()) == list(found)


def test_industry_totals_only_include_balanced_company_accounts_with_fx_rate(spark):
    valid_figures = {
        "revenue": 100.0,
        "assets": 50.0,
        "equity": 20.0,
        "liabilities": 30.0,
    }
    cases = [
        ("0", {"currency": "NOK"}),
        ("0", {"currency": "NOK", "accounts_type": "KONSERN"}),
        ("1", {"currency": "EUR"}),
        ("2", {"currency": "XXX"}),
        ("3", {"currency": "NOK", "assets": 99.0}),
        ("unregistered", {"currency": "XXX"}),
    ]
    statements = make_df(
        spark,
        ACCOUNTS,
        (
            make_accounts_row(i, period_end=OLD, **valid_figures | overrides)
            for i, overrides in cases
        ),
    )
    entities = make_companies_df(spark, "industry_code", "68.1", "68.2", "68.2", "68.3")
    fx_rates = [("EUR", date(2025, 12, 30), 12.0, NOW), ("EUR", NEW, 99.0, NOW)]

    totals = accounts.industry_financials(
        statements, entities, make_df(spark, FX_RATES, fx_rates)
    )

    assert values(
        totals, "division", "statements", "usable", "revenue_nok", "assets_nok"
    ) == [
        ("68", 4, 2, 1300, 650),
        ("unknown", 1, 0, None, None),
    ]


def test_balance_diagnosis_applies_absolute_and_relative_tolerances(spark):
    figures = {
        "assets": 10_000.0,
        "equity": 4000.0,
        "fixed_assets": 9000.0,
        "current_assets": 500.0,
    }
    df = make_accounts_df(
        spark, "liabilities", 6000.0, 5999.0, 5990.0, 5989.0, None, **figures
    )
    columns = "verdict", "statements", "assets_off", "equity_off"
    assert values(accounts.balance_diagnosis(df), *columns) == [
        ("exact", 2, 2, 0),
        ("incomplete", 1, 1, 0),
        ("material", 1, 1, 0),
        ("rounded", 1, 1, 0),
    ]
