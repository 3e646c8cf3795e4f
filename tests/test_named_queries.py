"""Test every named query against its independent SQL reference implementation."""

import pytest

from firmlake.plans import discover_queries
from firmlake.plans.sql import list_statement_names, statement
from tests.comparison import assert_same_table, run_selected_queries, run_sql
from tests.made_up import records, values

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name in list_statement_names() if name in QUERIES]


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    yield from run_selected_queries(request, spark, data_root / "sf0.01")


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_equals_its_sql(results, data_root, name):
    assert_same_table(
        results[name].result(), run_sql(statement(name), data_root / "sf0.01")
    )


def test_comparison_detects_incorrect_and_duplicate_rows(spark, data_root):
    folder = data_root / "sf0.001"
    counts = QUERIES["accounts_per_year"](spark, str(folder))
    expected = run_sql(statement("accounts_per_year"), folder)
    for wrong_df in (
        counts.withColumn("statements", counts.statements + 1),
        counts.union(counts),
    ):
        with pytest.raises(AssertionError):
            assert_same_table(wrong_df, expected)


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        ("flagged_accounts", lambda row: -abs(row["balance_gap"])),
        ("permanent_failures", lambda row: (row["source"], row["org_id"])),
        ("entities_by_county", lambda row: -row["entities"]),
        ("survey_change_feed", lambda row: -row["changes"]),
        ("filing_catalog", lambda row: row["name"]),
        ("fx_series", lambda row: row["rate_date"]),
        ("recent_runs", lambda row: row["rank"]),
    ],
)
def test_query_results_are_sorted(spark, data_root, name, sort_key):
    keys = [
        sort_key(row)
        for row in records(QUERIES[name](spark, str(data_root / "sf0.01")))
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_dashboard_writes_every_report_in_full(spark, data_root):
    folder = data_root / "sf0.001"
    published = records(QUERIES["publish_dashboard"](spark, str(folder)))
    assert len(published) == 29
    assert len({row["page"] for row in published}) == 6
    for row in published:
        assert (
            row["row_count"] == run_sql(statement(row["report"]), folder).num_rows
        ), row


def test_dashboard_works_on_empty_tables(spark, empty_data):
    published = values(
        QUERIES["publish_dashboard"](spark, str(empty_data)), "report", "row_count"
    )
    assert {report: row_count for report, row_count in published if row_count} == {
        "accounts_kpis": 1,
        "column_completeness": 15,
        "filing_kpis": 1,
        "harvest_coverage": 3,
        "register_kpis": 1,
        "status_report": 6,
    }


def test_overview_lists_every_source_even_without_data(spark, empty_data):
    overview = records(QUERIES["source_overview"](spark, str(empty_data)))
    assert len(overview) == 6
    assert all(row["licence"] and row["row_count"] == 0 for row in overview)
    assert all(
        row["date_from"] is None and row["last_status"] is None for row in overview
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_root):
    folder = data_root / "sf0.1"
    exact_rows = run_sql(statement("sorted_key_figures"), folder).to_pylist()
    sorted_amounts = {
        (row["fiscal_year"], row["figure"]): row["amounts"] for row in exact_rows
    }
    actual = records(QUERIES["approx_key_figure_quantiles"](spark, str(folder)))
    assert len(actual) == len(sorted_amounts)
    for row in actual:
        amounts = sorted_amounts[row["fiscal_year"], row["figure"]]
        size = len(amounts)
        assert row["statements"] == size
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[column]
            ]
            assert min(abs(rank - quantile * size) for rank in ranks) <= 0.01 * size + 1
