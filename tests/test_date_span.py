"""Tests that the date range in the run log is exact and computed without a full table scan."""

from datetime import date

import pytest

from firmlake.jobs.common import get_date_range
from firmlake.store.journal import RunResult
from firmlake.tables import ACCOUNTS, FILING_YEARS, ROLES
from tests.made_up import NOW, make_accounts_row, make_df, role, values


def get_logged_date_span(store, table) -> tuple:
    with store.journal.run(table.name) as results:
        results.append(RunResult(**get_date_range(store, table)))
    return results[0].min_date, results[0].max_date


def test_date_range_skips_intermediate_partitions(spark, store, tmp_path):
    first, middle, last, new = (date(2026, 1, day) for day in (1, 2, 3, 4))
    store.replace(
        ROLES, make_df(spark, ROLES, [role("1", day) for day in (first, middle, last)])
    )
    assert get_logged_date_span(store, ROLES) == (first, last)

    # Corrupt the middle partition so that any attempt to read it fails.
    [file] = tmp_path.rglob(f"snapshot_date={middle}/*.parquet")
    file.write_bytes(b"not a table")
    snapshot = make_df(spark, ROLES, [role("1", new)])
    store.merge(ROLES, snapshot, keys=snapshot)

    assert get_logged_date_span(store, ROLES) == (first, new)
    assert values(store.runs(), "max_date") == [last, new]


@pytest.mark.parametrize(
    "years", [(2020, 2024), (1, 2030), (2021, 2024), (2020, 2023), (2022,), ()]
)
def test_date_range_can_expand_or_shrink_at_either_bound(spark, store, years):
    def make_filings_df(*years):
        return make_df(spark, FILING_YEARS, [("1", year, NOW) for year in years])

    store.replace(FILING_YEARS, make_filings_df(2020, 2022, 2024))
    get_logged_date_span(store, FILING_YEARS)
    store.merge(FILING_YEARS, make_filings_df(*years), keys=make_filings_df(2020))

    expected = (
        (date(years[0], 1, 1), date(years[-1], 12, 31)) if years else (None, None)
    )
    assert [get_logged_date_span(store, FILING_YEARS) for _ in range(2)] == [
        expected
    ] * 2


def test_date_range_includes_statements_with_null_start_or_end(spark, store):
    complete_row = make_accounts_row(
        "1", period_start=date(2025, 1, 1), period_end=date(2025, 12, 31)
    )
    store.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [complete_row]))
    get_logged_date_span(store, ACCOUNTS)
    partial_rows = [
        make_accounts_row("2", period_start=date(2024, 7, 1), period_end=None),
        make_accounts_row("3", period_start=None, period_end=date(2026, 6, 30)),
    ]
    store.merge(ACCOUNTS, make_df(spark, ACCOUNTS, partial_rows))

    assert get_logged_date_span(store, ACCOUNTS) == (
        date(2024, 7, 1),
        date(2026, 6, 30),
    )
