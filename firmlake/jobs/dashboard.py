"""Serving layer: dashboard report tables and views for ad hoc SQL."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from firmlake.jobs.common import run_concurrently
from firmlake.operators.accounts import enrich_accounts
from firmlake.operators.entities import with_county
from firmlake.operators.frames import literal_frame
from firmlake.reports import accounts, filings, overview, rates, register, roles
from firmlake.store.outputs import Outputs
from firmlake.store.snapshot import Snapshot
from firmlake.store.store import Store
from firmlake.tables import ALL_TABLES

CHARTED_CURRENCIES = ("USD", "EUR")
CHARTED_YEARS = 6


def dashboard_pages(
    data: Snapshot, today: date
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Return the report builders for each page. Year ranges end at the last complete year."""
    last_year = today.year - 1
    archived_years = range(filings.FIRST_ARCHIVED_YEAR, today.year)
    return {
        "overview": {
            "status_report": partial(overview.status_report, data.by_source, data.runs),
            "recent_runs": partial(overview.recent_runs, data.runs),
            "permanent_failures": partial(
                overview.permanent_failures, data.fetch_status, data.entities
            ),
        },
        "register": {
            "register_kpis": partial(register.register_kpis, data.entities),
            "top_legal_forms": partial(register.top_legal_forms, data.entities),
            "entities_by_county": partial(register.entities_by_county, data.entities),
            "entity_age_bands": partial(
                register.entity_age_bands, data.entities, today
            ),
            "top_industries": partial(register.top_industries, data.entities),
            "employee_bands": partial(register.employee_bands, data.entities),
            "registrations_per_year": partial(
                register.registrations_per_year, data.entities
            ),
            "column_completeness": partial(
                register.main_field_completeness, data.entities, data.accounts
            ),
        },
        "accounts": {
            "harvest_coverage": partial(
                overview.harvest_coverage, data.sample, data.fetch_status
            ),
            "accounts_kpis": partial(accounts.accounts_kpis, data.accounts),
            "status_by_stratum": partial(
                overview.status_by_stratum, data.sample, data.fetch_status
            ),
            "revenue_magnitudes": partial(accounts.revenue_magnitudes, data.accounts),
            "profit_magnitudes": partial(accounts.profit_magnitudes, data.accounts),
            "equity_ratio_histogram": partial(
                accounts.equity_ratio_histogram, data.accounts
            ),
            "accounts_per_year": partial(accounts.accounts_per_year, data.accounts),
            "accounts_value_counts": partial(
                accounts.accounts_value_counts, data.accounts
            ),
            "flagged_accounts": partial(
                accounts.flagged_accounts, data.accounts, data.sample, data.entities
            ),
        },
        "roles": {
            "role_kpis": partial(roles.role_kpis, data.roles),
            "role_type_counts": partial(roles.role_type_counts, data.roles),
            "board_size_distribution": partial(
                roles.board_size_distribution, data.roles
            ),
            "roles_per_company": partial(
                roles.roles_per_company, data.roles, data.sample
            ),
        },
        "filings": {
            "filing_kpis": partial(filings.filing_kpis, data.filing_years, data.sample),
            "filing_coverage_matrix": partial(
                filings.filing_coverage_matrix,
                data.filing_years,
                data.sample,
                archived_years,
            ),
            "filing_catalog": partial(
                filings.filing_catalog, data.sample, data.filing_years, data.entities
            ),
        },
        "rates": {
            "latest_fx": partial(rates.latest_fx, data.fx_rates),
            "fx_series": partial(
                rates.fx_series,
                data.fx_rates,
                CHARTED_CURRENCIES,
                today.year - CHARTED_YEARS,
                last_year,
            ),
        },
    }


def publish_dashboard(data: Snapshot, outputs: Outputs, today: date) -> DataFrame:
    """Publish each report as ``dashboard/<report>`` and return the row counts.

    The reports are independent and mostly small, so they run concurrently. None of them contains
    the name or birth date of a person with a role.
    """

    def publish(
        page: str, name: str, builder: Callable[[], DataFrame]
    ) -> tuple[str, str, int]:
        return (
            name,
            page,
            outputs.publish(f"dashboard/{name}", builder()).measures["rows"],
        )

    spark = data.entities.sparkSession
    write_actions = (
        partial(publish, page, name, builder)
        for page, builders in dashboard_pages(data, today).items()
        for name, builder in builders.items()
    )
    columns = {"report": "string", "page": "string", "row_count": "bigint"}
    return literal_frame(spark, run_concurrently(spark, *write_actions), columns)


def register_views(store: Store) -> None:
    """Register every table as a temporary view of the same name, plus three joined views."""
    data = Snapshot.of(store)
    status = overview.status_report(data.by_source, data.runs)
    views = {table.name: store.read(table) for table in ALL_TABLES} | {
        "runs": data.runs,
        "entities_with_county": with_county(data.entities),
        "enriched_accounts": enrich_accounts(data.accounts, data.sample, data.entities),
        "source_overview": overview.source_overview(
            overview.source_catalog(store.spark), status
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
