"""Larger analyses that are published on demand, separately from the dashboard."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from firmlake.operators import feed, linking, rates
from firmlake.operators.entities import drop_deleted_entities, register_diff
from firmlake.operators.frames import literal_frame
from firmlake.reports import (
    accounts,
    companies,
    filings,
    networks,
    overview,
    register,
    roles,
)
from firmlake.store.outputs import Outputs
from firmlake.store.snapshot import Snapshot
from firmlake.store.store import Store
from firmlake.tables import (
    ENTITIES,
    ISSUERS,
    REGISTER_ATTRIBUTION,
    REPORTED_ENTITIES,
    SHARE_PRICES,
    SUB_ENTITIES,
)


def analyses(store: Store) -> dict[str, Callable[[], DataFrame]]:
    """Map each analysis name to a callable that computes it lazily."""
    data = Snapshot.of(store)
    issuers = store.read(ISSUERS)
    prices = store.read(SHARE_PRICES)
    return {
        "failures_by_industry": lambda: overview.failures_by_industry(
            data.fetch_status, data.entities
        ),
        "sample_sizes": lambda: overview.sample_sizes(data.sample),
        "population_by_stratum": lambda: register.population_by_stratum(data.entities),
        "company_profiles": lambda: companies.company_profiles(
            data.entities, data.sample, data.accounts, data.roles, data.filing_years
        ),
        "balance_diagnosis": lambda: accounts.balance_diagnosis(data.accounts),
        "accounts_in_nok": lambda: rates.accounts_in_nok(
            data.accounts.drop("raw"), data.fx_rates
        ),
        "accounts_growth": lambda: accounts.accounts_growth(
            data.accounts, data.fx_rates
        ),
        "industry_financials": lambda: accounts.industry_financials(
            data.accounts, data.entities, data.fx_rates
        ),
        "approx_key_figure_quantiles": lambda: accounts.approx_key_figure_quantiles(
            data.accounts
        ),
        "filings_by_stratum_year": lambda: filings.filings_by_stratum_year(
            data.filing_years, data.sample
        ),
        "reports_to_read": lambda: filings.reports_to_read(
            data.filing_years, data.sample, data.accounts
        ),
        "role_holder_kinds": lambda: roles.role_holder_kinds(data.roles),
        "roles_at_period_end": lambda: companies.roles_at_period_end(
            data.accounts, data.roles
        ),
        "auditor_portfolios": lambda: roles.auditor_portfolios(
            data.roles, data.entities
        ),
        "approx_distinct_persons": lambda: roles.approx_distinct_persons(data.roles),
        "company_groups": lambda: networks.company_groups(data.roles),
        "holder_chains": lambda: networks.holder_chains(data.roles),
        "board_networks": lambda: networks.board_networks(data.roles),
        "link_issuers": lambda: linking.link_issuers(issuers, data.entities),
        "issuer_fundamentals": lambda: companies.issuer_fundamentals(
            issuers, prices, data.accounts, data.fx_rates
        ),
    }


@contextmanager
def reporting_changes(store: Store) -> Iterator[None]:
    """Publish the register changes since the previous report once the wrapped job completes.

    The first report uses the register at job start as its baseline. The baseline is updated only
    after publishing, so changes written by an interrupted job appear in the next report.
    """
    if not store.is_written(REPORTED_ENTITIES):
        store.replace(REPORTED_ENTITIES, store.read(ENTITIES))
    yield
    after = store.read(ENTITIES)
    publish_register_changes(store.outputs, store.read(REPORTED_ENTITIES), after)
    store.replace(REPORTED_ENTITIES, after)


def publish_register_changes(
    outputs: Outputs, before: DataFrame, after: DataFrame
) -> None:
    """Publish the register diff, distress events and accounts to refetch after a load or sync."""
    outputs.publish(
        "register_diff",
        register_diff(drop_deleted_entities(before), drop_deleted_entities(after)),
    )
    outputs.publish("distress_events", feed.distress_events(before, after))
    outputs.publish(
        "accounts_refetch_candidates", feed.accounts_refetch_candidates(before, after)
    )


def publish_workplace_employment(store: Store) -> DataFrame:
    """Publish and return workplace employment, with the attribution the source licence requires."""
    workplaces, entities = (
        drop_deleted_entities(store.read(table)) for table in (SUB_ENTITIES, ENTITIES)
    )
    columns = {"url": "string", "attribution": "string"}
    attribution = literal_frame(store.spark, [REGISTER_ATTRIBUTION], columns)
    store.outputs.publish("workplace_employment_source", attribution, "csv")
    report = register.workplace_employment(workplaces, entities)
    return store.outputs.publish("workplace_employment", report).rows
