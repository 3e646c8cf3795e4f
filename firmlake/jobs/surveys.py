"""Source data profiling jobs. Each writes its extracts and returns its profiling results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.jobs.common import run_concurrently
from firmlake.operators.accounts import (
    reconcile_latest_responses,
    extract_statement_documents,
)
from firmlake.operators.entities import flatten_entities
from firmlake.operators.feed import read_change_feed
from firmlake.operators.filings import summarize_filing_coverage
from firmlake.operators.frames import count_by
from firmlake.operators.prices import price_series_quality, prices_to_long
from firmlake.operators.profiling import json_path_coverage
from firmlake.operators.responses import get_latest_responses
from firmlake.operators.roles import summarize_role_responses
from firmlake.operators.search import explode_search_pages
from firmlake.reports import accounts, filings, register, roles
from firmlake.sources.landing import Landing
from firmlake.store.outputs import Outputs
from firmlake.store.scratch import materialize, scratch_scope


def profile_sources(
    outputs: Outputs, landing: Landing, sample: DataFrame, changes_since: datetime
) -> dict[str, DataFrame]:
    """Publish the extracts of every source and return the data quality reports by name."""
    responses = landing.responses()
    pages = landing.pages()
    reconciled, role_summaries, filing_coverage, stratum_profile, price_quality = (
        run_concurrently(
            sample.sparkSession,
            lambda: survey_accounts(outputs, sample, responses),
            lambda: profile_roles(outputs, sample, responses),
            lambda: profile_filings(outputs, sample, responses),
            lambda: profile_register(outputs, pages),
            lambda: profile_share_prices(outputs, landing.quotes()),
        )
    )
    return {
        "stratum_profile": stratum_profile,
        "accounts_hit_rate": accounts.accounts_hit_rate(reconciled),
        "balance_summary": accounts.balance_summary(reconciled),
        "roles_hit_rate": roles.roles_hit_rate(role_summaries),
        "top_role_combinations": roles.top_role_combinations(role_summaries),
        "filing_depth_by_stratum": filings.filing_depth_by_stratum(filing_coverage),
        "change_type_counts": register.change_type_counts(
            read_change_feed(pages), changes_since
        ),
        "price_series_quality": price_quality,
    }


def profile_register(outputs: Outputs, pages: DataFrame) -> DataFrame:
    """Publish flattened and raw search hits with JSON path coverage, and profile each stratum."""
    hits = explode_search_pages(pages).filter(F.col("stratum").isNotNull())
    flattened, *_ = run_concurrently(
        pages.sparkSession,
        lambda: outputs.publish(
            "search_hits", flatten_entities(hits).drop("doc", "is_object")
        ),
        lambda: outputs.publish(
            "search_documents", hits.select("doc").dropna(), "text"
        ),
        lambda: _publish_path_coverage(outputs, "search_paths", "entities", hits),
    )
    return register.stratum_profile(flattened.rows)


@scratch_scope()
def survey_accounts(
    outputs: Outputs, sample: DataFrame, responses: DataFrame
) -> DataFrame:
    """Publish the accounts extract and reconciliation results for each sampled company.

    Also publishes the statements' JSON path coverage, the companies with an HTTP error, and the
    distribution of statement counts per company.
    """
    latest_responses = materialize(get_latest_responses(sample, responses, "accounts"))
    statements = extract_statement_documents(latest_responses)
    extract, _ = run_concurrently(
        sample.sparkSession,
        lambda: outputs.publish(
            "accounts_extract", reconcile_latest_responses(latest_responses)
        ),
        lambda: _publish_path_coverage(
            outputs, "accounts_paths", "accounts", statements
        ),
    )
    errors = extract.rows.select("org_id", "stratum", "http_error").dropna()
    statement_counts = count_by(extract.rows, "statements", name="companies")
    run_concurrently(
        sample.sparkSession,
        lambda: outputs.publish("accounts_http_errors", errors, "csv"),
        lambda: outputs.publish("statements_per_company", statement_counts, "csv"),
    )
    return extract.rows


def profile_roles(
    outputs: Outputs, sample: DataFrame, responses: DataFrame
) -> DataFrame:
    """Publish role counts for each sampled company, without personal data."""
    return outputs.publish(
        "roles_extract", summarize_role_responses(sample, responses)
    ).rows


def profile_filings(
    outputs: Outputs, sample: DataFrame, responses: DataFrame
) -> DataFrame:
    """Publish the historical coverage of each sampled company's annual report archive."""
    return outputs.publish(
        "filings_extract", summarize_filing_coverage(sample, responses)
    ).rows


def profile_share_prices(outputs: Outputs, quotes: DataFrame) -> DataFrame:
    """Publish the daily prices in long format and measure the gaps in each ticker's series."""
    outputs.publish("share_prices", prices_to_long(quotes))
    return price_series_quality(quotes)


def _publish_path_coverage(
    outputs: Outputs, name: str, kind: str, docs: DataFrame
) -> None:
    outputs.publish(
        name, json_path_coverage(docs.withColumn("kind", F.lit(kind))), "csv"
    )
