"""Source data profiling based only on the landed input."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import surveys
from firmlake.operators import filings as year_lists
from firmlake.operators.accounts import reconcile_accounts
from firmlake.operators.feed import read_change_feed
from firmlake.operators.roles import summarize_role_responses
from firmlake.plans.dataset import Dataset
from firmlake.reports import accounts, filings, register, roles

_CHANGES_SINCE = datetime(2026, 5, 1, tzinfo=UTC)


def survey_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the register search results by stratum."""
    dataset = Dataset(spark, data_dir)
    return surveys.profile_register(dataset.outputs, dataset.landing.pages())


def survey_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count register changes by type since the start of May 2026."""
    changes = read_change_feed(Dataset(spark, data_dir).landing.pages())
    return register.change_type_counts(changes, _CHANGES_SINCE)


def survey_share_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each ticker's price series."""
    dataset = Dataset(spark, data_dir)
    return surveys.profile_share_prices(dataset.outputs, dataset.landing.quotes())


def survey_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sampled company has accounts and its first statement reconciles."""
    dataset = Dataset(spark, data_dir)
    return surveys.survey_accounts(
        dataset.outputs, dataset.sample, dataset.landing.responses()
    )


def accounts_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts source's hit rate and HTTP error count per stratum."""
    return accounts.accounts_hit_rate(
        reconcile_accounts(*_load_sample_and_responses(spark, data_dir))
    )


def balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between assets and equity plus liabilities in landed statements."""
    return accounts.balance_summary(
        reconcile_accounts(*_load_sample_and_responses(spark, data_dir))
    )


def survey_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles returned by the source for each sampled company."""
    dataset = Dataset(spark, data_dir)
    return surveys.profile_roles(
        dataset.outputs, dataset.sample, dataset.landing.responses()
    )


def roles_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roles source's hit rate and response completeness per stratum."""
    return roles.roles_hit_rate(_load_role_summaries(spark, data_dir))


def birth_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of landed person roles that have a birth date."""
    return roles.birth_date_coverage(_load_role_summaries(spark, data_dir))


def top_role_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most common combinations of role groups."""
    return roles.top_role_combinations(_load_role_summaries(spark, data_dir))


def survey_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the length of each sampled company's filing history."""
    dataset = Dataset(spark, data_dir)
    return surveys.profile_filings(
        dataset.outputs, dataset.sample, dataset.landing.responses()
    )


def filing_depth_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize filing coverage and history length by stratum."""
    filing_coverage = year_lists.summarize_filing_coverage(
        *_load_sample_and_responses(spark, data_dir)
    )
    return filings.filing_depth_by_stratum(filing_coverage)


def _load_sample_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.sample, dataset.landing.responses()


def _load_role_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_role_responses(*_load_sample_and_responses(spark, data_dir))
