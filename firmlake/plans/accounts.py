"""Reports on the stored annual statements."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import accounts as statements
from firmlake.operators import rates
from firmlake.plans.dataset import Dataset
from firmlake.reports import accounts, estimates
from firmlake.tables import ACCOUNTS


def enrich_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's balance check, enriched with stratum and company attributes."""
    data = Dataset(spark, data_dir)
    balance_cols = (
        "currency",
        "assets",
        "equity",
        "liabilities",
        "balance_gap",
        "balance_flag",
    )
    company_cols = ("stratum", "rule", "name", "industry_code", "legal_form")
    enriched = statements.enrich_accounts(data.accounts, data.sample, data.entities)
    return enriched.select(*ACCOUNTS.key, *balance_cols, *company_cols)


def flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements that fail the balance check, largest discrepancy first."""
    data = Dataset(spark, data_dir)
    return accounts.flagged_accounts(data.accounts, data.sample, data.entities)


def accounts_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement count and the shares of unbalanced and non-NOK statements."""
    return accounts.accounts_kpis(Dataset(spark, data_dir).accounts)


def balance_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balanced, nearly balanced and unbalanced statements, and show which totals disagree."""
    return accounts.balance_diagnosis(Dataset(spark, data_dir).accounts)


def revenue_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements by order of magnitude of revenue."""
    return accounts.revenue_magnitudes(Dataset(spark, data_dir).accounts)


def profit_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements by signed order of magnitude of profit."""
    return accounts.profit_magnitudes(Dataset(spark, data_dir).accounts)


def equity_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the equity-to-assets ratio."""
    return accounts.equity_ratio_histogram(Dataset(spark, data_dir).accounts)


def accounts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per fiscal year."""
    return accounts.accounts_per_year(Dataset(spark, data_dir).accounts)


def accounts_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for currency, accounting rules and layout."""
    return accounts.accounts_value_counts(Dataset(spark, data_dir).accounts)


def approx_key_figure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p10, median and p90 of revenue, profit and assets per year."""
    return accounts.approx_key_figure_quantiles(Dataset(spark, data_dir).accounts)


def accounts_in_nok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each statement's key figures to NOK using the exchange rate as of its period end."""
    data = Dataset(spark, data_dir)
    nok_cols = (f"{figure}_nok" for figure in statements.KEY_FIGURES)
    converted = rates.accounts_in_nok(data.accounts, data.fx_rates)
    return converted.select(*ACCOUNTS.key, "currency", "rate_date", "rate", *nok_cols)


def industry_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals in NOK by industry division and year."""
    data = Dataset(spark, data_dir)
    return accounts.industry_financials(data.accounts, data.entities, data.fx_rates)


def accounts_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year change in NOK."""
    data = Dataset(spark, data_dir)
    return accounts.accounts_growth(data.accounts, data.fx_rates)


def weighted_register_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stratum's 2024 totals in NOK from the sample and publish the result."""
    data = Dataset(spark, data_dir)
    totals = estimates.weighted_register_totals(
        data.entities, data.sample, data.accounts, data.fx_rates, 2024
    )
    return data.outputs.publish("weighted_register_totals", totals).rows
