"""Reports on the archive of filed annual reports."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs.report_text import extend_accounts_from_reports
from firmlake.operators import report_text
from firmlake.plans.dataset import NOW, Dataset
from firmlake.reports import filings


def filings_by_stratum_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sampled companies with a filed report, per stratum and year."""
    data = Dataset(spark, data_dir)
    return filings.filings_by_stratum_year(data.filing_years, data.sample)


def filing_coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of companies with a filed report, per stratum and complete archive year."""
    data = Dataset(spark, data_dir)
    years = range(filings.FIRST_ARCHIVED_YEAR, NOW.year)
    return filings.filing_coverage_matrix(data.filing_years, data.sample, years)


def filing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary totals for the filing archive."""
    data = Dataset(spark, data_dir)
    return filings.filing_kpis(data.filing_years, data.sample)


def filing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sampled companies with available reports, along with their filing years."""
    data = Dataset(spark, data_dir)
    return filings.filing_catalog(data.sample, data.filing_years, data.entities)


def filing_years_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per available report for each sampled company."""
    data = Dataset(spark, data_dir)
    return filings.filing_years_for(data.filing_years, data.sample)


def reports_to_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work list of filed reports that could backfill the accounts history."""
    data = Dataset(spark, data_dir)
    return filings.reports_to_read(data.filing_years, data.sample, data.accounts)


def extract_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract key figures from the filed reports and use them to backfill the accounts history."""
    data = Dataset(spark, data_dir)
    return extend_accounts_from_reports(data.store, data.landing.report_pages()).drop(
        "fetched_at"
    )


def audit_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extracted figure's added coverage and match rate against the stored accounts."""
    data = Dataset(spark, data_dir)
    pages = data.landing.report_pages()
    extracted = report_text.extract_report_figures(pages)
    return filings.audit_report_figures(extracted, pages, data.accounts)
