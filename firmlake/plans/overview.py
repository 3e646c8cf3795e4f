"""Status reports for the data sources and their load jobs."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans.dataset import Dataset
from firmlake.reports import overview


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's row count, date range and latest run."""
    snapshot = Dataset(spark, data_dir).snapshot()
    return overview.status_report(snapshot.by_source, snapshot.runs)


def source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status report with each source's description and licence."""
    return overview.source_overview(
        overview.source_catalog(spark), status_report(spark, data_dir)
    )


def latest_run_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full run log entry for each source's latest run."""
    return overview.latest_run_per_source(Dataset(spark, data_dir).runs)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent runs, with timestamps in Oslo time."""
    return overview.recent_runs(Dataset(spark, data_dir).runs)


def sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size per sampling rule and in total."""
    return overview.sample_sizes(Dataset(spark, data_dir).sample)


def fetch_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by source, fetch status and whether the fetch has permanently failed."""
    return overview.fetch_status_counts(Dataset(spark, data_dir).fetch_status)


def permanent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies whose fetch from a source has permanently failed, with the reason."""
    dataset = Dataset(spark, data_dir)
    return overview.permanent_failures(dataset.fetch_status, dataset.entities)


def failures_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industries where fetches fail most often for each source."""
    dataset = Dataset(spark, data_dir)
    return overview.failures_by_industry(dataset.fetch_status, dataset.entities)


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sample coverage of each harvested source."""
    dataset = Dataset(spark, data_dir)
    return overview.harvest_coverage(dataset.sample, dataset.fetch_status)


def status_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the accounts fetch status by stratum."""
    dataset = Dataset(spark, data_dir)
    return overview.status_by_stratum(dataset.sample, dataset.fetch_status)
