"""Streaming entry points. Each processes all available input and returns its target table."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.accounts import build_balance_check_view
from firmlake.operators.feed import build_synced_view
from firmlake.plans.dataset import Dataset
from firmlake.streaming import feed, harvest
from firmlake.tables import CHANGE_COUNTS, ROLE_HISTORY


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count register changes by day and change type."""
    dataset = Dataset(spark, data_dir)
    feed.stream_change_counts(dataset.store, dataset.landing).awaitTermination()
    return dataset.store.read(CHANGE_COUNTS)


def stream_sync_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all landed changes and return the synced register."""
    dataset = Dataset(spark, data_dir)
    feed.stream_sync_register(
        dataset.store_at_feed_cursor(), dataset.landing
    ).awaitTermination()
    return build_synced_view(dataset.entities)


def stream_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the fetch status for each company and source."""
    dataset = Dataset(spark, data_dir)
    harvest.stream_fetch_status(dataset.store, dataset.landing).awaitTermination()
    return dataset.fetch_status


def stream_accounts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed statements and return the accounts history with balance checks."""
    dataset = Dataset(spark, data_dir)
    harvest.stream_accounts_upsert(dataset.store, dataset.landing).awaitTermination()
    return build_balance_check_view(dataset.accounts)


def stream_role_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build role validity intervals from the stored and landed snapshots."""
    dataset = Dataset(spark, data_dir)
    harvest.stream_role_history(dataset.store, dataset.landing).awaitTermination()
    return dataset.store.read(ROLE_HISTORY)
