"""Queries that read the change feed and apply it to the stored register."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import sync
from firmlake.operators import feed
from firmlake.operators.entities import DISTRESS_FLAGS
from firmlake.plans.dataset import FEED_CURSOR, Dataset
from firmlake.registers import COMPANIES
from firmlake.sources.landing import Landing


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated changes from the landed feed pages."""
    return feed.read_change_feed(Landing(spark, data_dir).pages())


def changes_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes not yet applied to the stored register, along with the next cursor."""
    data = Dataset(spark, data_dir)
    store = data.store_at_feed_cursor()
    return sync.extract_new_changes(store, data.landing, COMPANIES.table.name)


def lookups_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the work list of changed companies whose new document has not been fetched yet."""
    data = Dataset(spark, data_dir)
    store = data.store_at_feed_cursor()
    return sync.publish_lookups_due(store, data.landing)


def sync_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the register, including soft-deleted companies."""
    data = Dataset(spark, data_dir)
    store = data.store_at_feed_cursor()
    sync.sync_register(store, data.landing)
    return feed.build_synced_view(data.entities)


def accounts_refetch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the work list of companies whose last filed year changed in the feed."""
    data = Dataset(spark, data_dir)
    changed_rows = _get_changed_rows(data, "last_accounts_year")
    candidates = feed.accounts_refetch_candidates(data.entities, changed_rows)
    return data.outputs.publish("accounts_refetch_candidates", candidates).rows


def distress_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that entered or exited bankruptcy or liquidation according to the feed."""
    data = Dataset(spark, data_dir)
    return feed.distress_events(data.entities, _get_changed_rows(data, *DISTRESS_FLAGS))


def _get_changed_rows(data: Dataset, *fields: str) -> DataFrame:
    """Return ``fields`` for the rows a sync would write. All other companies are unchanged."""
    changes = feed.filter_changes_after(
        feed.explode_changes(data.landing.pages()), FEED_CURSOR
    )
    projection = COMPANIES.narrowed(*fields)
    lookups = feed.get_latest_lookups(
        data.landing.responses(), projection, keep_raw=False
    )
    return feed.apply_changes(data.entities, feed.get_latest_changes(changes), lookups)
