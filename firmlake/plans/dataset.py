"""Access a data directory containing a point-in-time copy of landed input and stored tables."""

import uuid
from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from firmlake import tables
from firmlake.operators.rates import get_daily_rates, parse_rate_files
from firmlake.sources.landing import Landing
from firmlake.store.scratch import get_checkpoint_folder
from firmlake.store.snapshot import Snapshot
from firmlake.store.store import Store

# Reference time for the named queries, fixed so that their results are reproducible.
NOW = datetime(2026, 8, 21, 12, tzinfo=UTC)

# Change feed position at the time the stored register was loaded.
FEED_CURSOR = 5_000_000_000

STORED_FILES = {
    tables.ENTITIES: "stored_entities",
    tables.SAMPLE: "stored_sample",
    tables.FETCH_STATUS: "stored_status",
    tables.ACCOUNTS: "stored_accounts",
    tables.ROLES: "stored_roles",
    tables.FILING_YEARS: "stored_filings",
    tables.RUNS: "run_log",
}


def _stored(table: tables.Table) -> property:
    return property(
        lambda data: data.store.read(table), doc=f"The current {table.name} table."
    )


class Dataset:
    """A landing directory that also contains the stored tables, e.g. ``stored_entities.parquet``.

    The directory is treated as read-only. ``store`` reads its tables in place, and job output is
    written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        table_paths = {
            table: f"{data_dir}/{name}.parquet" for table, name in STORED_FILES.items()
        }
        root = get_checkpoint_folder(spark) / f"firmlake-store-{uuid.uuid4().hex}"
        self.landing = Landing(spark, data_dir)
        self.store = Store(spark, root.path, table_paths, buckets=None)
        self.outputs = self.store.outputs

    entities = _stored(tables.ENTITIES)
    sample = _stored(tables.SAMPLE)
    fetch_status = _stored(tables.FETCH_STATUS)
    accounts = _stored(tables.ACCOUNTS)
    roles = _stored(tables.ROLES)
    filing_years = _stored(tables.FILING_YEARS)
    runs = _stored(tables.RUNS)

    @cached_property
    def fx_rates(self) -> DataFrame:
        """Exchange rates parsed from the landed files, as a data directory has no rates table."""
        return get_daily_rates(parse_rate_files(self.landing.rate_files()))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the stored tables with the landed exchange rates."""
        return replace(Snapshot.of(self.store), fx_rates=self.fx_rates)

    def store_at_feed_cursor(self, table: tables.Table = tables.ENTITIES) -> Store:
        """Advance the table's cursor to ``FEED_CURSOR`` and return the store."""
        self.store.cursors.advance(table.name, FEED_CURSOR)
        return self.store
