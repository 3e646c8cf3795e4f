"""Shared job helpers for computing table date ranges and running Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from firmlake.reports.overview import is_at_or_beyond_bounds, source_stats
from firmlake.store.store import Store
from firmlake.tables import Table

_MAX_CONCURRENT_ACTIONS = 8


def get_date_range(store: Store, table: Table) -> dict:
    """Return the ``min_date`` and ``max_date`` of a source table for the run log.

    Only rows at or beyond the last logged bounds are needed, so the scan skips the partitions and
    row groups between them. Falls back to a full scan if the range has shrunk at either end.
    """

    def compute_date_range(df: DataFrame) -> dict:
        stats = source_stats({table.name: df}).first()
        return {"min_date": stats.date_from, "max_date": stats.date_to}

    table_df = store.read(table)
    if logged_range := store.journal.last_span(table.name):
        lower, upper = logged_range
        bounds = compute_date_range(
            table_df.filter(is_at_or_beyond_bounds(table.name, lower, upper))
        )
        if (
            all(bounds.values())
            and bounds["min_date"] <= lower
            and bounds["max_date"] >= upper
        ):
            return bounds
    return compute_date_range(table_df)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that their stages share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
