"""Streaming jobs over change feed pages, which may arrive out of order or be duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.jobs.sync import apply_feed, read_update_stream, ingest_updates
from firmlake.operators.bitmaps import (
    change_bitmaps,
    union_bitmaps,
    count_daily_changes,
)
from firmlake.operators.feed import explode_changes
from firmlake.registers import COMPANIES, Register
from firmlake.sources.landing import API_PAGES, Landing
from firmlake.store.scratch import materialize_measured
from firmlake.store.store import Store
from firmlake.streaming.runner import start_stream
from firmlake.tables import CHANGE_BITMAPS, CHANGE_COUNTS


def stream_change_counts(
    store: Store, landing: Landing, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily change counts by type in the ``change_counts`` table.

    Late data must not be dropped, so there is no watermark. The only state is the
    ``change_bitmaps`` table, with one bit per id seen. Each batch reads and writes only the affected
    weeks. Setting a bit is idempotent, so duplicates and replays are safe.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        incoming_df, metrics = materialize_measured(
            change_bitmaps(batch_df), weeks=F.collect_set("week")
        )
        if metrics["rows"]:
            week_filter = F.col("week").isin(metrics["weeks"])
            existing_df = store.read(CHANGE_BITMAPS).filter(week_filter)
            matched_df = existing_df.join(
                incoming_df, list(CHANGE_BITMAPS.key), "left_semi"
            )
            store.merge(
                CHANGE_BITMAPS, union_bitmaps(incoming_df.unionByName(matched_df))
            )
            store.merge(
                CHANGE_COUNTS,
                count_daily_changes(store.read(CHANGE_BITMAPS).filter(week_filter)),
            )

    changes_df = explode_changes(landing.stream(API_PAGES))
    return start_stream(
        store, "change_counts", changes_df.drop("org_id"), merge_batch, interval
    )


def stream_sync_register(
    store: Store,
    landing: Landing,
    interval: str | None = None,
    register: Register = COMPANIES,
) -> StreamingQuery:
    """Apply lookups and changes past the saved cursor to the register as they land.

    Each batch runs a sync, so it also reapplies any changes that a dump has since overwritten.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        ingest_updates(store, batch_df, register)
        apply_feed(store, register)

    stream_name, updates_df = read_update_stream(store, landing, register)
    # Another job may have consumed files and left companies pending, which would trigger no batch.
    apply_feed(store, register)
    return start_stream(store, stream_name, updates_df, merge_batch, interval)
