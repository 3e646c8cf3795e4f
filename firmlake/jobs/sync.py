"""Incrementally sync a register from its change feed.

Feed pages and lookups are read once and compacted per company into two tables. Every company seen
in either is added to a persisted set of stale companies. A sync recomputes only those companies'
rows and then clears the set. The result is therefore independent of the order in which dumps, pages
and lookups land and of where a job was interrupted, and the cost scales with the new input.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.jobs.common import get_date_range, run_concurrently
from firmlake.operators import feed
from firmlake.operators.merge import drop_superseded
from firmlake.operators.responses import RESPONSE_ORDER
from firmlake.registers import COMPANIES, Register
from firmlake.sources.landing import API_PAGES, Landing
from firmlake.store.journal import RunResult
from firmlake.store.scratch import materialize_measured, scratch_scope
from firmlake.store.store import Store
from firmlake.streaming.runner import catch_up, get_state_store
from firmlake.tables import ACCOUNTS_TO_FETCH, ENTITIES, ENTITY_CHANGES, Table

_CHANGES_TO_EXTRACT = Table(
    "changes_to_extract", ENTITY_CHANGES.columns, key=("update_id",)
)


def sync_register(
    store: Store, landing: Landing, register: Register = COMPANIES
) -> None:
    """Ingest and apply the landed pages and lookups, then advance the cursor."""
    table_name = register.table.name
    with store.journal.run(
        table_name, cursor=store.cursors.read(table_name)
    ) as results:
        _ingest_pending_updates(store, landing, register)
        rows_written = apply_feed(store, register)
        results.append(
            RunResult("ok", rows_written, **get_date_range(store, register.table))
        )


def publish_lookups_due(store: Store, landing: Landing) -> DataFrame:
    """Publish and return the changed companies that the fetcher has yet to look up.

    A company stays on the list across syncs until a valid lookup has landed.
    """
    _ingest_pending_updates(store, landing, COMPANIES)
    dump_date = get_loaded_dump_date(store)
    changes = feed.get_latest_changes(
        _filter_since_dump(dump_date, store.read(COMPANIES.changes), "changed_at")
    )
    lookups = _filter_since_dump(dump_date, store.read(COMPANIES.lookups), "fetched_at")
    return store.outputs.publish(
        "lookups_due", feed.lookups_due(changes, lookups), "csv"
    ).rows


def extract_new_changes(store: Store, landing: Landing, cursor_name: str) -> DataFrame:
    """Publish the changes after a cursor for a downstream system, then advance that cursor.

    Every row includes ``next_cursor``, the id from which the next extract resumes. Each landed file
    is read once per cursor, and its changes are staged in a table until they are published.
    """
    stream_name = f"extract_{cursor_name}"
    cursor = store.cursors.read(cursor_name)
    state_store = get_state_store(store, stream_name)
    change_stream = feed.filter_changes_after(
        feed.explode_changes(landing.stream(API_PAGES)), cursor
    )

    def stage_changes(changes: DataFrame) -> None:
        state_store.merge(_CHANGES_TO_EXTRACT, changes.distinct())

    catch_up(store, stream_name, change_stream, stage_changes)
    new_changes = feed.filter_changes_after(
        state_store.read(_CHANGES_TO_EXTRACT), cursor
    )
    published = store.outputs.publish(
        "new_changes", new_changes, highest=F.max("update_id")
    )
    next_cursor = published.measures["highest"]
    store.cursors.advance(cursor_name, next_cursor)
    state_store.clear(_CHANGES_TO_EXTRACT)
    return published.rows.withColumn("next_cursor", F.lit(next_cursor).cast("bigint"))


def get_loaded_dump_date(store: Store, register: Register = COMPANIES) -> date | None:
    """Return the date of the register's loaded dump, or None if no dump is loaded."""
    loaded = store.ledger(register.landed_dumps).loaded
    return loaded and loaded.dump_date


def read_update_stream(
    store: Store, landing: Landing, register: Register
) -> tuple[str, DataFrame]:
    """Return the stream name and streaming DataFrame of a register's landed changes and lookups.

    Syncs and the continuous job share this stream, so each resumes where the other left off.
    """
    table_name = register.table.name
    changes = feed.explode_changes(landing.stream(register.landed_pages), register)
    lookups = feed.get_valid_lookups(
        landing.stream(register.landed_responses), register
    )
    new_changes = feed.filter_changes_after(
        changes, store.cursors.start_of_feed(table_name)
    )
    return f"sync_{table_name}", feed.union_feed_events(new_changes, lookups)


def ingest_updates(store: Store, updates: DataFrame, register: Register) -> None:
    """Compact and upsert a batch from :func:`read_update_stream`, and mark its companies stale."""
    updates, metrics = materialize_measured(
        feed.compact_feed_events(updates),
        highest=F.max("change.update_id"),
        changes=F.count("change.org_id"),
        lookups=F.count("lookup.org_id"),
    )
    changes = updates.select("change.*").filter(F.isnotnull("org_id"))
    lookups = updates.select("lookup.*").filter(F.isnotnull("org_id"))

    def upsert_changes() -> None:
        if metrics["changes"]:
            all_changes = changes.unionByName(store.read_for(register.changes, changes))
            store.merge(
                register.changes,
                feed.get_latest_change_candidates(all_changes),
                keys=changes,
            )

    def upsert_lookups() -> None:
        if metrics["lookups"]:
            existing_lookups = store.read_for(register.lookups, lookups)
            newer_lookups = drop_superseded(
                lookups, existing_lookups, ["org_id"], RESPONSE_ORDER
            )
            store.merge(register.lookups, newer_lookups)

    def mark_companies_stale() -> None:
        if metrics["changes"] or metrics["lookups"]:
            store.merge(register.behind, updates.select("org_id").dropna().distinct())

    run_concurrently(store.spark, upsert_changes, upsert_lookups, mark_companies_stale)
    store.cursors.note_read(register.table.name, metrics["highest"])


@scratch_scope()
def apply_feed(store: Store, register: Register) -> int:
    """Update the stale companies and return the number of rows written."""
    rows_written = 0
    if store.is_written(register.behind):
        stale_keys = store.read(register.behind)
        dump_date = get_loaded_dump_date(store, register)
        changes = _filter_since_dump(
            dump_date, store.read_for(register.changes, stale_keys), "changed_at"
        )
        lookups = _filter_since_dump(
            dump_date, store.read_for(register.lookups, stale_keys), "fetched_at"
        )
        existing_rows = store.read_for(register.table, stale_keys)
        updated_rows, metrics = materialize_measured(
            feed.apply_changes(existing_rows, feed.get_latest_changes(changes), lookups)
        )
        if rows_written := metrics["rows"]:
            _record_new_filers(store, updated_rows, register)
            store.merge(register.table, updated_rows)
        store.clear(register.behind)
    store.cursors.catch_up(register.table.name)
    return rows_written


def replace_register(
    store: Store, new_rows: DataFrame, dump_date: date | None, register: Register
) -> int:
    """Overwrite the register. The next sync reapplies the changes made since the dump."""
    # Before the first sync there are no changes to reapply, and accounts are not being refreshed.
    if store.is_written(register.changes):
        changes_to_reapply = _filter_since_dump(
            dump_date, store.read(register.changes), "changed_at"
        )
        store.merge(register.behind, changes_to_reapply.select("org_id").distinct())
        _record_new_filers(store, new_rows, register)
    return store.replace(register.table, new_rows)


def _ingest_pending_updates(store: Store, landing: Landing, register: Register) -> None:
    stream_name, updates = read_update_stream(store, landing, register)
    catch_up(
        store,
        stream_name,
        updates,
        lambda batch: ingest_updates(store, batch, register),
    )


def _record_new_filers(store: Store, new_rows: DataFrame, register: Register) -> None:
    """Queue account fetches for new filings. Call before ``new_rows`` overwrite the prior state."""
    if register.table is ENTITIES:
        existing_rows = store.read_for(ENTITIES, new_rows)
        store.merge(
            ACCOUNTS_TO_FETCH, feed.accounts_refetch_candidates(existing_rows, new_rows)
        )


def _filter_since_dump(
    dump_date: date | None, df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Drop rows from before the dump date, if any. Rows with a null timestamp are kept."""
    if dump_date is None:
        return df
    cutoff = datetime.combine(dump_date, time(), UTC)
    return df.filter(F.isnull(timestamp_col) | (F.col(timestamp_col) >= cutoff))
