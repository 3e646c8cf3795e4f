"""Sync the role history of the whole register from bulk dumps and a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.jobs.common import get_date_range
from firmlake.jobs.harvest import harvest_companies
from firmlake.jobs.roles import (
    leave_histories_behind,
    load_role_dumps,
    update_role_history,
)
from firmlake.operators import feed
from firmlake.operators.merge import drop_superseded
from firmlake.operators.role_changes import with_feed_state
from firmlake.sources.landing import API_PAGES, RESPONSES, Landing
from firmlake.store.journal import RunResult
from firmlake.store.scratch import materialize_measured
from firmlake.store.store import Store
from firmlake.streaming.runner import catch_up
from firmlake.tables import ROLE_CHANGES, ROLE_HISTORY, ROLES, ROLES_TO_FETCH


def sync_roles(
    store: Store, landing: Landing, changes: DataFrame | None = None
) -> DataFrame:
    """Ingest new dumps, changes and responses for changed companies, then update the history.

    ``changes`` is a batch or streaming change feed with the schema of ``read_change_feed``. It
    defaults to the register's feed. A store must always use the same feed, since IDs are compared.

    Roles of deleted companies are closed, and companies that have changed since their last snapshot
    are listed in ``roles_to_fetch``. The ``roles`` cursor advances once both are written.
    Returns the history with each company's ``last_update_id`` and ``pending`` flag.
    """
    if changes is None:
        changes = feed.explode_changes(landing.stream(API_PAGES))
    details = {"origin": "change feed", "cursor": store.cursors.read(ROLES.name)}
    with store.journal.run(ROLES.name, **details) as results:
        load_role_dumps(store, landing)
        new_changes = feed.filter_changes_after(
            changes, store.cursors.start_of_feed(ROLES.name)
        )
        catch_up(
            store,
            "sync_roles",
            new_changes,
            lambda batch: _ingest_changes(store, batch),
        )
        changed = store.read(ROLE_CHANGES)
        harvest_companies(
            store, landing.stream(RESPONSES), ROLES.name, changed, origin="changes"
        )
        rows_written = update_role_history(store)
        store.cursors.catch_up(ROLES.name)
        results.append(RunResult("ok", rows_written, **get_date_range(store, ROLES)))
    return with_feed_state(
        store.read(ROLE_HISTORY), changed, store.read(ROLES_TO_FETCH)
    )


def _ingest_changes(store: Store, changes: DataFrame) -> None:
    latest, metrics = materialize_measured(
        feed.get_latest_changes(changes.select(*ROLE_CHANGES.columns)),
        highest=F.max("update_id"),
    )
    valid_changes = latest.filter(F.isnotnull("org_id"))
    leave_histories_behind(store, valid_changes)
    existing = store.read_for(ROLE_CHANGES, valid_changes)
    store.merge(
        ROLE_CHANGES,
        drop_superseded(valid_changes, existing, ["org_id"], ["update_id"]),
    )
    store.cursors.note_read(ROLES.name, metrics["highest"])
