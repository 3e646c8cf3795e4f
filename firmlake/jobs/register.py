"""Load a register from full dumps.

The result depends only on which dumps have landed, not on arrival or load order: the register holds
the latest complete, valid dump, or its pre-dump contents if there is none.
"""

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firmlake.jobs.sync import replace_register, sync_register
from firmlake.operators.entities import (
    count_flat_dump_violations,
    flatten_entities,
    link_workplaces,
    drop_deleted_entities,
)
from firmlake.operators.feed import build_synced_view
from firmlake.operators.frames import literal_frame
from firmlake.registers import COMPANIES, WORKPLACES, Register
from firmlake.sources.deliveries import Delivery
from firmlake.sources.landing import Landing
from firmlake.store.journal import RunResult
from firmlake.store.ledger import DumpLedger, DumpOutcome
from firmlake.store.scratch import materialize, scratch_scope
from firmlake.store.store import Store
from firmlake.tables import ENTITIES

_log = logging.getLogger(__name__)

_DUMP_STATE_COLUMNS = {
    "register": "string",
    "dump_date": "date",
    "state": "string",
    "documents": "bigint",
}


@scratch_scope()
def load_register(
    store: Store,
    landing: Landing,
    now: datetime,
    register: Register = COMPANIES,
    reload: bool = False,
) -> None:
    """Overwrite the register with the latest valid dump and log one run per new dump.

    A dump is not read until it is complete. It is rejected entirely if it has a duplicate company,
    a missing required field, no documents or a document count that differs from its manifest. Since
    each valid dump supersedes the last, all are validated in one pass and the latest is written.

    A dump is revalidated if more data lands for it. If the loaded dump then fails, the register is
    rolled back to the latest valid dump that is still in the landing zone or was loaded immediately
    before, and the run logs the failed dump's date as ``withdrawn``. If nothing has changed,
    nothing is written or logged.
    """
    ledger = store.ledger(register.landed_dumps)
    deliveries, read_dumps = landing.landed_dumps(register.landed_dumps)
    new_dumps = {
        dump.dump_date: dump
        for dump in deliveries
        if dump.complete
        and (reload or not ledger.verdict(dump.dump_date, dump.receipt))
    }
    for dump in deliveries:
        if not dump.complete:
            _log.warning(
                "the dump of %s is not known to be complete, and waits", dump.dump_date
            )
    if ledger.previous and ledger.previous not in _get_valid_dumps(ledger, deliveries):
        ledger.record_previous(None)
    if (
        not new_dumps
        and not ledger.unsettled
        and _get_latest_valid_dump(ledger, deliveries) == ledger.loaded
    ):
        return

    with store.journal.run(
        register.table.name, origin=register.landed_dumps.name
    ) as results:
        if new_dumps:
            flattened = materialize(
                flatten_entities(read_dumps(new_dumps), register.fields)
            )
            audits = {
                a.dump_date: a
                for a in count_flat_dump_violations(flattened, register).collect()
            }
            for dump_date, dump in new_dumps.items():
                result = _build_dump_result(audits.get(dump_date), dump)
                results.append(result)
                is_valid = result.status == "ok"
                ledger.add(
                    [
                        DumpOutcome(
                            dump_date,
                            dump.receipt,
                            is_valid,
                            result.details["documents"],
                        )
                    ]
                )

        loaded = ledger.loaded
        target = _get_latest_valid_dump(ledger, deliveries)
        is_new = target is not None and target.dump_date in new_dumps
        if is_new or target != loaded or ledger.unsettled:
            if target is None:
                df = _read_pre_dump_rows(store, register)
            elif is_new:
                df = _add_load_metadata(
                    flattened.filter(F.col("dump_date") == target.dump_date), now
                )
            elif target == ledger.previous:
                df = store.read(register.previous)
            else:
                df = _add_load_metadata(
                    flatten_entities(read_dumps([target.dump_date]), register.fields),
                    now,
                )
            is_superseded = loaded != target and loaded in _get_valid_dumps(
                ledger, deliveries
            )
            if is_superseded and not ledger.unsettled:
                _back_up_register(store, ledger, register)
            rows_written = _overwrite_register(store, ledger, target, df, register)
            details = {"dump_date": target and target.dump_date}
            if loaded and (target is None or target.dump_date < loaded.dump_date):
                details["withdrawn"] = loaded.dump_date
            if not is_new or "withdrawn" in details:
                results.append(RunResult("ok", rows_written, details=details))
    ledger.save(dump.dump_date for dump in deliveries)


def get_latest_valid_dump_date(audits: Iterable[Row]) -> date | None:
    """Return the date of the latest valid dump, or None if every dump is rejected."""
    return max((audit.dump_date for audit in audits if audit.sound), default=None)


def get_dump_states(store: Store, landing: Landing) -> DataFrame:
    """Return each landed dump's state and, if read, its ``documents`` count, for both registers.

    A dump is ``landing`` until it is complete, ``unchecked`` until the next load, and then
    ``rejected``, ``loaded`` or ``superseded`` (valid but not the latest).
    """
    rows = []
    for register in (COMPANIES, WORKPLACES):
        ledger = store.ledger(register.landed_dumps)
        for dump in landing.landed_dumps(register.landed_dumps).deliveries:
            outcome = ledger.verdict(dump.dump_date, dump.receipt)
            if not dump.complete:
                state = "landing"
            elif outcome is None:
                state = "unchecked"
            elif not outcome.sound:
                state = "rejected"
            else:
                state = "loaded" if outcome == ledger.loaded else "superseded"
            document_count = outcome and outcome.documents
            rows.append(
                (register.table.name, str(dump.dump_date), state, document_count)
            )
    return literal_frame(store.spark, rows, _DUMP_STATE_COLUMNS)


def load_sub_entities(store: Store, landing: Landing, now: datetime) -> DataFrame:
    """Load the workplaces and apply their change feed, then publish and return them.

    Each row includes the parent company's name. Deleted workplaces are retained as soft deletes.
    """
    load_register(store, landing, now, WORKPLACES)
    sync_register(store, landing, WORKPLACES)
    workplaces = build_synced_view(store.read(WORKPLACES.table), WORKPLACES)
    linked = link_workplaces(workplaces, drop_deleted_entities(store.read(ENTITIES)))
    change_cols = ["last_update_id", "deleted", "deleted_on"]
    reordered = linked.select(*linked.drop(*change_cols).columns, *change_cols)
    return store.outputs.publish("workplaces", reordered).rows


def _get_valid_dumps(
    ledger: DumpLedger, deliveries: list[Delivery]
) -> list[DumpOutcome]:
    """Return the valid dumps available, including stored ones no longer in the landing zone."""
    outcomes = [
        ledger.verdict(dump.dump_date, dump.receipt)
        for dump in deliveries
        if dump.complete
    ]
    landed_dates = {dump.dump_date for dump in deliveries}
    stored_dumps = ledger.previous, None if ledger.unsettled else ledger.loaded
    outcomes += [
        dump for dump in stored_dumps if dump and dump.dump_date not in landed_dates
    ]
    return [outcome for outcome in outcomes if outcome and outcome.sound]


def _get_latest_valid_dump(
    ledger: DumpLedger, deliveries: list[Delivery]
) -> DumpOutcome | None:
    """Return the latest valid dump, or None if there is none."""
    return max(_get_valid_dumps(ledger, deliveries), default=None)


def _back_up_register(store: Store, ledger: DumpLedger, register: Register) -> None:
    """Back up the register.

    The ledger's backup entry is cleared first so an interruption cannot mislabel the backup.
    """
    ledger.record_previous(None)
    store.replace(register.previous, store.read(register.table))
    ledger.record_previous(ledger.loaded)


def _overwrite_register(
    store: Store,
    ledger: DumpLedger,
    dump: DumpOutcome | None,
    df: DataFrame,
    register: Register,
) -> int:
    """Overwrite the register with a dump's rows or with its pre-dump contents."""
    table = register.table
    is_first_load = ledger.loaded is None and not ledger.unsettled
    if is_first_load and store.is_written(table) and not store.is_adopted(table):
        store.replace(register.before_dumps, store.read(table))
    ledger.unsettle()
    rows_written = replace_register(store, df, dump and dump.dump_date, register)
    ledger.loaded, ledger.unsettled = dump, False
    return rows_written


def _read_pre_dump_rows(store: Store, register: Register) -> DataFrame:
    if store.is_written(register.before_dumps):
        return store.read(register.before_dumps)
    return store.read_adopted(register.table)


def _add_load_metadata(documents: DataFrame, now: datetime) -> DataFrame:
    return documents.withColumns(
        {
            "raw": F.col("doc"),
            "fetched_at": F.lit(now),
            "response_id": F.lit(None).cast("bigint"),
            "last_update_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
            "deleted_on": F.lit(None).cast("date"),
        }
    )


def _build_dump_result(audit: Row | None, dump: Delivery) -> RunResult:
    """Build the run result for a dump's validation. ``audit`` is None for an empty dump."""
    if audit is None:
        details = {"dump_date": dump.dump_date, "documents": 0}
        return RunResult("failed", 0, dump.documents or 1, details=details)
    details = audit.asDict()
    date_range = {
        "min_date": details.pop("min_date"),
        "max_date": details.pop("max_date"),
    }
    missing_count = sum(
        count for name, count in details.items() if name.startswith("missing_")
    )
    count_mismatch = 0
    if dump.documents is not None:
        details["promised_documents"] = dump.documents
        count_mismatch = abs(dump.documents - audit.documents)
    if details.pop("sound") and not count_mismatch:
        return RunResult("ok", audit.documents, **date_range, details=details)
    error_count = missing_count + audit.surplus_rows + count_mismatch
    return RunResult("failed", 0, error_count, **date_range, details=details)
