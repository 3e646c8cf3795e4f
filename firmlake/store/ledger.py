"""Persisted validation outcomes for landed dumps, so that no dump is validated twice."""

import json
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from firmlake.store.location import Location
from firmlake.store.versions import (
    iter_complete_versions,
    read_version_note,
    write_empty_version,
)


class DumpOutcome(NamedTuple):
    """A dump's validation outcome, which applies as long as its ``receipt`` is unchanged."""

    dump_date: date
    receipt: int
    sound: bool
    documents: int | None = None


class DumpLedger:
    """The validation outcomes for one dump type, and the currently ``loaded`` dump, if any.

    ``previous`` is an earlier dump whose rows the store has a copy of, if there is one.
    ``unsettled`` is a dirty flag, set just before a table is overwritten and cleared once the write
    is recorded. If a job finds it set, the table's state is unknown and it must be overwritten again.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        state = next(
            (
                json.loads(read_version_note(version))
                for version in iter_complete_versions(folder)
            ),
            {},
        )
        self._verdicts = {
            outcome.dump_date: outcome
            for outcome in map(_read, state.get("verdicts", []))
        }
        self.loaded: DumpOutcome | None = state.get("loaded") and _read(state["loaded"])
        self.previous: DumpOutcome | None = state.get("previous") and _read(
            state["previous"]
        )
        self.unsettled: bool = state.get("unsettled", False)

    def verdict(self, dump_date: date, receipt: int) -> DumpOutcome | None:
        """Return a dump's outcome, or None if none is recorded or the dump has since changed."""
        outcome = self._verdicts.get(dump_date)
        return outcome if outcome and outcome.receipt == receipt else None

    def add(self, outcomes: Iterable[DumpOutcome]) -> None:
        """Add outcomes in memory. Call :meth:`save` to persist them."""
        self._verdicts |= {outcome.dump_date: outcome for outcome in outcomes}

    def unsettle(self) -> None:
        """Persist the dirty flag before a table overwrite, without saving other pending changes."""
        persisted = DumpLedger(self._folder)
        persisted.unsettled = True
        persisted.save(persisted._verdicts)

    def record_previous(self, dump: DumpOutcome | None) -> None:
        """Persist which dump the store has a copy of, without saving other pending changes."""
        persisted = DumpLedger(self._folder)
        persisted.previous = self.previous = dump
        persisted.save(persisted._verdicts)

    def save(self, landed_dates: Iterable[date]) -> None:
        """Persist the ledger, omitting the outcomes of dumps that are not in ``landed_dates``."""
        outcomes = [
            self._verdicts[day] for day in landed_dates if day in self._verdicts
        ]
        dumps = {"loaded": self.loaded, "previous": self.previous}
        state = {"verdicts": outcomes, **dumps, "unsettled": self.unsettled}
        write_empty_version(
            self._folder, "ledger", json.dumps(state, default=date.isoformat)
        )


def _read(fields: list) -> DumpOutcome:
    return DumpOutcome(date.fromisoformat(fields[0]), *fields[1:])
