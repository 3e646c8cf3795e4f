"""The journal of job runs.

Entries are small JSON files written without a Spark job, so a run can still be marked failed or
aborted after all executors are lost. A run whose JVM is killed outright stays ``running``.
"""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from firmlake.store.location import Location
from firmlake.tables import RUNS

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """A run's status and metrics. ``min_date`` and ``max_date`` give its source's date range."""

    status: str = "ok"
    rows_written: int | None = 0
    error_count: int | None = 0
    min_date: date | None = None
    max_date: date | None = None
    details: dict = field(default_factory=dict)


class Journal:
    """A run log stored as one start file and one end file per job."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._spans = folder / "_spans"

    @contextmanager
    def run(self, source: str, **details) -> Iterator[list[RunResult]]:
        """Log a run as running on entry, and log the results appended to the yielded list on exit.

        A job that loads several inputs appends one result per input, each logged as a separate run.
        An exception is logged as failed, an interrupt or exit as aborted, and both are re-raised.
        """
        run_id = time.time_ns() // 1000
        started_at = datetime.now(UTC)

        def write_event(event: str, results: list[RunResult]) -> None:
            finished_at = datetime.now(UTC) if event == "end" else None
            common = {
                "source": source,
                "started_at": started_at,
                "finished_at": finished_at,
            }
            lines = []
            for offset, result in enumerate(results):
                details_json = _to_json({**details, **result.details})
                entry = {
                    **common,
                    **asdict(result),
                    "run_id": run_id + offset,
                    "details": details_json,
                }
                lines.append(_to_json(entry) + "\n")
                _log.info(
                    "%s %s: rows=%s %s",
                    source,
                    result.status,
                    result.rows_written,
                    details_json,
                )
            self._folder.add_file(f"{run_id}-{event}.json", "".join(lines))

        write_event(
            "start", [RunResult("running", rows_written=None, error_count=None)]
        )
        results: list[RunResult] = []
        try:
            yield results
        except BaseException as error:
            try:
                write_event("end", [_build_failure_result(error)])
            except Exception:
                _log.warning("could not log the end of run %s", run_id)
            raise
        write_event("end", results or [RunResult()])
        dated_runs = [
            run
            for run in results
            if run.status == "ok" and run.min_date and run.max_date
        ]
        if dated_runs:
            (self._spans / source).add_file(
                f"{run_id}_{dated_runs[-1].min_date}_{dated_runs[-1].max_date}"
            )

    def last_span(self, source: str) -> tuple[date, ...] | None:
        """Return the date range last logged by a successful run of a source. Runs no Spark job."""
        markers = (self._spans / source).names()
        return (
            tuple(map(date.fromisoformat, markers[-1].split("_")[1:]))
            if markers
            else None
        )

    def entries(self) -> DataFrame | None:
        """Return all entries with the runs table schema, or None if no job has run."""
        if not self._folder.exists():
            return None
        return self._folder.spark.read.schema(RUNS.schema).json(self._folder.path)


def _build_failure_result(error: BaseException) -> RunResult:
    if not isinstance(error, Exception):
        return RunResult("aborted")
    return RunResult(
        "failed", error_count=1, details={"error": f"{type(error).__name__}: {error}"}
    )


def _to_json(values: dict) -> str:
    return json.dumps(values, ensure_ascii=False, default=lambda dt: dt.isoformat())
