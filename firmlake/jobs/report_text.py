"""Backfill the accounts history from filed annual reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.jobs.common import get_date_range
from firmlake.operators.frames import empty_frame
from firmlake.operators.report_text import (
    PAGE_KEY,
    get_latest_pages,
    extract_page_readings,
    build_statements,
)
from firmlake.store.journal import RunResult
from firmlake.store.scratch import materialize, scratch_scope
from firmlake.store.store import Store
from firmlake.tables import ACCOUNTS


@scratch_scope()
def extend_accounts_from_reports(store: Store, pages: DataFrame) -> DataFrame:
    """Publish and return the figures extracted from ``pages`` and backfill the accounts history.

    Only missing years are inserted, flagged ``from_report``. They are overwritten when the accounts
    source delivers the same year, since its statements are exact. The run logs the number of pages
    with no extracted figures so that unsupported layouts are visible.
    """
    with store.journal.run("accounts", origin="filed reports") as results:
        readings = materialize(extract_page_readings(get_latest_pages(pages)))
        figures = store.outputs.publish(
            "report_figures", build_statements(readings)
        ).rows
        inserts = figures.withColumn("from_report", F.lit(True)).join(
            store.read(ACCOUNTS), list(ACCOUNTS.key), "left_anti"
        )
        df = empty_frame(store.spark, ACCOUNTS.columns).unionByName(
            inserts, allowMissingColumns=True
        )
        rows_written = store.merge(ACCOUNTS, df)
        unparsed = (
            pages.select(*PAGE_KEY)
            .distinct()
            .join(readings, list(PAGE_KEY), "left_anti")
        )
        date_range = get_date_range(store, ACCOUNTS)
        details = {"pages_without_figures": unparsed.count()}
        results.append(RunResult("ok", rows_written, **date_range, details=details))
    return figures
