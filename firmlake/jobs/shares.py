"""Load listed shares, their issuers and their daily prices."""

from pyspark.sql import DataFrame

from firmlake.jobs.common import get_date_range, run_concurrently
from firmlake.operators.entities import drop_deleted_entities
from firmlake.operators.linking import resolve_issuer_links
from firmlake.operators.merge import get_changed_rows
from firmlake.operators.prices import prices_to_long
from firmlake.store.journal import RunResult
from firmlake.store.store import Store
from firmlake.tables import ENTITIES, ISSUERS, SHARE_PRICES, Table


def load_shares(store: Store, quotes: DataFrame, verified_links: DataFrame) -> None:
    """Upsert the issuers, with their trusted company links, and the share prices, and log the run.

    Each download covers only the last couple of years and mostly overlaps the previous one, so only
    new and changed rows are written. Older dates and delisted shares are retained.
    """

    def upsert(table: Table, df: DataFrame) -> int:
        return store.merge(table, get_changed_rows(store.read(table), df, table.key))

    with store.journal.run(SHARE_PRICES.name) as results:
        entities = drop_deleted_entities(store.read(ENTITIES))
        _, rows_written = run_concurrently(
            store.spark,
            lambda: upsert(
                ISSUERS, resolve_issuer_links(quotes, entities, verified_links)
            ),
            lambda: upsert(SHARE_PRICES, prices_to_long(quotes)),
        )
        date_range = get_date_range(store, SHARE_PRICES)
        results.append(RunResult("ok", rows_written, **date_range))
