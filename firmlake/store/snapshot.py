"""A point-in-time snapshot of the tables that reports read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmlake import tables
from firmlake.operators.entities import drop_deleted_entities
from firmlake.store.store import Store


@dataclass(frozen=True)
class Snapshot:
    """A snapshot of a store's tables, isolated from concurrent loads."""

    entities: DataFrame
    sample: DataFrame
    accounts: DataFrame
    roles: DataFrame
    filing_years: DataFrame
    fx_rates: DataFrame
    fetch_status: DataFrame
    runs: DataFrame

    @classmethod
    def of(cls, store: Store) -> "Snapshot":
        """Capture the current state of the store, excluding deleted companies."""
        sources = {
            name: store.read(table) for name, table in tables.SOURCE_TABLES.items()
        }
        sources["entities"] = drop_deleted_entities(sources["entities"])
        return cls(
            **sources, fetch_status=store.read(tables.FETCH_STATUS), runs=store.runs()
        )

    @property
    def by_source(self) -> dict[str, DataFrame]:
        """The table populated by each source, keyed by source name."""
        return {source: getattr(self, source) for source in tables.SOURCE_TABLES}
