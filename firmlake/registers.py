"""Configuration for the company and workplace registers, which share load and sync logic."""

from dataclasses import dataclass, replace

from firmlake import documents, tables
from firmlake.functions.json import Field
from firmlake.sources import landing
from firmlake.tables import Table


@dataclass(frozen=True)
class Register:
    """A register's stored tables, document fields and landing tables.

    The table name is also the name of the register's cursor. ``dated_by`` is the field whose date
    range is logged, ``feed_path`` is the JSON path to the changes in a feed page, and ``is_lookup``
    is the SQL predicate that selects this register's lookups from the landed responses.
    """

    table: Table
    changes: Table
    lookups: Table
    behind: Table
    before_dumps: Table
    previous: Table
    fields: tuple[Field, ...]
    dated_by: str
    landed_dumps: Table
    landed_pages: Table
    landed_responses: Table
    feed_path: str
    is_lookup: str

    def narrowed(self, *field_names: str) -> "Register":
        """Return a copy limited to key and required fields plus ``field_names``, to parse less."""
        selected_names = {*self.table.key, *self.table.required, *field_names}
        return replace(
            self, fields=tuple(f for f in self.fields if f.name in selected_names)
        )


COMPANIES = Register(
    table=tables.ENTITIES,
    changes=tables.ENTITY_CHANGES,
    lookups=tables.ENTITY_LOOKUPS,
    behind=tables.STALE_ENTITIES,
    before_dumps=tables.ENTITIES_BEFORE_DUMPS,
    previous=tables.PREVIOUS_ENTITIES,
    fields=documents.ENTITY,
    dated_by="registered_on",
    landed_dumps=landing.ENTITY_DUMP,
    landed_pages=landing.API_PAGES,
    landed_responses=landing.RESPONSES,
    feed_path="_embedded.oppdaterteEnheter",
    is_lookup="source = 'entities'",
)

WORKPLACES = Register(
    table=tables.SUB_ENTITIES,
    changes=tables.SUB_ENTITY_CHANGES,
    lookups=tables.SUB_ENTITY_LOOKUPS,
    behind=tables.STALE_SUB_ENTITIES,
    before_dumps=tables.SUB_ENTITIES_BEFORE_DUMPS,
    previous=tables.PREVIOUS_SUB_ENTITIES,
    fields=documents.SUB_ENTITY,
    dated_by="started_on",
    landed_dumps=landing.SUB_ENTITY_DUMP,
    landed_pages=landing.SUB_ENTITY_RESPONSES,
    landed_responses=landing.SUB_ENTITY_RESPONSES,
    feed_path="_embedded.oppdaterteUnderenheter",
    is_lookup="endpoint = 'lookup'",
)
