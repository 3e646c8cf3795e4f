"""Table definitions for the store: schemas, keys and static reference data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from firmlake import documents
from firmlake.functions.balance import flag_balance
from firmlake.functions.json import column_types


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, merge key and partitioning of a stored table.

    A merge replaces all rows with a matching ``key``. If ``unique`` is false, a key can have
    multiple rows, such as a company's roles on one date. The key and ``required`` columns are
    non-nullable. Files are partitioned by ``dated_by`` (a date column in the key) if it is set,
    and also by a hash of ``org_id`` if ``by_company`` is true.
    ``derive`` computes the derived columns for every row that is written or imported.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: bool = True
    dated_by: str | None = None
    by_company: bool = False
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


# Provenance columns that record which dump and change feed updates produced a register row.
_LOOKUP_COLUMNS = {"raw": "string", "fetched_at": "timestamp", "response_id": "bigint"}
_PROVENANCE_COLUMNS = {
    **_LOOKUP_COLUMNS,
    "dump_date": "date",
    "last_update_id": "bigint",
    "deleted": "boolean",
    "deleted_on": "date",
}

ENTITIES = Table(
    "entities",
    {**column_types(documents.ENTITY), **_PROVENANCE_COLUMNS},
    key=("org_id",),
    required=("name", "legal_form"),
    by_company=True,
)

SUB_ENTITIES = Table(
    "sub_entities",
    {**column_types(documents.SUB_ENTITY), **_PROVENANCE_COLUMNS},
    key=("org_id",),
    by_company=True,
)

# Register snapshots from before the first dump, used for rollback if every dump proves invalid.
ENTITIES_BEFORE_DUMPS = replace(
    ENTITIES, name="entities_before_dumps", by_company=False
)
SUB_ENTITIES_BEFORE_DUMPS = replace(
    SUB_ENTITIES, name="sub_entities_before_dumps", by_company=False
)

# Register snapshots as of the previous dump, retained because that dump's files may be archived.
PREVIOUS_ENTITIES = replace(ENTITIES_BEFORE_DUMPS, name="previous_entities")
PREVIOUS_SUB_ENTITIES = replace(SUB_ENTITIES_BEFORE_DUMPS, name="previous_sub_entities")

# Register snapshot as of the last change report.
REPORTED_ENTITIES = Table(
    "reported_entities",
    {**column_types(documents.ENTITY), "deleted": "boolean"},
    key=("org_id",),
)

# Compacted change feed: the changes that determine each company's row and its latest valid lookup.
ENTITY_CHANGES = Table(
    "entity_changes",
    column_types(documents.CHANGE),
    key=("org_id",),
    unique=False,
    by_company=True,
)
SUB_ENTITY_CHANGES = replace(ENTITY_CHANGES, name="sub_entity_changes")
ENTITY_LOOKUPS = Table(
    "entity_lookups",
    {**column_types(documents.ENTITY), **_LOOKUP_COLUMNS},
    key=("org_id",),
    by_company=True,
)
SUB_ENTITY_LOOKUPS = Table(
    "sub_entity_lookups",
    {**column_types(documents.SUB_ENTITY), **_LOOKUP_COLUMNS},
    key=("org_id",),
    by_company=True,
)

# Companies and workplaces with a change or lookup that may not have been applied to their row yet.
STALE_ENTITIES = Table("entities_behind", {"org_id": "string"}, key=("org_id",))
STALE_SUB_ENTITIES = replace(STALE_ENTITIES, name="sub_entities_behind")

# Companies with filed accounts that have not been fetched yet.
ACCOUNTS_TO_FETCH = Table(
    "accounts_to_fetch", {"org_id": "string", "year_after": "int"}, key=("org_id",)
)

# Sources that are fetched per company, and the landing schema for their responses.
HARVESTED_SOURCES = ("accounts", "roles", "filing_years")
RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "source": "string",
    "org_id": "string",
    "run_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
    "transport_error": "string",
}

# Per-source staging tables that hold landed responses until their company is due for processing.
INBOXES = {
    source: Table(
        f"{source}_inbox",
        RESPONSE_COLUMNS,
        key=("org_id", "response_id"),
        unique=False,
        by_company=True,
    )
    for source in HARVESTED_SOURCES
}

SAMPLE = Table(
    "sample",
    {
        "org_id": "string",
        "stratum": "string",
        "rule": "string",
        "selected_at": "timestamp",
    },
    key=("org_id",),
    required=("stratum", "rule", "selected_at"),
)

FETCH_STATUS = Table(
    "fetch_status",
    {
        "org_id": "string",
        "source": "string",
        "status": "string",
        "http_status": "int",
        "failures": "int",
        "permanent": "boolean",
        "error": "string",
        "last_attempt_at": "timestamp",
        "last_ok_at": "timestamp",
    },
    key=("org_id", "source"),
    required=("status", "failures", "permanent", "last_attempt_at"),
    by_company=True,
)

ACCOUNTS = Table(
    "accounts",
    {
        "org_id": "string",
        "fiscal_year": "int",
        **column_types(documents.STATEMENT),
        "fetched_at": "timestamp",
        "response_id": "bigint",
        "item_no": "int",
        "raw": "string",
        "from_report": "boolean",
        "balance_gap": "double",
        "balance_flag": "boolean",
    },
    key=("org_id", "fiscal_year", "accounts_type"),
    required=("fetched_at",),
    by_company=True,
    derive=flag_balance,
)

ROLES = Table(
    "roles",
    {
        "org_id": "string",
        "snapshot_date": "date",
        "role_group": "string",
        "role_type": "string",
        "position": "int",
        "is_person": "boolean",
        "person_name": "string",
        "person_born_on": "date",
        "person_deceased": "boolean",
        "holder_org_id": "string",
        "holder_name": "string",
        "resigned": "boolean",
        "fetched_at": "timestamp",
    },
    key=("org_id", "snapshot_date"),
    required=("role_group", "role_type", "is_person", "fetched_at"),
    unique=False,
    dated_by="snapshot_date",
    by_company=True,
)

# The raw document for each snapshot, from either an API response (``answered``) or a dump.
ROLES_RAW = Table(
    "roles_raw",
    {
        "org_id": "string",
        "snapshot_date": "date",
        "fetched_at": "timestamp",
        "answered": "boolean",
        "response_id": "bigint",
        "body": "string",
    },
    key=("org_id", "snapshot_date"),
    required=("fetched_at", "body"),
    dated_by="snapshot_date",
    by_company=True,
)

ROLE_HISTORY = Table(
    "role_history",
    {
        "org_id": "string",
        "role_group": "string",
        "role_type": "string",
        "person_name": "string",
        "person_born_on": "date",
        "holder_org_id": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("org_id",),
    required=("role_group", "role_type", "valid_from"),
    unique=False,
    by_company=True,
)

# The latest change per company in the feed that drives role updates.
ROLE_CHANGES = Table(
    "role_changes", ENTITY_CHANGES.columns, key=("org_id",), by_company=True
)

# Companies with a snapshot or change that has not been applied to their role history yet.
STALE_ROLE_HISTORIES = replace(STALE_ENTITIES, name="role_histories_behind")

# Companies that have changed since their latest roles snapshot.
ROLES_TO_FETCH = Table(
    "roles_to_fetch",
    {
        "org_id": "string",
        "update_id": "bigint",
        "changed_at": "timestamp",
        "last_snapshot_at": "timestamp",
    },
    key=("org_id",),
    required=("update_id",),
)

FILING_YEARS = Table(
    "filing_years",
    {"org_id": "string", "fiscal_year": "int", "fetched_at": "timestamp"},
    key=("org_id",),
    required=("fiscal_year", "fetched_at"),
    unique=False,
    by_company=True,
)

FX_RATES = Table(
    "fx_rates",
    {
        "currency": "string",
        "rate_date": "date",
        "rate": "double",
        "fetched_at": "timestamp",
    },
    key=("currency", "rate_date"),
    required=("rate", "fetched_at"),
)

ISSUERS = Table(
    "issuers",
    {
        "ticker": "string",
        "issuer_name": "string",
        "org_id": "string",
        "verified": "boolean",
    },
    key=("ticker",),
    required=("issuer_name", "verified"),
)

SHARE_PRICES = Table(
    "share_prices",
    {
        "ticker": "string",
        "trade_date": "date",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "volume": "bigint",
    },
    key=("ticker", "trade_date"),
    required=("close",),
)

# Bitmaps of the update ids already counted: one bit per id, in blocks of 64.
CHANGE_BITMAPS = Table(
    "change_bitmaps",
    {
        "week": "date",
        "change_date": "date",
        "change_type": "string",
        "block": "bigint",
        "ids": "bigint",
    },
    key=("week", "change_date", "change_type", "block"),
    required=("ids",),
    dated_by="week",
)

CHANGE_COUNTS = Table(
    "change_counts",
    {"change_date": "date", "change_type": "string", "changes": "bigint"},
    key=("change_date", "change_type"),
    required=("changes",),
)

RUNS = Table(
    "runs",
    {
        "run_id": "bigint",
        "source": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "rows_written": "bigint",
        "error_count": "bigint",
        "min_date": "date",
        "max_date": "date",
        "details": "string",
    },
    key=("run_id",),
    required=("source", "started_at", "status"),
)

SOURCES = Table(
    "sources",
    dict.fromkeys(
        ("source", "name", "description", "licence", "url", "attribution"), "string"
    ),
    key=("source",),
    required=("name", "description", "licence"),
)

COUNTIES = Table(
    "counties",
    {"county_code": "string", "name": "string"},
    key=("county_code",),
    required=("name",),
)

ALL_TABLES = (
    ENTITIES,
    SUB_ENTITIES,
    ENTITY_CHANGES,
    SUB_ENTITY_CHANGES,
    ENTITY_LOOKUPS,
    SUB_ENTITY_LOOKUPS,
    STALE_ENTITIES,
    STALE_SUB_ENTITIES,
    ENTITIES_BEFORE_DUMPS,
    SUB_ENTITIES_BEFORE_DUMPS,
    PREVIOUS_ENTITIES,
    PREVIOUS_SUB_ENTITIES,
    REPORTED_ENTITIES,
    ACCOUNTS_TO_FETCH,
    *INBOXES.values(),
    SAMPLE,
    FETCH_STATUS,
    ACCOUNTS,
    ROLES,
    ROLES_RAW,
    ROLE_HISTORY,
    ROLE_CHANGES,
    STALE_ROLE_HISTORIES,
    ROLES_TO_FETCH,
    FILING_YEARS,
    FX_RATES,
    ISSUERS,
    SHARE_PRICES,
    CHANGE_BITMAPS,
    CHANGE_COUNTS,
    RUNS,
    SOURCES,
    COUNTIES,
)

# Each source is loaded into the table of the same name.
SOURCE_TABLES = {
    table.name: table
    for table in (ENTITIES, SAMPLE, ACCOUNTS, ROLES, FILING_YEARS, FX_RATES)
}

# Publisher URLs and the attribution required for any derived work.
REGISTER_ATTRIBUTION = (
    "https://data.brreg.no",
    "Contains data under the Norwegian Licence for Open Government Data (NLOD), "
    "made available by the Brønnøysund Register Centre.",
)
BANK_ATTRIBUTION = ("https://data.norges-bank.no", "Source: Norges Bank.")

# Seed rows for the sources table.
SOURCE_CATALOG = tuple(
    (
        *source,
        *(BANK_ATTRIBUTION if source[0] == FX_RATES.name else REGISTER_ATTRIBUTION),
    )
    for source in (
        (
            "entities",
            "Company register",
            "Every company, from the nightly dump",
            "NLOD 2.0",
        ),
        (
            "sample",
            "Harvest sample",
            "The companies that are fetched one by one",
            "NLOD 2.0",
        ),
        (
            "accounts",
            "Annual accounts",
            "Key figures, accumulated year by year",
            "NLOD",
        ),
        (
            "roles",
            "Roles",
            "Boards, managers and auditors, as dated snapshots",
            "NLOD 2.0",
        ),
        (
            "filing_years",
            "Filed annual reports",
            "The years with a report in the archive",
            "NLOD",
        ),
        (
            "fx_rates",
            "Exchange rates",
            "Daily middle rates in NOK",
            "Free use with attribution",
        ),
    )
)

# Norway's official county numbers, which are the first two digits of a municipality number.
COUNTY_NAMES = {
    "03": "Oslo",
    "11": "Rogaland",
    "15": "Møre og Romsdal",
    "18": "Nordland",
    "21": "Svalbard",
    "22": "Jan Mayen",
    "31": "Østfold",
    "32": "Akershus",
    "33": "Buskerud",
    "34": "Innlandet",
    "39": "Vestfold",
    "40": "Telemark",
    "42": "Agder",
    "46": "Vestland",
    "50": "Trøndelag",
    "55": "Troms",
    "56": "Finnmark",
}
