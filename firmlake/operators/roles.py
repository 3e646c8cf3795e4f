"""Parse roles from responses and maintain one snapshot per company and day."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake import documents
from firmlake.functions.dates import utc_date, utc_midnight
from firmlake.functions.json import TEXT, Field, document_schema, parse_json
from firmlake.functions.measures import is_set
from firmlake.operators.joins import join_summary
from firmlake.operators.merge import drop_superseded, resolve_upserts
from firmlake.operators.responses import RESPONSE_ORDER, get_latest_responses
from firmlake.store.scratch import materialize
from firmlake.tables import ROLES

# Register codes for role groups and for the deputy board member role type.
BOARD = "STYR"
MANAGER = "DAGL"
AUDITOR = "REVI"
ACCOUNTANT = "REGN"
DEPUTY = "VARA"

UNKNOWN_CODE = "?"

_SNAPSHOT_ORDER = ("fetched_at", "answered", "response_id")

# Minimal schema for counting the groups and roles in a response body.
ROLES_OUTLINE_SCHEMA = "struct<rollegrupper:array<struct<roller:array<struct<>>>>>"

# Natural key that identifies a role across snapshots.
ROLE_IDENTITY = (
    "org_id",
    "role_group",
    "role_type",
    "person_name",
    "person_born_on",
    "holder_org_id",
)


def is_board_member() -> Column:
    """Whether the holder is a board member, excluding deputies."""
    return (F.col("role_group") == BOARD) & (F.col("role_type") != DEPUTY)


def is_serving() -> Column:
    """Whether the holder has not resigned."""
    return ~is_set("resigned")


def is_known_person() -> Column:
    """Whether the holder is a person identified by both a name and a birth date."""
    is_identifiable = (
        F.col("person_name").isNotNull() & F.col("person_born_on").isNotNull()
    )
    return F.col("is_person") & is_identifiable


def build_roles_body_schema(role_schema: str, fields: Iterable[Field] = ()) -> str:
    """Build the schema of a roles response body, using ``role_schema`` for each role."""
    group_schema = document_schema(
        extra={"type.kode": TEXT.leaf_type, "roller": f"array<{role_schema}>"}
    )
    return document_schema(fields, extra={"rollegrupper": f"array<{group_schema}>"})


def build_roles_schema(*fields: Field) -> str:
    """Build the full schema of a roles response body, with any extra top-level ``fields``."""
    role_schema = document_schema(
        documents.ROLE, extra={"enhet.navn": f"array<{TEXT.leaf_type}>"}
    )
    return build_roles_body_schema(role_schema, fields)


def with_role_groups(answers: DataFrame) -> DataFrame:
    """Parse ``body`` into ``roles`` and add ``readable``, unless the input is already parsed."""
    if "roles" in answers.columns:
        return answers
    return parse_json(answers, "body", roles=build_roles_schema())


def flatten_roles(answers: DataFrame) -> DataFrame:
    """Flatten responses into one typed row per role in each group, dated by UTC fetch date."""
    name_lines = (
        f"array_compact(transform(role.enhet.navn, line -> {TEXT.sql('line')}))"
    )
    name_parts = (
        "nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, '')"
    )
    derived_cols = {
        "role_group": f"coalesce(nullif({TEXT.sql('grp.type.kode')}, ''), '{UNKNOWN_CODE}')",
        "role_type": f"coalesce(nullif(role_type, ''), '{UNKNOWN_CODE}')",
        "is_person": "role.person is not null",
        "person_name": f"nullif(concat_ws(' ', {name_parts}), '')",
        "holder_name": f"if(size({name_lines}) > 0, array_join({name_lines}, ' '), null)",
    }
    return (
        with_role_groups(answers)
        .selectExpr(
            "org_id",
            *RESPONSE_ORDER,
            "posexplode(roles.rollegrupper) as (group_no, grp)",
        )
        .selectExpr("*", "posexplode(grp.roller) as (role_no, role)")
        .select(
            "*", _snapshot_date(), *(field.read("role") for field in documents.ROLE)
        )
        .withColumns({name: F.expr(sql) for name, sql in derived_cols.items()})
        .select("response_id", "group_no", "role_no", *ROLES.columns)
    )


def _snapshot_date() -> Column:
    return utc_date("fetched_at").alias("snapshot_date")


def parse_role_dumps(dumps: DataFrame) -> DataFrame:
    """Parse bulk role dumps into response rows. Malformed documents get a null ``org_id``.

    A missing timestamp defaults to midnight UTC on the dump date, so anything fetched later that
    day takes precedence. If ``doc_no`` is missing, a hash of the document is the tiebreaker.
    """
    return parse_json(dumps, "doc", roles=build_roles_schema(documents.ORG_ID)).select(
        F.coalesce("doc_no", F.xxhash64("doc")).alias("response_id"),
        documents.ORG_ID.read("roles"),
        F.coalesce("fetched_at", utc_midnight("dump_date")).alias("fetched_at"),
        F.col("doc").alias("body"),
        F.struct("roles.rollegrupper").alias("roles"),
    )


def get_snapshot_upserts(
    roles: DataFrame, roles_raw: DataFrame, answers: DataFrame, from_api: bool = True
) -> DataFrame:
    """Return the responses to upsert into the raw roles table as daily company snapshots.

    A response is a snapshot if it has a role group; one with only empty groups clears that day's
    roles. The latest per company and day is kept, unless either table already has a later version.
    Timestamp ties prefer API responses (``from_api``) over dump documents, then the higher ID.

    Documents are many times larger in memory than on disk, so they are not sorted. They are parsed
    and assigned IDs once, and deduplication runs on the key and version columns only.
    """
    snapshots = materialize(
        with_role_groups(answers)
        .filter(F.size("roles.rollegrupper") > 0)
        .select("org_id", _snapshot_date(), *RESPONSE_ORDER, "body", "roles")
        .withColumn("answered", F.lit(from_api))
        # Unlike response_id, this distinguishes duplicate deliveries of the same response.
        .withColumn("delivery_no", F.monotonically_increasing_id())
    )
    versions = snapshots.select(*ROLES.key, *_SNAPSHOT_ORDER, "delivery_no")
    # Rows older than the earliest incoming response cannot supersede any, so skip that history.
    may_supersede = F.col("fetched_at") >= versions.agg(F.min("fetched_at")).scalar()
    latest = resolve_upserts(
        roles_raw.filter(may_supersede), versions, ROLES.key, _SNAPSHOT_ORDER
    )
    stored = (
        roles.filter(may_supersede)
        .groupBy(*ROLES.key)
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    upsert_ids = drop_superseded(latest, stored, ROLES.key, RESPONSE_ORDER).select(
        "delivery_no"
    )
    # Each task builds a hash table of IDs only; the documents are streamed through the join.
    upserts = snapshots.join(
        upsert_ids.hint("shuffle_hash"), "delivery_no", "left_semi"
    )
    return upserts.drop("delivery_no")


def get_latest_roles(roles: DataFrame) -> DataFrame:
    """Return each company's latest snapshot. Dates vary because a harvest spans several days."""
    latest_dates = roles.groupBy("org_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return roles.join(latest_dates, list(ROLES.key), "left_semi")


def role_history(roles: DataFrame, roles_raw: DataFrame | None = None) -> DataFrame:
    """Convert snapshots into validity intervals, one per role and run of consecutive snapshots.

    ``valid_to`` is the date of the company's next snapshot without the role, or null if still held.
    ``roles_raw`` supplies the empty snapshots, which close all open intervals.
    Each role's dates are aggregated into an array before joining to its company's snapshot dates.
    Row size is therefore bounded by the number of dates regardless of company size, and no task
    builds a hash table of all of a company's role rows.
    """
    dates = roles.select(*ROLES.key)
    if roles_raw is not None:
        dates = dates.unionByName(roles_raw.select(*ROLES.key))
    date_set = F.collect_set("snapshot_date")
    company_dates = dates.distinct().groupBy("org_id").agg(date_set.alias("calendar"))
    # Repartition first, or each task would sort an entire input split of highly compressed files.
    role_rows = roles.select(*ROLE_IDENTITY, "snapshot_date").repartition(
        *ROLE_IDENTITY
    )
    role_dates = role_rows.groupBy(*ROLE_IDENTITY).agg(date_set.alias("seen"))

    # A date appears twice in a role's timeline if that snapshot contains the role, otherwise once.
    is_present = "day <=> get(timeline, i + 1)"
    was_present = "coalesce(get(timeline, i - 1) = get(timeline, i - 2), false)"
    return (
        join_summary(role_dates, company_dates, ["org_id"])
        .withColumn("timeline", F.sort_array(F.concat("calendar", "seen")))
        .selectExpr(
            *ROLE_IDENTITY,
            f"filter(timeline, (day, i) -> {is_present} and not {was_present}) as valid_from",
            f"filter(timeline, (day, i) -> {was_present} and not {is_present}) as valid_to",
        )
        .select(*ROLE_IDENTITY, F.inline(F.arrays_zip("valid_from", "valid_to")))
    )


def summarize_role_responses(sample: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the groups and roles in each sampled company's latest response, omitting names.

    Person and entity roles are identified by key presence, so a role can count as both or neither.
    """
    schema = build_roles_body_schema("struct<person:variant,enhet:variant>")
    birth_date = "try_variant_get(r.person, '$.fodselsdato', 'string')"
    arrays_to_count = {
        "group_count": "groups",
        "role_count": "roles",
        "person_roles": "array_compact(roles.person)",
        "entity_roles": "array_compact(roles.enhet)",
        "with_birth_date": f"filter(roles, r -> {birth_date} <> '')",
    }
    codes = (
        f"transform(groups, g -> coalesce({TEXT.sql('g.type.kode')}, '{UNKNOWN_CODE}'))"
    )
    return (
        parse_json(
            get_latest_responses(sample, responses, "roles"), "body", answer=schema
        )
        .withColumn("groups", F.col("answer.rollegrupper"))
        .withColumn("roles", F.flatten(F.array_compact("groups.roller")))
        .selectExpr(
            "org_id",
            "stratum",
            "coalesce(array_size(groups), 0) > 0 as found",
            *(
                f"coalesce(array_size({sql}), 0) as {name}"
                for name, sql in arrays_to_count.items()
            ),
            f"concat_ws(',', sort_array({codes})) as group_codes",
        )
    )
