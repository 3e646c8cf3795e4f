"""Read the register's change feed and apply it as incremental updates.

The feed only reports that a company changed. The new values come from a lookup of the company's
document, which is stored with the other responses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake import documents
from firmlake.functions.dates import utc_date
from firmlake.functions.json import document_schema, parse_json
from firmlake.functions.measures import is_set
from firmlake.operators.entities import DISTRESS_FLAGS, flatten_entities
from firmlake.operators.merge import latest_per_key
from firmlake.operators.responses import RESPONSE_ORDER, is_successful
from firmlake.registers import COMPANIES, Register

# The feed's change type for a company that was deleted from the register.
DELETION = "Sletting"


def explode_changes(pages: DataFrame, register: Register = COMPANIES) -> DataFrame:
    """Explode parseable feed pages to one row per change. Keeps duplicates; supports streaming."""
    changes_schema = f"array<{document_schema(documents.CHANGE)}>"
    bodies = pages.filter(F.col("endpoint") == "changes").select("body")
    return (
        parse_json(
            bodies,
            "body",
            page=document_schema(extra={register.feed_path: changes_schema}),
        )
        .select(F.explode(f"page.{register.feed_path}").alias("change"))
        .select(*(field.read("change") for field in documents.CHANGE))
        .filter(F.col("update_id").isNotNull())
    )


def read_change_feed(pages: DataFrame, register: Register = COMPANIES) -> DataFrame:
    """Return one row per change, deduplicated across redelivered pages and overlapping polls."""
    return explode_changes(pages, register).distinct()


def filter_changes_after(changes: DataFrame, cursor: int | None) -> DataFrame:
    """Return the changes with an id greater than ``cursor``, or all changes if it is None."""
    return changes if cursor is None else changes.filter(F.col("update_id") > cursor)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each company's highest-id change, which alone determines whether it is deleted."""
    return latest_per_key(changes, ["org_id"], ["update_id"])


def get_latest_change_candidates(changes: DataFrame) -> DataFrame:
    """Return the changes that could be a company's latest after dropping those before some date.

    A dump supersedes the changes before its date, but never a change without a timestamp. Ids
    increase over time, so a company has only one or two candidates however often it changes.
    """
    dated = changes.withColumn("day", utc_date("changed_at"))
    latest_first_window = Window.partitionBy("org_id").orderBy(
        F.desc_nulls_first("day")
    )
    return (
        latest_per_key(dated, ["org_id", "day"], ["update_id"])
        .withColumn("highest", F.max("update_id").over(latest_first_window))
        .filter("update_id = highest")
        .select(*changes.columns)
    )


def get_valid_lookups(
    responses: DataFrame, register: Register = COMPANIES, keep_raw: bool = True
) -> DataFrame:
    """Return lookups with all required fields and the requested ``org_id``. Supports streaming."""
    lookups = (
        responses.filter(register.is_lookup)
        .filter(is_successful())
        .filter("http_status = 200")
    )
    lookup_docs = lookups.selectExpr(
        "org_id as asked_for", "body as doc", *RESPONSE_ORDER
    )
    raw_columns = [F.col("doc").alias("raw")] if keep_raw else []
    return (
        flatten_entities(lookup_docs, register.fields)
        .filter(F.col("org_id") == F.col("asked_for"))
        .dropna(subset=["org_id", *register.table.required])
        .select(
            *(field.name for field in register.fields), *raw_columns, *RESPONSE_ORDER
        )
    )


def get_latest_lookups(
    responses: DataFrame, register: Register = COMPANIES, keep_raw: bool = True
) -> DataFrame:
    """Return the latest row of :func:`get_valid_lookups` for each company."""
    return latest_per_key(
        get_valid_lookups(responses, register, keep_raw), ["org_id"], RESPONSE_ORDER
    )


def union_feed_events(changes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Union changes and lookups into rows with a ``change`` or a ``lookup``. Supports streaming."""
    change_events = changes.select("org_id", F.struct("*").alias("change"))
    lookup_events = lookups.select("org_id", F.struct("*").alias("lookup"))
    return change_events.unionByName(lookup_events, allowMissingColumns=True)


def compact_feed_events(events: DataFrame) -> DataFrame:
    """Reduce :func:`union_feed_events` to each company's latest lookup and last change per day."""
    lookup_order = F.struct(*(f"lookup.{name}" for name in RESPONSE_ORDER))
    return events.groupBy("org_id", utc_date("change.changed_at").alias("day")).agg(
        F.max_by("change", "change.update_id").alias("change"),
        F.max_by("lookup", F.when(F.isnotnull("lookup"), lookup_order)).alias("lookup"),
    )


def lookups_due(changes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Filter the latest ``changes`` to those with no subsequent lookup. Deletions need none."""
    lookup_times = lookups.select("org_id", F.col("fetched_at").alias("last_lookup_at"))
    return (
        changes.filter(
            F.isnotnull("org_id") & ~F.col("change_type").eqNullSafe(DELETION)
        )
        .join(lookup_times, "org_id", "left")
        .filter("last_lookup_at is null or last_lookup_at < changed_at")
    )


def apply_changes(
    entities: DataFrame, changes: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Build the register rows to upsert for ``changes``, which must have one row per company.

    A company takes all columns from its lookup if it has one, and otherwise keeps its stored
    values. It is skipped if it has neither, or if its stored row already reflects both the change
    and the lookup. A deleted company is kept as a tombstone with its last update id, so a
    late-arriving change can never overwrite a newer one.
    """
    value_columns = [name for name in lookups.columns if name != "org_id"]
    stored_values = F.struct(*value_columns, "dump_date", "last_update_id")
    stored = entities.select("org_id", stored_values.alias("old"))
    incoming = lookups.select("org_id", F.struct(*value_columns).alias("new"))
    is_deleted = F.col("change_type").eqNullSafe(DELETION)
    same_lookup = " and ".join(f"new.{name} <=> old.{name}" for name in RESPONSE_ORDER)
    return (
        changes.join(incoming, "org_id", "left")
        .join(stored, "org_id", "left")
        .filter("new is not null or old is not null")
        .filter("old.last_update_id is null or update_id >= old.last_update_id")
        .filter(
            f"not (update_id <=> old.last_update_id and (new is null or {same_lookup}))"
        )
        .select(
            "org_id",
            *(
                F.expr(f"if(new is null, old.{name}, new.{name})").alias(name)
                for name in value_columns
            ),
            "old.dump_date",
            F.col("update_id").alias("last_update_id"),
            is_deleted.alias("deleted"),
            F.when(is_deleted, utc_date("changed_at")).alias("deleted_on"),
        )
    )


def build_synced_view(entities: DataFrame, register: Register = COMPANIES) -> DataFrame:
    """Select the register's fields, plus each company's last update id and deletion status."""
    is_deleted = is_set("deleted").alias("deleted")
    field_names = (field.name for field in register.fields)
    return entities.select(*field_names, "last_update_id", is_deleted, "deleted_on")


def accounts_refetch_candidates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return non-deleted companies in ``after`` whose last filed year differs from ``before``."""
    old = before.select("org_id", F.col("last_accounts_year").alias("year_before"))
    return (
        after.filter(~is_set("deleted"))
        .join(old, "org_id", "left")
        .select(
            "org_id", "year_before", F.col("last_accounts_year").alias("year_after")
        )
        .filter("not year_before <=> year_after")
    )


def distress_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per bankruptcy or liquidation flag that changed for a company in ``after``."""
    old = before.select("org_id", F.struct(*DISTRESS_FLAGS).alias("old"))
    events = (
        F.struct(
            F.lit(flag).alias("flag"),
            F.when(is_set(flag), "entered").otherwise("left").alias("direction"),
            (is_set(flag) != is_set(f"old.{flag}")).alias("happened"),
        )
        for flag in DISTRESS_FLAGS
    )
    return (
        after.join(old, "org_id", "left")
        .select("org_id", F.inline(F.array(*events)), "name", "last_update_id")
        .filter("happened")
        .drop("happened")
    )
