"""Parse, validate and query the company register's documents and dumps."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake import documents
from firmlake.functions.json import PRESENT, Field, document_schema, parse_json
from firmlake.functions.measures import is_set
from firmlake.operators.constraints import (
    count_constraint_violations,
    build_null_checks,
)
from firmlake.registers import COMPANIES, Register
from firmlake.tables import COUNTY_NAMES

ENTITY_COLUMNS = tuple(field.name for field in documents.ENTITY)
DISTRESS_FLAGS = ("bankrupt", "in_liquidation", "in_forced_liquidation")


def flatten_entities(
    df: DataFrame, fields: Sequence[Field] = documents.ENTITY
) -> DataFrame:
    """Parse the JSON in ``doc`` into typed ``fields`` and add ``is_object``, keeping every row.

    An invalid value becomes null without affecting other columns. Text that is not one complete
    JSON object has ``is_object`` false and null in every field. Fewer fields are cheaper to parse.
    """
    is_object = F.col("entity").isNotNull()
    field_columns = (
        (
            F.when(is_object, field.read("entity")).alias(field.name)
            if field.kind is PRESENT
            else field.read("entity")
        )
        for field in fields
    )
    parsed = parse_json(df, "doc", entity=document_schema(fields))
    return parsed.select(*df.columns, *field_columns, is_object.alias("is_object"))


def count_dump_violations(
    dumps: DataFrame, register: Register = COMPANIES
) -> DataFrame:
    """Run :func:`count_flat_dump_violations` on raw dumps, parsing only the fields it needs."""
    fields = register.narrowed(register.dated_by).fields
    return count_flat_dump_violations(flatten_entities(dumps, fields), register)


def count_flat_dump_violations(
    df: DataFrame, register: Register = COMPANIES
) -> DataFrame:
    """Count the flattened documents that violate the table's constraints, per ``dump_date``.

    A dump is ``sound`` if every document has the required fields and a unique key.
    ``min_date`` and ``max_date`` give the range of its registration dates.
    """
    key = register.table.key
    required = register.table.required
    checks = {"unreadable": ~F.col("is_object"), **build_null_checks([*key, *required])}
    counts = count_constraint_violations(
        df, key, checks, ["dump_date"], register.dated_by
    )
    return counts.withColumnRenamed("row_count", "documents")


def drop_deleted_entities(entities: DataFrame) -> DataFrame:
    """Drop the rows that the change feed has soft-deleted."""
    return entities.filter(~is_set("deleted"))


def employees_between(min_employees: int | None, max_employees: int | None) -> Column:
    """Check whether ``employees`` is within inclusive bounds, treating null as 0."""
    employee_count = F.coalesce("employees", F.lit(0))
    meets_min = (
        F.lit(True) if min_employees is None else employee_count >= min_employees
    )
    meets_max = (
        F.lit(True) if max_employees is None else employee_count <= max_employees
    )
    return meets_min & meets_max


def filter_entities(
    entities: DataFrame,
    *,
    name: str | None = None,
    legal_forms: Collection[str] | None = None,
    min_employees: int | None = None,
    max_employees: int | None = None,
    industry_prefix: str | None = None,
    municipality_code: str | None = None,
    registered_from: date | None = None,
    registered_to: date | None = None,
    where: Column | None = None,
    org_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the companies that match all of the given filters.

    ``name`` is a case-insensitive substring, and bounds are inclusive. ``where`` is an additional
    predicate, such as a flag, and ``org_ids`` is a DataFrame of any size with an ``org_id`` column.
    """
    filters = [
        (name, lambda substring: F.lower("name").contains(F.lower(F.lit(substring)))),
        (legal_forms, lambda forms: F.col("legal_form").isin(list(forms))),
        (industry_prefix, lambda prefix: F.col("industry_code").startswith(prefix)),
        (municipality_code, lambda code: F.col("municipality_code") == code),
        (registered_from, lambda start_date: F.col("registered_on") >= start_date),
        (registered_to, lambda end_date: F.col("registered_on") <= end_date),
        (where, lambda condition: condition),
    ]
    predicates = (build(value) for value, build in filters if value is not None)
    matches = entities.filter(
        reduce(and_, predicates, employees_between(min_employees, max_employees))
    )
    return matches if org_ids is None else filter_by_companies(matches, org_ids)


def filter_by_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the rows whose ``org_id`` occurs in ``companies``."""
    return df.join(companies.select("org_id"), "org_id", "left_semi").select(
        *df.columns
    )


def industry_division() -> Column:
    """Return the two-digit division of ``industry_code``."""
    return F.substring("industry_code", 1, 2)


def with_county(entities: DataFrame) -> DataFrame:
    """Add ``county`` from the municipality code's prefix, defaulting to ``Unknown``."""
    county_map = F.map_from_arrays(
        F.lit(list(COUNTY_NAMES)), F.lit(list(COUNTY_NAMES.values()))
    )
    county = F.try_element_at(county_map, F.substring("municipality_code", 1, 2))
    return entities.withColumn("county", F.coalesce(county, F.lit("Unknown")))


def link_workplaces(workplaces: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each workplace's parent company name, and flag unmatched workplaces as ``orphan``."""
    parents = entities.selectExpr(
        "org_id as parent_org_id", "name as parent_name", "true as found"
    )
    joined = workplaces.join(parents, "parent_org_id", "left")
    return joined.select(
        *workplaces.columns, "parent_name", F.isnull("found").alias("orphan")
    )


def register_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the added, removed and changed companies, with the names of the changed fields."""
    value_columns = sorted(name for name in ENTITY_COLUMNS if name != "org_id")
    old = before.select("org_id", F.struct(*value_columns).alias("old"))
    new = after.select("org_id", F.struct(*value_columns).alias("new"))
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, null, '{name}')" for name in value_columns
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff_fields = F.expr(f"array_compact(array({diff_sql}))")
    changed_fields = F.when(change_kind == "changed", diff_fields).otherwise(F.array())
    return (
        old.join(new, "org_id", "full")
        .filter("not old <=> new")
        .select(
            "org_id",
            change_kind.alias("change_kind"),
            changed_fields.alias("changed_fields"),
        )
    )
