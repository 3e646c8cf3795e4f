"""Parse and merge the lists of years for which a company has filed an annual report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.json import YEAR, parse_json
from firmlake.operators.merge import resolve_upserts
from firmlake.operators.responses import RESPONSE_ORDER, get_latest_responses

YEAR_LIST_SCHEMA = f"array<{YEAR.leaf_type}>"


def extract_valid_years(column: str) -> Column:
    """Return the distinct years, quoted or not, in a parsed array column; drop other elements."""
    return F.array_distinct(
        F.array_compact(F.expr(f"transform({column}, y -> {YEAR.sql('y')})"))
    )


def with_years(rows: DataFrame) -> DataFrame:
    """Replace ``body`` with ``readable`` and its valid ``years``. No-op if already parsed."""
    if "years" in rows.columns:
        return rows
    parsed = parse_json(rows, "body", items=YEAR_LIST_SCHEMA)
    return parsed.withColumn("years", extract_valid_years("items")).drop(
        "body", "items"
    )


def get_year_list_upserts(filing_years: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each company's latest non-empty ``years`` list, unless its stored years are newer."""
    year_lists = with_years(responses).filter(F.size("years") > 0)
    stored = filing_years.groupBy("org_id").agg(F.max("fetched_at").alias("fetched_at"))
    return resolve_upserts(stored, year_lists, ["org_id"], RESPONSE_ORDER)


def explode_filing_years(year_lists: DataFrame) -> DataFrame:
    """Explode the year lists to one row per company and year."""
    return year_lists.select(
        "org_id", F.explode("years").alias("fiscal_year"), "fetched_at"
    )


def summarize_filing_coverage(sample: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the count and range of years in each sampled company's latest response."""
    return with_years(get_latest_responses(sample, responses, "filing_years")).select(
        "org_id",
        "stratum",
        F.coalesce(F.array_size("years"), F.lit(0)).alias("year_count"),
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
    )
