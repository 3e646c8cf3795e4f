"""Classify each harvest response as ok, empty or failed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.json import document_schema, parse_json
from firmlake.operators.accounts import (
    PERIOD_END_PATH,
    fiscal_year_sql,
    is_single_statement,
    with_statements,
)
from firmlake.operators.filings import YEAR_LIST_SCHEMA, extract_valid_years, with_years
from firmlake.operators.responses import NOT_FOUND_CODES, is_successful, is_http_error
from firmlake.operators.roles import ROLES_OUTLINE_SCHEMA, with_role_groups
from firmlake.tables import HARVESTED_SOURCES

OK = "ok"
EMPTY = "empty"
FAILED = "failed"

_PARSERS = {
    "accounts": with_statements,
    "roles": with_role_groups,
    "filing_years": with_years,
}


def parse_responses(responses: DataFrame, source: str) -> DataFrame:
    """Fully parse one source's responses, for use by :func:`derive_outcomes` and the merges."""
    filtered = responses.filter(F.col("source") == source)
    return _PARSERS[source](
        filtered.withColumn("body", F.when(is_successful(), F.col("body")))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Run :func:`derive_outcomes` on all harvest responses, parsing only the fields it needs."""
    return derive_outcomes(
        _parse_outlines(responses.filter(F.col("source").isin(*HARVESTED_SOURCES)))
    )


def derive_outcomes(parsed: DataFrame) -> DataFrame:
    """Return one outcome per parsed response, with its ``status``, error and row count.

    ``empty`` is a valid result, meaning that the source has no data for the company.
    ``failed`` means no response, an HTTP error or an unparseable body, and should be retried.
    """
    no_response = F.col("transport_error").isNotNull() | F.col("http_status").isNull()
    http_error = ~no_response & is_http_error()
    status = (
        F.when(no_response | http_error, FAILED)
        .when(F.col("http_status").isin(*NOT_FOUND_CODES), EMPTY)
        .when(~F.col("readable"), FAILED)
        .when(F.col("has_content"), OK)
        .otherwise(EMPTY)
    )
    error = (
        F.when(no_response, F.col("transport_error"))
        .when(http_error, F.concat(F.lit("HTTP "), "http_status"))
        .when(is_successful() & ~F.col("readable"), "bad body")
    )
    return (
        _with_content_stats(parsed)
        .select(
            "response_id",
            "source",
            "org_id",
            "run_id",
            "fetched_at",
            status.alias("status"),
            F.when(http_error, F.col("http_status")).alias("http_status"),
            error.alias("error"),
            "row_count",
        )
        .distinct()
    )


def _parse_outlines(responses: DataFrame) -> DataFrame:
    statement_schema = document_schema(extra={PERIOD_END_PATH: "string"})
    has_single_statement = (F.col("source") == "accounts") & is_single_statement()
    parsed = parse_json(
        responses.withColumn("body", F.when(is_successful(), F.col("body"))),
        "body",
        shape=F.when(has_single_statement, "statement").otherwise(F.col("source")),
        statement=statement_schema,
        accounts=f"array<{statement_schema}>",
        roles=ROLES_OUTLINE_SCHEMA,
        filing_years=YEAR_LIST_SCHEMA,
    )
    statements = F.coalesce("accounts", F.array("statement"))
    return parsed.withColumns(
        {"statements": statements, "years": extract_valid_years("filing_years")}
    )


def _with_content_stats(parsed: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``has_content``, using whichever parsed body columns are present."""
    array_sql = {
        "roles": "flatten(array_compact(roles.rollegrupper.roller))",
        "years": "years",
        "statements": f"filter(statements, s -> {fiscal_year_sql('s')} is not null)",
    }
    sizes = (
        F.expr(f"array_size({array_sql[name]})")
        for name in array_sql
        if name in parsed.columns
    )
    group_count = (
        F.array_size("roles.rollegrupper") if "roles" in parsed.columns else F.lit(0)
    )
    with_counts = parsed.withColumn("row_count", F.coalesce(*sizes, F.lit(0)))
    return with_counts.withColumn(
        "has_content", F.greatest("row_count", group_count) > 0
    )
