"""Reports on source table statistics, load runs and harvest progress."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import local_minute, utc_date
from firmlake.functions.measures import share
from firmlake.operators.entities import industry_division
from firmlake.operators.fetch_status import with_industry
from firmlake.operators.frames import count_by, literal_frame, union_all
from firmlake.operators.merge import latest_per_key
from firmlake.operators.outcomes import FAILED, OK
from firmlake.operators.ranking import top_ranked
from firmlake.tables import HARVESTED_SOURCES, SOURCE_CATALOG, SOURCES

LOCAL_TIMEZONE = "Europe/Oslo"

# Sources whose date range comes from a single date column.
_DATE_COLUMN_BY_SOURCE = {
    "entities": "registered_on",
    "sub_entities": "started_on",
    "roles": "snapshot_date",
    "fx_rates": "rate_date",
    "share_prices": "trade_date",
}


def source_catalog(spark: SparkSession) -> DataFrame:
    """Return all sources with their descriptions and licences."""
    return literal_frame(spark, SOURCE_CATALOG, SOURCES.columns)


def _date_span(source: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the first and last date covered by a source table."""
    match source:
        case "accounts":
            return F.min("period_start"), F.max("period_end")
        case "filing_years":
            return (
                F.expr("make_date(min(fiscal_year), 1, 1)"),
                F.expr("make_date(max(fiscal_year), 12, 31)"),
            )
        case "sample":
            return utc_date(F.min("selected_at")), utc_date(F.max("selected_at"))
    return F.min(_DATE_COLUMN_BY_SOURCE[source]), F.max(_DATE_COLUMN_BY_SOURCE[source])


def is_at_or_beyond_bounds(source: str, date_from: date, date_to: date) -> Column:
    """Return a predicate matching a loaded source's rows on or outside the given date bounds."""
    if source == "filing_years":
        return F.expr(
            f"fiscal_year <= {date_from.year} or fiscal_year >= {date_to.year}"
        )
    start, end = (
        ("period_start", "period_end")
        if source == "accounts"
        else [_DATE_COLUMN_BY_SOURCE[source]] * 2
    )
    return F.expr(f"{start} <= date'{date_from}' or {end} >= date'{date_to}'")


def source_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and date range of each table. ``tables`` is keyed by source name."""

    def compute_stats(source: str, df: DataFrame) -> DataFrame:
        stats = df.agg(F.lit(source), F.count("*"), *_date_span(source))
        return stats.toDF("source", "row_count", "date_from", "date_to")

    return union_all(compute_stats(source, df) for source, df in tables.items())


def latest_run_per_source(runs: DataFrame) -> DataFrame:
    """Return each source's most recently started run of any status, breaking ties by highest ID."""
    return latest_per_key(runs, ["source"], ["started_at", "run_id"])


def status_report(tables: Mapping[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Join each source's row count and date range to its latest run."""
    run_cols = (
        "run_id",
        "status",
        "started_at",
        "finished_at",
        "rows_written",
        "error_count",
    )
    latest = latest_run_per_source(runs.select("source", *run_cols))
    renamed = latest.withColumnsRenamed({name: f"last_{name}" for name in run_cols})
    return source_stats(tables).join(renamed, "source", "left")


def source_overview(sources: DataFrame, status: DataFrame) -> DataFrame:
    """Left-join the source catalog to the status report."""
    return sources.join(status, "source", "left").orderBy("source")


def recent_runs(
    runs: DataFrame, count: int = 30, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the latest runs, newest first, with timestamps formatted in local time."""
    return top_ranked(runs, [F.desc("started_at"), F.desc("run_id")], count).select(
        "run_id",
        "rank",
        "source",
        local_minute("started_at", zone).alias("started_local"),
        local_minute("finished_at", zone).alias("finished_local"),
        "status",
        "rows_written",
        "error_count",
    )


def fetch_status_counts(status: DataFrame) -> DataFrame:
    """Count companies by source, fetch status and permanent failure flag."""
    group_cols = ("source", "status", "permanent")
    return count_by(status, *group_cols, name="companies").orderBy(*group_cols)


def permanent_failures(
    status: DataFrame, entities: DataFrame, source: str | None = None
) -> DataFrame:
    """List permanent failures with their errors, by source and ID, or by name for one source."""
    failures = (
        status.filter("permanent")
        .join(entities, "org_id", "left")
        .select("source", "org_id", "name", "industry_code", "http_status", "error")
    )
    if source is None:
        return failures.orderBy("source", "org_id")
    return failures.filter(F.col("source") == source).orderBy(
        F.asc_nulls_last("name"), "org_id"
    )


def failures_by_industry(status: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute each source's failure rate by industry division, highest first, to reveal gaps."""
    is_failed = F.col("status") == FAILED
    division = F.coalesce(industry_division(), F.lit("unknown")).alias("division")
    return (
        with_industry(status, entities)
        .groupBy("source", division)
        .agg(
            F.count("*").alias("attempted"),
            F.count_if(is_failed).alias("failed"),
            F.count_if("permanent").alias("given_up"),
            share(is_failed).alias("failed_share"),
        )
        .orderBy("source", F.desc("failed_share"), "division")
    )


def harvest_coverage(sample: DataFrame, status: DataFrame) -> DataFrame:
    """Compute each harvested source's coverage of the sample, including unattempted companies."""
    expected = sample.select(
        "org_id", F.explode(F.lit(list(HARVESTED_SOURCES))).alias("source")
    )

    def build_coverage_struct(source: str) -> Column:
        is_source = F.col("source") == source
        size = F.count_if(is_source)
        return F.struct(
            F.lit(source).alias("source"),
            size.alias("sample_size"),
            F.try_divide(F.count_if(is_source & (F.col("status") == OK)), size).alias(
                "ok_share"
            ),
            F.count_if(is_source & F.col("permanent")).alias("permanent_count"),
        )

    return (
        expected.join(status, ["org_id", "source"], "left")
        .agg(F.array(*map(build_coverage_struct, HARVESTED_SOURCES)).alias("sources"))
        .select(F.inline("sources"))
    )


def status_by_stratum(
    sample: DataFrame, status: DataFrame, source: str = "accounts"
) -> DataFrame:
    """Count sampled companies by stratum and fetch status for one source."""
    label = F.coalesce(
        F.when(F.col("permanent"), "permanent failure"),
        "status",
        F.lit("not attempted"),
    )
    joined = sample.join(status.filter(F.col("source") == source), "org_id", "left")
    return count_by(joined, "stratum", label.alias("label"), name="companies")


def sample_sizes(sample: DataFrame) -> DataFrame:
    """Count companies per sampling rule, with a grand total row whose ``rule`` is null."""
    return sample.rollup("rule").agg(F.count("*").alias("companies"))
