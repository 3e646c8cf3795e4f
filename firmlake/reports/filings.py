"""Coverage and history length metrics for the archive of filed annual reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.balance import BALANCE_TOLERANCE
from firmlake.functions.measures import share
from firmlake.operators.accounts import filter_company_accounts
from firmlake.operators.entities import filter_by_companies
from firmlake.operators.frames import count_by
from firmlake.operators.report_text import FIGURES, get_latest_pages
from firmlake.tables import ACCOUNTS

# The archive holds no reports from before this year.
FIRST_ARCHIVED_YEAR = 2011


def filings_by_stratum_year(filing_years: DataFrame, sample: DataFrame) -> DataFrame:
    """Count sampled companies with a filing by stratum and fiscal year."""
    return count_by(
        filing_years.join(sample, "org_id"), "stratum", "fiscal_year", name="companies"
    )


def filing_coverage_matrix(
    filing_years: DataFrame, sample: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Pivot the fraction of each stratum with a filing into one column per year, e.g. ``y2024``.

    Years without filings are null, and strata with no filings in any year are omitted.
    """
    coverage = (
        filings_by_stratum_year(filing_years, sample)
        .join(count_by(sample, "stratum", name="size"), "stratum")
        .selectExpr(
            "stratum", "concat('y', fiscal_year) as year", "companies / size as share"
        )
    )
    return (
        coverage.groupBy("stratum")
        .pivot("year", [f"y{year}" for year in years])
        .max("share")
    )


def filing_kpis(filing_years: DataFrame, sample: DataFrame) -> DataFrame:
    """Return summary metrics for the filing archive.

    ``sample_share`` can exceed 1 because the archive retains companies no longer in the sample.
    """
    sample_size = sample.agg(F.count("*")).scalar()
    totals = filing_years.agg(
        F.count_distinct("org_id").alias("companies"),
        F.count("*").alias("filings"),
        F.min("fiscal_year").alias("oldest_year"),
    )
    return totals.select(
        "companies",
        F.try_divide("filings", "companies").alias("years_per_company"),
        "oldest_year",
        F.try_divide("companies", sample_size).alias("sample_share"),
    )


def filing_catalog(
    sample: DataFrame, filing_years: DataFrame, entities: DataFrame
) -> DataFrame:
    """List sampled companies with filings, sorted by name, with their years in descending order."""
    years_desc = F.sort_array(F.collect_set("fiscal_year"), asc=False)
    years_by_company = filing_years.groupBy("org_id").agg(
        years_desc.alias("fiscal_years")
    )
    return (
        filter_by_companies(years_by_company, sample)
        .join(entities, "org_id", "left")
        .select("org_id", F.coalesce("name", "org_id").alias("name"), "fiscal_years")
        .orderBy("name", "org_id")
    )


def filing_years_for(filing_years: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the available filing years for the given companies, latest first."""
    years = filter_by_companies(filing_years, companies).select("org_id", "fiscal_year")
    return years.orderBy("org_id", F.desc("fiscal_year"))


def reports_to_read(
    filing_years: DataFrame, sample: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the sampled companies' filings for years missing from the accounts history.

    Fetching and scanning reports is expensive, and only these can add a new statement.
    """
    pending = filing_years.join(
        filter_company_accounts(accounts), ["org_id", "fiscal_year"], "left_anti"
    )
    return pending.join(sample, "org_id").select("org_id", "fiscal_year", "stratum")


def filing_depth_by_stratum(filing_coverage: DataFrame) -> DataFrame:
    """Summarize filing coverage and history length by stratum."""
    return filing_coverage.groupBy("stratum").agg(
        F.count("*").alias("companies"),
        share(F.col("year_count") > 0).alias("filed_share"),
        F.avg("year_count").alias("mean_years"),
        F.max("year_count").alias("max_years"),
        F.min("first_year").alias("oldest_year"),
    )


def audit_report_figures(
    extracted: DataFrame, pages: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Validate extracted values against harvested accounts, by figure and ``scanned`` flag.

    A value is ``gained`` if it is missing from the harvested accounts, and ``compared`` if they
    have it in the same currency. It is ``agreeing`` if the relative difference is within
    ``BALANCE_TOLERANCE``.
    """
    report_key = ["org_id", "fiscal_year"]
    scan_flags = (
        get_latest_pages(pages.drop("text"))
        .groupBy(report_key)
        .agg(F.max("scanned").alias("scanned"))
    )
    reference = accounts.select(
        *ACCOUNTS.key, F.struct("currency", *FIGURES).alias("partner")
    )
    stack_args = ", ".join(f"'{name}', {name}, partner.{name}" for name in FIGURES)
    is_comparable = "read is not null and known is not null and same_currency"
    within_tolerance = (
        f"abs(read - known) / greatest(abs(known), 1) <= {BALANCE_TOLERANCE}"
    )
    return (
        extracted.join(scan_flags, report_key, "left")
        .join(reference, list(ACCOUNTS.key), "left")
        .selectExpr(
            "coalesce(scanned, false) as scanned",
            "upper(currency) = upper(partner.currency) as same_currency",
            f"stack({len(FIGURES)}, {stack_args}) as (figure, read, known)",
        )
        .groupBy("scanned", "figure")
        .agg(
            F.count("*").alias("statements"),
            F.count("read").alias("extracted"),
            F.expr("count_if(read is not null and known is null) as gained"),
            F.expr(f"count_if({is_comparable}) as compared"),
            F.expr(f"count_if({is_comparable} and {within_tolerance}) as agreeing"),
        )
        .withColumn("agreement", F.try_divide("agreeing", "compared"))
    )
