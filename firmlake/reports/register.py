"""Reports on the composition of the company register."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.measures import (
    Band,
    band_index,
    band_label,
    share,
    true_ratio,
    total,
)
from firmlake.operators.accounts import KEY_FIGURES
from firmlake.operators.entities import industry_division, with_county
from firmlake.operators.frames import count_by, union_all
from firmlake.operators.profiling import column_completeness
from firmlake.operators.ranking import top_ranked

AGE_BANDS = (
    Band("0-1", 1),
    Band("2-4", 4),
    Band("5-9", 9),
    Band("10-19", 19),
    Band("20-49", 49),
    Band("50+"),
)
UNKNOWN_AGE_SORT_KEY = 99

EMPLOYEE_BANDS = (
    Band("0", 0),
    Band("1-9", 9),
    Band("10-49", 49),
    Band("50-249", 249),
    Band("250+"),
)

# The register opened in 1995 with a backfill of all existing companies, so that year is an outlier.
FIRST_FULL_YEAR = 1996

# Legal forms in the population counts. Private limited companies (AS) are also split by headcount.
FORMS_OF_INTEREST = (
    "AS",
    "ASA",
    "ENK",
    "ANS",
    "DA",
    "NUF",
    "SA",
    "STI",
    "FLI",
    "KS",
    "SAM",
    "KOMM",
)

MAIN_FIELDS = (
    "name",
    "legal_form",
    "industry_code",
    "sector_code",
    "municipality_code",
    "founded_on",
    "registered_on",
    "last_accounts_year",
    "employees",
)


def register_kpis(entities: DataFrame) -> DataFrame:
    """Compute the company count and the shares bankrupt, in liquidation or reporting headcount."""
    return entities.agg(
        F.count("*").alias("entities"),
        share("bankrupt").alias("bankrupt_share"),
        share("in_liquidation").alias("liquidation_share"),
        share("in_forced_liquidation").alias("forced_liquidation_share"),
        share("has_employee_count").alias("employee_count_share"),
    )


def entities_by_county(entities: DataFrame) -> DataFrame:
    """Count companies per county, highest count first."""
    counts = count_by(with_county(entities), "county", name="entities")
    return counts.orderBy(F.desc("entities"), "county")


def entity_age_bands(entities: DataFrame, as_of: date) -> DataFrame:
    """Count companies by age in calendar years. Future founding dates go in the youngest band."""
    index = band_index(as_of.year - F.year("founded_on"), AGE_BANDS)
    return _count_bands(
        entities, F.coalesce(index, F.lit(UNKNOWN_AGE_SORT_KEY)), AGE_BANDS
    )


def employee_bands(entities: DataFrame) -> DataFrame:
    """Count companies with a registered headcount by employee band."""
    return _count_bands(
        entities.filter("has_employee_count"), _employee_band(), EMPLOYEE_BANDS
    )


def _employee_band() -> Column:
    return band_index(F.coalesce("employees", F.lit(0)), EMPLOYEE_BANDS)


def _count_bands(
    entities: DataFrame, sort_key: Column, bands: Sequence[Band]
) -> DataFrame:
    label = F.coalesce(band_label(F.col("sort_key"), bands), F.lit("unknown"))
    counts = count_by(entities, sort_key.alias("sort_key"), name="entities")
    return counts.select(label.alias("band"), "sort_key", "entities")


def registrations_per_year(
    entities: DataFrame, from_year: int = FIRST_FULL_YEAR
) -> DataFrame:
    """Count new registrations per year from ``from_year`` onwards, omitting years with none."""
    recent = entities.filter(F.col("registered_on") >= date(from_year, 1, 1))
    year = F.year("registered_on").alias("registration_year")
    return count_by(recent, year, name="entities").orderBy("registration_year")


def top_legal_forms(entities: DataFrame, count: int = 15) -> DataFrame:
    """Return the most common legal forms."""
    form_counts = count_by(entities, "legal_form", name="entities")
    ranked = top_ranked(form_counts, [F.desc("entities"), "legal_form"], count)
    return ranked.select("legal_form", "rank", "entities")


def top_industries(entities: DataFrame, count: int = 20) -> DataFrame:
    """Return the top industry divisions, each with its first sorted description as an example."""
    divisions = (
        entities.filter(F.col("industry_code").isNotNull())
        .groupBy(industry_division().alias("division"), "industry_text")
        .count()
        .groupBy("division")
        .agg(F.sum("count").alias("entities"), F.min("industry_text").alias("example"))
    )
    ranked = top_ranked(divisions, [F.desc("entities"), "division"], count)
    return ranked.select("division", "rank", "entities", "example")


def population_by_stratum(
    entities: DataFrame,
    forms: Sequence[str] = FORMS_OF_INTEREST,
    banded_form: str = "AS",
) -> DataFrame:
    """Count companies by legal form, and ``banded_form`` by employee band. Empty strata get 0."""
    strata = {form: F.col("legal_form") == form for form in forms}
    for index, band in enumerate(EMPLOYEE_BANDS):
        in_band = (F.col("legal_form") == banded_form) & (F.col("staff_band") == index)
        strata[f"{banded_form} {band.label}"] = in_band
    counts = entities.withColumn("staff_band", _employee_band()).agg(
        *(F.count_if(predicate).alias(name) for name, predicate in strata.items())
    )
    return counts.unpivot([], None, "stratum", "entities")


def current_stratum(banded_form: str = "AS") -> Column:
    """Return a company's most specific :func:`population_by_stratum` label, e.g. ``AS 1-9``."""
    banded_label = F.concat_ws(
        " ", "legal_form", band_label(_employee_band(), EMPLOYEE_BANDS)
    )
    return F.when(F.col("legal_form") == banded_form, banded_label).otherwise(
        F.col("legal_form")
    )


def main_field_completeness(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the completeness of the main register fields and key financial figures."""
    datasets = {
        "entities": (entities, MAIN_FIELDS),
        "accounts": (accounts, KEY_FIGURES),
    }
    return union_all(
        column_completeness(df, fields).select(F.lit(name).alias("dataset"), "*")
        for name, (df, fields) in datasets.items()
    )


def stratum_profile(hits: DataFrame) -> DataFrame:
    """Compute field completeness and flag rates per stratum. Flag rates exclude nulls."""
    return hits.groupBy("stratum").agg(
        F.count("*").alias("hits"),
        share(F.col("industry_code").isNotNull()).alias("industry_share"),
        share(F.col("last_accounts_year").isNotNull()).alias("accounts_share"),
        true_ratio("has_employee_count").alias("employee_count_share"),
        true_ratio("bankrupt").alias("bankrupt_share"),
    )


def change_type_counts(changes: DataFrame, since: datetime) -> DataFrame:
    """Count register changes by type from ``since`` onwards, most common first."""
    recent = changes.filter(
        (F.col("changed_at") >= since) & F.col("change_type").isNotNull()
    )
    return count_by(recent, "change_type", name="changes").orderBy(
        F.desc("changes"), "change_type"
    )


def workplace_employment(workplaces: DataFrame, entities: DataFrame) -> DataFrame:
    """Aggregate workplace and employee counts by county and industry division.

    A null or negative headcount is treated as unknown. ``employees_seated_elsewhere`` covers
    workplaces whose county differs from the parent company's, where both counties are known.
    """
    staff = F.when(F.col("employees") >= 0, F.col("employees"))
    division = F.coalesce(industry_division(), F.lit("Unknown")).alias("division")
    # Pre-aggregate per company so that large chains do not skew the join.
    per_company = (
        with_county(workplaces)
        .groupBy("county", division, "parent_org_id")
        .agg(
            F.count("*").alias("sites"),
            F.count(staff).alias("known"),
            F.sum(staff).alias("staff"),
        )
    )
    parent_counties = with_county(entities).selectExpr(
        "org_id as parent_org_id", "county as seat"
    )
    county_differs = F.expr("county <> seat and 'Unknown' not in (county, seat)")
    return (
        per_company.join(parent_counties, "parent_org_id", "left")
        .groupBy("county", "division")
        .agg(
            total("sites").alias("workplaces"),
            total("known").alias("counted"),
            total("staff").alias("employees"),
            F.count("seat").alias("companies"),
            total(F.when(county_differs, F.col("staff"))).alias(
                "employees_seated_elsewhere"
            ),
        )
    )
