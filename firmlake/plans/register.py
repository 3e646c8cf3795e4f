"""Reports on the stored register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.entities import filter_entities, with_county
from firmlake.operators.frames import union_all
from firmlake.plans.dataset import NOW, Dataset
from firmlake.reports import companies, register


def search_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results of four saved searches: by name, size, location and a table of IDs."""
    dataset = Dataset(spark, data_dir)
    entities = dataset.entities
    searches = {
        "by_name": filter_entities(entities, name="sjømat"),
        "by_size": filter_entities(
            entities, legal_forms=["AS", "ASA"], min_employees=0, max_employees=9
        ),
        "by_place": filter_entities(
            entities,
            municipality_code="0361",
            industry_prefix="4",
            registered_from=date(2010, 1, 1),
            registered_to=date(2025, 12, 31),
            where=~F.col("bankrupt"),
        ),
        "by_id": filter_entities(entities, org_ids=dataset.sample),
    }
    return union_all(
        df.select(
            F.lit(name).alias("search_name"),
            "org_id",
            "name",
            "legal_form",
            "employees",
        )
        for name, df in searches.items()
    )


def register_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count and the fractions that are in distress or have employees."""
    return register.register_kpis(Dataset(spark, data_dir).entities)


def entities_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company with its municipality and county."""
    entities = Dataset(spark, data_dir).entities
    return with_county(
        entities.select("org_id", "name", "municipality_code", "municipality")
    )


def entities_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by county."""
    return register.entities_by_county(Dataset(spark, data_dir).entities)


def entity_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by age band."""
    return register.entity_age_bands(Dataset(spark, data_dir).entities, NOW.date())


def employee_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by size band, excluding those without a registered employee count."""
    return register.employee_bands(Dataset(spark, data_dir).entities)


def registrations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations per year since the register's first full year."""
    return register.registrations_per_year(Dataset(spark, data_dir).entities)


def top_legal_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common legal forms."""
    return register.top_legal_forms(Dataset(spark, data_dir).entities)


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common industry divisions."""
    return register.top_industries(Dataset(spark, data_dir).entities)


def population_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population size of each sampling stratum and write the result as CSV."""
    dataset = Dataset(spark, data_dir)
    population_sizes = register.population_by_stratum(dataset.entities)
    return dataset.outputs.publish(
        "population_by_stratum", population_sizes, "csv"
    ).rows


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of the main register fields and key financial figures."""
    dataset = Dataset(spark, data_dir)
    return register.main_field_completeness(dataset.entities, dataset.accounts)


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an analytics table with one row per registered company."""
    dataset = Dataset(spark, data_dir)
    profiles = companies.company_profiles(
        dataset.entities,
        dataset.sample,
        dataset.accounts,
        dataset.roles,
        dataset.filing_years,
    )
    return dataset.outputs.publish("company_profiles", profiles).rows
