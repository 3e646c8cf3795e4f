"""Entry points for the load jobs. Each runs a job and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from firmlake import tables
from firmlake.config import DEFAULT_SAMPLE_RULES, Settings
from firmlake.jobs import (
    analyses,
    dashboard,
    exports,
    loads,
    rates,
    register,
    roles,
    sample,
)
from firmlake.operators import entities, sampling
from firmlake.operators.entities import ENTITY_COLUMNS
from firmlake.plans.dataset import NOW, Dataset
from firmlake.registers import COMPANIES, WORKPLACES
from firmlake.reports.overview import source_stats
from firmlake.store.snapshot import Snapshot

_EXPORTED_COLUMNS = (
    "org_id",
    "name",
    "legal_form",
    "industry_code",
    "municipality_code",
    "employees",
    "founded_on",
    "bankrupt",
    "fetched_at",
)


def load_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid dump and return the register, unchanged if no dump is valid."""
    dataset = Dataset(spark, data_dir)
    register.load_register(dataset.store, dataset.landing, NOW)
    return dataset.entities.select(*ENTITY_COLUMNS, "dump_date")


def dump_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company and workplace dumps and report which are rejected, skipped or current."""
    dataset = Dataset(spark, data_dir)
    for register_config in (COMPANIES, WORKPLACES):
        register.load_register(dataset.store, dataset.landing, NOW, register_config)
    return register.get_dump_states(dataset.store, dataset.landing)


def register_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and updates that loading the dumps would make."""
    dataset = Dataset(spark, data_dir)
    dumps = dataset.landing.dumps()
    dump_date = register.get_latest_valid_dump_date(
        entities.count_dump_violations(dumps).collect()
    )
    entities_after_load = dataset.entities
    if dump_date is not None:
        entities_after_load = entities.flatten_entities(
            dumps.filter(dumps.dump_date == dump_date)
        )
    return entities.register_diff(dataset.entities, entities_after_load)


def load_sub_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workplace dumps and the change feed, and return workplaces with their parent company."""
    dataset = Dataset(spark, data_dir)
    return register.load_sub_entities(dataset.store, dataset.landing, NOW)


def workplace_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count workplaces, employees and employees of non-local companies by county and industry."""
    dataset = Dataset(spark, data_dir)
    register.load_sub_entities(dataset.store, dataset.landing, NOW)
    return analyses.publish_workplace_employment(dataset.store)


def load_role_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each bulk dump as the snapshots for its date and return the roles table."""
    dataset = Dataset(spark, data_dir)
    roles.load_role_dumps(dataset.store, dataset.landing)
    return dataset.roles


def draw_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a sample from the stored register using the default sampling rules."""
    dataset = Dataset(spark, data_dir)
    sample.draw_sample(dataset.store, DEFAULT_SAMPLE_RULES, NOW)
    return dataset.sample


def extend_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sample extended with companies from a new draw."""
    return sample.extend_sample(
        Dataset(spark, data_dir).store, DEFAULT_SAMPLE_RULES, NOW
    )


def head_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trial sample of 100 companies per stratum, keeping all public limited companies."""
    companies = Dataset(spark, data_dir).sample.select("org_id", "stratum")
    return sampling.head_per_stratum(companies, 100, exempt=["asa-alle"])


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded exchange rate files and return the rates table."""
    dataset = Dataset(spark, data_dir)
    rates.load_fx_rates(dataset.store, dataset.landing.rate_files())
    return dataset.store.read(tables.FX_RATES)


def run_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load jobs in order and return each source's row count and date range."""
    dataset = Dataset(spark, data_dir)
    loads.run_all_loads(dataset.store, dataset.landing, Settings(), NOW)
    return source_stats(Snapshot.of(dataset.store).by_source)


def check_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for missing required values and duplicate keys."""
    return loads.check_store(Dataset(spark, data_dir).store)


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard reports and return the page and row count of each."""
    dataset = Dataset(spark, data_dir)
    return dashboard.publish_dashboard(dataset.snapshot(), dataset.outputs, NOW.date())


def export_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main register columns to Parquet, CSV and JSON, then read them back."""
    dataset = Dataset(spark, data_dir)
    return exports.export_table(
        dataset.outputs, "entities", dataset.entities.select(*_EXPORTED_COLUMNS)
    )
