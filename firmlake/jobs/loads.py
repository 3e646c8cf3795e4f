"""Initialize a store, run all loads in order and validate the result."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.config import Settings
from firmlake.jobs.common import run_concurrently
from firmlake.jobs.harvest import harvest
from firmlake.jobs.rates import load_fx_rates
from firmlake.jobs.register import load_register
from firmlake.jobs.sample import draw_sample
from firmlake.operators.constraints import (
    count_constraint_violations,
    build_null_checks,
)
from firmlake.operators.frames import literal_frame, union_all
from firmlake.reports.overview import source_catalog
from firmlake.sources.landing import RESPONSES, Landing
from firmlake.store.store import Store
from firmlake.tables import (
    ALL_TABLES,
    COUNTIES,
    COUNTY_NAMES,
    HARVESTED_SOURCES,
    SOURCES,
)


def init_store(store: Store) -> None:
    """Create missing tables and populate the source and county lookup tables. Idempotent."""
    counties = literal_frame(store.spark, COUNTY_NAMES.items(), COUNTIES.columns)
    run_concurrently(
        store.spark,
        lambda: store.replace(SOURCES, source_catalog(store.spark)),
        lambda: store.replace(COUNTIES, counties),
    )
    for table in ALL_TABLES:
        store.create(table)


def run_all_loads(
    store: Store, landing: Landing, settings: Settings, now: datetime
) -> None:
    """Load the register, draw the sample, run the three harvests and load the exchange rates.

    Each job reads the output of the earlier ones. All are idempotent, so recover from a failure by
    rerunning from the start.
    """
    init_store(store)
    load_register(store, landing, now)
    draw_sample(store, settings.sample_rules, now)
    for source in HARVESTED_SOURCES:
        harvest(store, landing.stream(RESPONSES), source, now, settings.fresh_days)
    load_fx_rates(store, landing.rate_files())


def check_store(store: Store) -> DataFrame:
    """Count duplicate keys and rows with nulls in required columns for each table."""
    checks = []
    for table in ALL_TABLES:
        df = store.read(table)
        has_nulls = F.array_max(
            F.array(*build_null_checks([*table.key, *table.required]).values())
        )
        unique_key = table.key if table.unique else ()
        violations = count_constraint_violations(
            df, unique_key, {"incomplete_rows": has_nulls}
        )
        checks.append(violations.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(checks)
