"""Entry points for syncing roles across the register and erasing personal data from them."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import erasure, role_sync
from firmlake.operators.erasure import find_deceased_persons
from firmlake.plans.dataset import Dataset
from firmlake.tables import ROLES, ROLES_TO_FETCH


def sync_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply dumps and the change feed, and return role history with each company's last change."""
    dataset = Dataset(spark, data_dir)
    return role_sync.sync_roles(dataset.store_at_feed_cursor(ROLES), dataset.landing)


def roles_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch queue of companies that have changed since their roles were last seen."""
    dataset = Dataset(spark, data_dir)
    role_sync.sync_roles(dataset.store_at_feed_cursor(ROLES), dataset.landing)
    return dataset.store.read(ROLES_TO_FETCH)


def erase_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase persons known to be deceased and return all raw roles documents."""
    dataset = Dataset(spark, data_dir)
    deceased = find_deceased_persons(dataset.roles)
    output_dir = dataset.store.root / "erased"
    return erasure.erase_persons(
        dataset.store, dataset.landing, deceased, output_dir.path
    )
