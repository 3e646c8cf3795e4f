"""Entry points for the models trained on the stored register and accounts."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import models
from firmlake.plans.dataset import Dataset


def score_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's probability of being bankrupt or in liquidation."""
    dataset = Dataset(spark, data_dir)
    return models.score_distress(dataset.outputs, dataset.entities, dataset.accounts)


def estimate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's employee count."""
    dataset = Dataset(spark, data_dir)
    return models.estimate_employees(
        dataset.outputs, dataset.entities, dataset.accounts
    )
