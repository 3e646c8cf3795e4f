"""Train the models and publish their predictions and evaluation metrics."""

from pyspark.sql import DataFrame

from firmlake.models import distress, employees
from firmlake.store.outputs import Outputs


def score_distress(
    outputs: Outputs, entities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Publish and return distress scores; write holdout metrics to ``distress_accuracy``."""
    scores = outputs.publish(
        "distress_scores", distress.score_distress(entities, accounts)
    ).rows
    outputs.publish("distress_accuracy", distress.distress_accuracy(scores), "csv")
    return scores


def estimate_employees(
    outputs: Outputs, entities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Publish and return headcount estimates; write the holdout error to ``employee_accuracy``."""
    estimates = employees.estimate_employees(entities, accounts)
    estimates = outputs.publish("employee_estimates", estimates).rows
    outputs.publish("employee_accuracy", employees.employee_accuracy(estimates), "csv")
    return estimates
