"""Tests for the models: holdout accuracy, label leakage and degenerate training sets."""

import pytest
from pyspark.sql import functions as F

from firmlake.jobs import models
from firmlake.models.distress import score_distress
from firmlake.models.employees import estimate_employees
from firmlake.plans.dataset import Dataset
from firmlake.tables import ACCOUNTS, ENTITIES
from tests.made_up import company, make_accounts_row, make_df, values


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


def test_distress_scores_rank_held_out_companies(data):
    scores = models.score_distress(data.outputs, data.entities, data.accounts)
    assert all(0 <= score <= 1 for score in values(scores, "score"))
    positives = values(scores.filter("held_out and distressed"), "score")
    negatives = values(scores.filter("held_out and not distressed"), "score")
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = u_statistic / len(positives) / len(negatives)
    assert len(positives) >= 50
    assert auc >= 0.8
    schema = "held_out long, distressed long, area_under_roc double"
    assert values(data.outputs.read("distress_accuracy", schema)) == [
        (len(positives) + len(negatives), len(positives), pytest.approx(auc))
    ]


def test_employee_estimates_beat_median_baseline_on_held_out_companies(data):
    estimates = models.estimate_employees(data.outputs, data.entities, data.accounts)
    assert all(0 <= estimate < 1e6 for estimate in values(estimates, "estimate"))
    schema = "held_out long, model_error double, median_error double"
    [(held_out, model_error, median_error)] = values(
        data.outputs.read("employee_accuracy", schema)
    )
    assert held_out >= 100
    assert 0 < model_error <= 0.5 * median_error


@pytest.mark.parametrize(
    ("model", "label", "forged", "prediction"),
    [
        (score_distress, "bankrupt", True, "score"),
        (estimate_employees, "employees", 10**6, "estimate"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    data, model, label, forged, prediction
):
    tampered_label = F.when(F.col("org_id").rlike("[012]$"), forged).otherwise(
        F.col(label)
    )
    original_predictions, tampered_predictions = (
        values(model(entities, data.accounts), "org_id", prediction)
        for entities in (data.entities, data.entities.withColumn(label, tampered_label))
    )
    assert original_predictions == tampered_predictions


def test_predictions_are_zero_without_usable_training_data(spark, store):
    companies = [
        company("10", bankrupt=True, employees=9),
        company("15"),
        company("16", employees=-1),
    ]
    entities = make_df(spark, ENTITIES, [*companies, company("17")])
    rows = [
        make_accounts_row("10", revenue=5.0),
        make_accounts_row("15"),
        make_accounts_row("16"),
        make_accounts_row("17", accounts_type="KONSERN"),
    ]
    accounts = make_df(spark, ACCOUNTS, rows)
    assert (
        values(models.score_distress(store.outputs, entities, accounts), "score")
        == [0.0] * 3
    )
    assert (
        values(models.estimate_employees(store.outputs, entities, accounts), "estimate")
        == [0.0] * 3
    )


def test_companies_without_financial_figures_still_get_predictions(spark):
    companies = [company(f"{n}5", bankrupt=n == 1, employees=n) for n in range(4)]
    entities = make_df(spark, ENTITIES, companies)
    accounts = make_df(
        spark,
        ACCOUNTS,
        [make_accounts_row(row["org_id"], currency=None) for row in companies],
    )
    assert (
        values(score_distress(entities, accounts), "score")
        == [pytest.approx(0.25, abs=1e-3)] * 4
    )
    assert all(
        0 < estimate < 3
        for estimate in values(estimate_employees(entities, accounts), "estimate")
    )


def test_currency_feature_supports_high_cardinality(spark):
    cases = [
        (f"{n}-{i}-9", f"C{n}", 100 if n % 2 else 1)
        for n in range(30)
        for i in range(20)
    ]
    entities = make_df(
        spark, ENTITIES, [company(org_id, employees=n) for org_id, _, n in cases]
    )
    accounts = [
        make_accounts_row(org_id, currency=currency, revenue=1e6)
        for org_id, currency, _ in cases
    ]
    estimates = estimate_employees(entities, make_df(spark, ACCOUNTS, accounts))
    assert all(
        0.5 < estimate / n < 2
        for n, estimate in values(estimates, "employees", "estimate")
    )
