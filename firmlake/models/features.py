"""Shared helpers for building per-company features and fitting linear models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.accounts import filter_company_accounts

# Companies whose org_id ends in one of these digits are held out from training for evaluation.
HOLDOUT_DIGITS = ("0", "1", "2")

# Floating-point sums across partitions vary slightly between runs; round for reproducibility.
_WEIGHT_DECIMALS = 6


def latest_non_null(value: Column) -> Column:
    """Return an aggregate that selects the latest non-null ``value`` by fiscal year."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("fiscal_year")))


def build_company_features(
    entities: DataFrame, accounts: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Return companies with standalone accounts, adding ``aggregations`` and ``held_out``."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    per_company = filter_company_accounts(accounts).groupBy("org_id").agg(*agg_exprs)
    held_out = F.substring("org_id", -1, 1).isin(*HOLDOUT_DIGITS)
    return entities.join(per_company, "org_id").withColumn("held_out", held_out)


def fit_linear(
    estimator: Estimator,
    training_df: DataFrame,
    label: Column,
    features: Sequence[Column],
) -> Column:
    """Fit a linear model and return its linear predictor as a column. Null features count as 0."""
    values = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    vector = array_to_vector(F.array(*values))
    model = estimator.fit(
        training_df.select(label.cast("double"), vector).toDF("label", "features")
    )
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    terms = (value * weight for value, weight in zip(values, weights, strict=True))
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))
