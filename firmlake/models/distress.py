"""Estimate the probability that a company is bankrupt or in liquidation from its financials."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.measures import is_set
from firmlake.models.features import build_company_features, fit_linear, latest_non_null
from firmlake.operators.entities import DISTRESS_FLAGS
from firmlake.operators.frames import literal_frame
from firmlake.store.scratch import materialize_measured

# Solvency, profitability and liquidity features. Ratios are currency-independent.
_RATIOS = {
    "equity_ratio": ("equity", "assets"),
    "debt_ratio": ("liabilities", "assets"),
    "return_on_assets": ("net_profit", "assets"),
    "operating_margin": ("operating_profit", "revenue"),
    "short_debt_ratio": ("current_liabilities", "current_assets"),
}
_MAX_RATIO = 2.0


def _clipped_ratio(numerator: str, denominator: str) -> Column:
    ratio = F.col(numerator) / F.col(denominator)
    clipped = F.least(F.greatest(ratio, F.lit(-_MAX_RATIO)), F.lit(_MAX_RATIO))
    return F.when(F.col(numerator).isNotNull() & (F.col(denominator) > 0), clipped)


def score_distress(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the ``distressed`` label for each company with accounts.

    Fits a logistic regression on each ratio's latest value and multi-year mean, excluding holdout
    companies. If the training set has only one class, every company gets the same score.
    """
    aggregations = {}
    for name, operands in _RATIOS.items():
        aggregations |= {
            name: latest_non_null(_clipped_ratio(*operands)),
            f"mean_{name}": F.avg(_clipped_ratio(*operands)),
        }
    labels = entities.select(
        "org_id", F.greatest(*map(is_set, DISTRESS_FLAGS)).alias("distressed")
    )
    companies, training_stats = materialize_measured(
        build_company_features(labels, accounts, aggregations),
        base_rate=F.avg(F.when(~F.col("held_out"), F.col("distressed").cast("double"))),
    )
    base_rate = training_stats["base_rate"] or 0.0
    score = F.lit(base_rate)
    if 0 < base_rate < 1:
        log_odds = fit_linear(
            LogisticRegression(regParam=0.01, tol=1e-4),
            companies.filter("not held_out"),
            F.col("distressed"),
            [*map(F.col, aggregations), *map(F.isnull, _RATIOS)],
        )
        score = 1 / (1 + F.exp(-log_odds))
    return companies.select("org_id", "distressed", "held_out", score.alias("score"))


def distress_accuracy(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC on the holdout set. The AUC is null unless both classes are present."""
    held_out = scores.filter("held_out").selectExpr("score", "int(distressed) as label")
    num_companies, num_distressed = held_out.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    auc = None
    if 0 < num_distressed < num_companies:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(held_out)
    columns = {"held_out": "bigint", "distressed": "bigint", "area_under_roc": "double"}
    return literal_frame(
        scores.sparkSession, [(num_companies, num_distressed, auc)], columns
    )
