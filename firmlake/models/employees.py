"""Estimate employee counts from financials, since the register lacks them for most companies."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.models.features import build_company_features, fit_linear, latest_non_null
from firmlake.store.scratch import materialize, materialize_measured

# Linear spline knots in ln(revenue); employee counts for small firms are all near zero.
_SPLINE_KNOTS = (12, 14, 16, 18)
# Shrink each currency's offset as if it had this many extra companies with zero residual.
_PRIOR_COMPANIES = 2


def _has_employee_count() -> Column:
    return F.col("employees") >= 0


def estimate_employees(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return an employee ``estimate`` and the registered count for each company with accounts.

    Fits a ridge regression of log employees on log revenue and assets, using non-holdout companies
    with a known count. If there are none, every estimate is 0. The mean residual per currency is
    then added as an offset, serving as a proxy for the exchange rate.
    """
    aggregations = {
        "log_revenue": F.avg(F.ln("revenue")),
        "newest_log_revenue": latest_non_null(F.ln("revenue")),
        "log_assets": F.avg(F.ln("assets")),
        "currency": latest_non_null(F.col("currency")),
    }
    is_training = _has_employee_count() & ~F.col("held_out")
    training_employees = F.when(is_training, F.col("employees"))
    companies, training_stats = materialize_measured(
        build_company_features(
            entities.select("org_id", "employees"), accounts, aggregations
        ),
        fewest=F.min(training_employees),
        most=F.max(training_employees),
    )
    estimate = F.lit(float(training_stats["most"] or 0))
    if training_stats["fewest"] != training_stats["most"]:
        training_df = companies.filter(is_training)
        regression = LinearRegression(solver="normal", regParam=0.003)
        log_prediction = fit_linear(
            regression, training_df, F.log1p("employees"), _build_features()
        )
        offset = F.sum(F.log1p("employees") - log_prediction) / (
            F.count("*") + _PRIOR_COMPANIES
        )
        offsets = materialize(
            training_df.groupBy("currency").agg(F.round(offset, 6).alias("offset"))
        )
        companies = companies.join(offsets, "currency", "left").fillna({"offset": 0})
        estimate = F.least(
            F.greatest(F.expm1(log_prediction + F.col("offset")), F.lit(0.0)), estimate
        )
    return companies.select(
        "org_id", "employees", "held_out", estimate.alias("estimate")
    )


def _build_features() -> list[Column]:
    log_size = F.coalesce("log_revenue", "log_assets")
    return [
        log_size,
        *(F.greatest(log_size - knot, F.lit(0.0)) for knot in _SPLINE_KNOTS),
        F.col("log_assets") - log_size,
        F.col("newest_log_revenue") - log_size,
        *map(F.isnull, ("log_revenue", "log_assets", log_size)),
    ]


def employee_accuracy(estimates: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute log error for the model and a median baseline."""
    labelled = estimates.filter(_has_employee_count())
    median = (
        labelled.filter("not held_out")
        .agg(F.percentile_approx("employees", 0.5))
        .scalar()
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("employees")))

    return (
        labelled.filter("held_out")
        .withColumn("median", median)
        .agg(
            F.count("*").alias("held_out"),
            mean_abs_log_error("estimate").alias("model_error"),
            mean_abs_log_error("median").alias("median_error"),
        )
    )
