"""Data quality and distribution reports for accounts. Only ``_nok`` amounts are converted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.balance import flag_balance, is_material
from firmlake.functions.measures import share, true_ratio
from firmlake.operators.accounts import filter_company_accounts, enrich_accounts
from firmlake.operators.entities import industry_division
from firmlake.operators.frames import count_by
from firmlake.operators.profiling import value_counts
from firmlake.operators.rates import HOME_CURRENCY, accounts_in_nok

# Clip the equity ratio (equity / assets) to this range so outliers do not distort the histogram.
MIN_EQUITY_RATIO = -1.0
MAX_EQUITY_RATIO = 1.5

HEADLINE_FIGURES = ("revenue", "net_profit", "assets")

# Maps each balance sheet total to the two components that should sum to it.
_COMPONENTS_BY_TOTAL = {
    "assets": ("fixed_assets", "current_assets"),
    "equity": ("paid_in_equity", "retained_equity"),
    "liabilities": ("current_liabilities", "long_term_liabilities"),
    "equity_and_liabilities": ("equity", "liabilities"),
}


def flagged_accounts(
    accounts: DataFrame, sample: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return unbalanced statements with company name and stratum, largest discrepancy first."""
    key_cols = ("org_id", "fiscal_year", "accounts_type")
    return (
        enrich_accounts(accounts, sample, entities)
        .filter("balance_flag")
        .select(*key_cols, "name", "stratum", "assets", "balance_gap", "currency")
        .orderBy(F.abs("balance_gap").desc(), *key_cols)
    )


def accounts_kpis(accounts: DataFrame) -> DataFrame:
    """Return the statement count and the fractions that are flagged or not known to be in NOK."""
    return flag_balance(accounts).agg(
        F.count("*").alias("statements"),
        share("balance_flag").alias("flagged_share"),
        share(~F.col("currency").eqNullSafe(HOME_CURRENCY)).alias("foreign_share"),
    )


def balance_diagnosis(accounts: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Count statements by balance check result, along with totals that fail to reconcile.

    The ``verdict`` is ``material`` if flagged, ``exact`` if within ``tolerance``, ``rounded`` in
    between, and ``incomplete`` if the gap is null. The ``*_off`` columns count totals that differ
    materially from the sum of their components, showing which total is unreliable.
    """
    verdict = (
        F.when(F.isnull("balance_gap"), "incomplete")
        .when(F.col("balance_flag"), "material")
        .when(F.abs("balance_gap") <= tolerance, "exact")
        .otherwise("rounded")
    )
    mismatch_counts = (
        F.count_if(is_material(F.col(total) - (F.col(left) + F.col(right)))).alias(
            f"{total}_off"
        )
        for total, (left, right) in _COMPONENTS_BY_TOTAL.items()
    )
    return (
        flag_balance(accounts)
        .groupBy(verdict.alias("verdict"))
        .agg(F.count("*").alias("statements"), *mismatch_counts)
    )


def revenue_magnitudes(accounts: DataFrame) -> DataFrame:
    """Count statements by order of magnitude of revenue, for positive revenue only."""
    magnitude = F.floor(F.log10("revenue")).cast("int").alias("magnitude")
    counts = count_by(accounts.filter("revenue > 0"), magnitude, name="statements")
    return counts.orderBy("magnitude")


def profit_magnitudes(accounts: DataFrame, smallest: float = 1000.0) -> DataFrame:
    """Count statements by order of magnitude of net profit, negated for losses.

    Statements whose absolute net profit is below ``smallest`` are excluded.
    """
    abs_profit = F.abs("net_profit")
    magnitude = (
        (F.signum("net_profit") * F.floor(F.log10(abs_profit)))
        .cast("int")
        .alias("magnitude")
    )
    counts = count_by(
        accounts.filter(abs_profit >= smallest), magnitude, name="statements"
    )
    return counts.orderBy("magnitude")


def equity_ratio_histogram(accounts: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of equity / assets, clipping outliers into the edge bins."""
    bins_per_unit = bins / (MAX_EQUITY_RATIO - MIN_EQUITY_RATIO)
    ratio = F.col("equity") / F.col("assets")
    clipped = F.least(
        F.greatest(ratio, F.lit(MIN_EQUITY_RATIO)), F.lit(MAX_EQUITY_RATIO)
    )
    bin_index = F.least(
        F.floor((clipped - MIN_EQUITY_RATIO) * bins_per_unit), F.lit(bins - 1)
    )
    valid_accounts = accounts.filter("equity is not null and assets > 0")
    scaled_bin_start = F.col("bin") + MIN_EQUITY_RATIO * bins_per_unit
    return count_by(
        valid_accounts, bin_index.cast("int").alias("bin"), name="statements"
    ).select(
        "bin",
        (scaled_bin_start / bins_per_unit).alias("bin_from"),
        ((scaled_bin_start + 1) / bins_per_unit).alias("bin_to"),
        "statements",
    )


def accounts_per_year(accounts: DataFrame) -> DataFrame:
    """Count statements per fiscal year to show data freshness."""
    return count_by(accounts, "fiscal_year", name="statements").orderBy("fiscal_year")


def accounts_value_counts(accounts: DataFrame, keep_null: bool = False) -> DataFrame:
    """Return value counts for currency, accounting rules and layout."""
    counts = value_counts(
        accounts, ["currency", "accounting_rules", "layout"], keep_null
    )
    return counts.withColumnRenamed("rows", "statements")


def accounts_hit_rate(reconciled: DataFrame) -> DataFrame:
    """Return the accounts source's hit rate and HTTP error count per stratum."""
    hit_rates = reconciled.groupBy("stratum").agg(
        F.count("*").alias("companies"),
        share("found").alias("found_share"),
        F.count("http_error").alias("http_errors"),
    )
    return hit_rates.orderBy(F.desc("found_share"), "stratum")


def balance_summary(reconciled: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Summarize how often and by how much assets differ from reported equity and liabilities."""
    abs_gap = F.abs("assets_gap")
    return reconciled.filter("found").agg(
        F.count("*").alias("companies"),
        F.count(abs_gap).alias("with_gap"),
        true_ratio(abs_gap > tolerance).alias("off_share"),
        F.max(abs_gap).alias("max_gap"),
    )


def industry_financials(
    accounts: DataFrame, entities: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum usable company accounts in NOK by industry division and fiscal year.

    A statement is ``usable`` if it balances and its currency has an exchange rate.
    """
    converted = accounts_in_nok(
        flag_balance(filter_company_accounts(accounts)), rates, HEADLINE_FIGURES
    )
    is_usable = F.col("rate").isNotNull() & ~F.col("balance_flag")
    amount_cols = [f"{figure}_nok" for figure in HEADLINE_FIGURES]
    return (
        converted.join(entities.select("org_id", "industry_code"), "org_id", "left")
        .groupBy(
            F.coalesce(industry_division(), F.lit("unknown")).alias("division"),
            "fiscal_year",
        )
        .agg(
            F.count("*").alias("statements"),
            F.count_if(is_usable).alias("usable"),
            *(
                F.sum(F.when(is_usable, F.col(name))).alias(name)
                for name in amount_cols
            ),
        )
    )


def accounts_growth(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare statements year over year, converted to NOK at each year's own exchange rate."""
    year_window = Window.partitionBy("org_id", "accounts_type").orderBy("fiscal_year")
    figures = F.struct("fiscal_year", "revenue_nok", "net_profit_nok")
    return (
        accounts_in_nok(accounts, rates, ["revenue", "net_profit"])
        .withColumn("previous", F.lag(figures).over(year_window))
        .filter("previous.fiscal_year + 1 = fiscal_year")
        .selectExpr(
            "org_id",
            "fiscal_year",
            "accounts_type",
            "revenue_nok",
            "previous.revenue_nok as previous_revenue_nok",
            "if(previous.revenue_nok > 0, revenue_nok / previous.revenue_nok, null) revenue_factor",
            "net_profit_nok",
            "previous.net_profit_nok as previous_net_profit_nok",
        )
    )


def approx_key_figure_quantiles(
    accounts: DataFrame, figures: Sequence[str] = HEADLINE_FIGURES, accuracy: int = 1000
) -> DataFrame:
    """Approximate p10, p50 and p90 of NOK-denominated company accounts per year and figure.

    Mergeable sketches avoid sorting a whole year in a single partition. Each quantile is an
    observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = (
        filter_company_accounts(accounts)
        .filter(F.col("currency") == HOME_CURRENCY)
        .groupBy("fiscal_year")
        .agg(
            *(
                F.struct(
                    F.count(figure).alias("statements"),
                    F.percentile_approx(figure, [0.1, 0.5, 0.9], accuracy).alias("at"),
                ).alias(figure)
                for figure in figures
            )
        )
    )
    return (
        quantiles.unpivot("fiscal_year", list(figures), "figure", "q")
        .filter("q.statements > 0")
        .selectExpr(
            "fiscal_year",
            "figure",
            "q.statements",
            "q.at[0] p10",
            "q.at[1] p50",
            "q.at[2] p90",
        )
    )
