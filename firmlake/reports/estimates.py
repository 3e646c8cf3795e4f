"""Population estimates for the register, based on the accounts of the stratified sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.balance import flag_balance
from firmlake.operators.accounts import KEY_FIGURES, filter_company_accounts
from firmlake.operators.entities import filter_by_companies
from firmlake.operators.rates import accounts_in_nok
from firmlake.reports.register import current_stratum


def weighted_register_totals(
    entities: DataFrame,
    sample: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    year: int,
) -> DataFrame:
    """Estimate a year's total in NOK and its standard error for each stratum and key figure.

    ``population`` counts companies that filed for ``year`` or later, grouped by current stratum.
    ``respondents`` counts the sampled ones whose company statement balances and reports the figure
    in a currency with an exchange rate. Respondents are weighted equally within a stratum. The
    standard error assumes sampling without replacement: it is 0 if the whole stratum responded,
    and otherwise null if there is only one respondent.
    """
    filers = entities.filter(F.col("last_accounts_year") >= year)
    statements = flag_balance(
        filter_company_accounts(accounts).filter(F.col("fiscal_year") == year)
    )
    observations = accounts_in_nok(
        filter_by_companies(statements.filter("not balance_flag"), sample), rates
    )
    moments = (
        F.expr(
            f"struct(count({name}_nok) n, avg({name}_nok) mean, var_samp({name}_nok) v) {name}"
        )
        for name in KEY_FIGURES
    )
    return (
        filers.select("org_id", current_stratum().alias("stratum"))
        .join(observations, "org_id", "left")
        .groupBy("stratum")
        .agg(F.count("*").alias("population"), *moments)
        .unpivot(["stratum", "population"], list(KEY_FIGURES), "figure", "answers")
        .select("*", "answers.*")
        .selectExpr(
            "stratum",
            "figure",
            "population",
            "n as respondents",
            "mean as mean_nok",
            "population * mean as total_nok",
            "if(n = population, 0, population * sqrt(try_divide((1 - n / population) * v, n)))"
            " as standard_error_nok",
        )
    )
