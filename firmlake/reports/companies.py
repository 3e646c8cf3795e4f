"""Company-level analytics tables that join multiple sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.accounts import filter_company_accounts
from firmlake.operators.frames import count_by
from firmlake.operators.joins import asof_join
from firmlake.operators.merge import latest_per_key
from firmlake.operators.rates import accounts_in_nok
from firmlake.operators.roles import AUDITOR, MANAGER, is_board_member, is_serving


def company_profiles(
    entities: DataFrame,
    sample: DataFrame,
    accounts: DataFrame,
    roles: DataFrame,
    filing_years: DataFrame,
) -> DataFrame:
    """Build one row per registered company with latest accounts, board size and filing count."""
    financials = filter_company_accounts(accounts).select(
        "org_id", "fiscal_year", "currency", "revenue", "net_profit"
    )
    latest_boards = (
        roles.groupBy("org_id", "snapshot_date")
        .agg(F.count_if(is_board_member()).alias("members"))
        .groupBy("org_id")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            F.max_by("members", "snapshot_date").alias("board_size"),
        )
    )
    return (
        entities.select("org_id", "name", "legal_form", "employees")
        .join(sample.select("org_id", "stratum"), "org_id", "left")
        .join(latest_per_key(financials, ["org_id"], ["fiscal_year"]), "org_id", "left")
        .join(latest_boards, "org_id", "left")
        .join(count_by(filing_years, "org_id", name="filed_years"), "org_id", "left")
        .fillna({"filed_years": 0})
    )


def roles_at_period_end(accounts: DataFrame, roles: DataFrame) -> DataFrame:
    """Join each company statement to its board, manager and auditor as of the period end.

    Later snapshots are excluded, so the result can be used for training without data leakage.
    """
    snapshot_key = ["org_id", "snapshot_date"]
    boards = roles.groupBy(*snapshot_key).agg(
        F.count_if(is_serving() & is_board_member()).alias("board_size"),
        F.bool_or(is_serving() & (F.col("role_group") == MANAGER)).alias("has_manager"),
    )
    # min() on a string column forces a sort-based aggregation, so apply it to auditor rows only.
    auditors = (
        roles.filter(is_serving() & (F.col("role_group") == AUDITOR))
        .groupBy(*snapshot_key)
        .agg(F.min("holder_org_id").alias("auditor_org_id"))
    )
    snapshots = boards.join(auditors, snapshot_key, "left")
    statements = filter_company_accounts(accounts).select(
        "org_id", "fiscal_year", "period_end"
    )
    joined = asof_join(
        statements, snapshots, "org_id", at="period_end", since="snapshot_date"
    )
    return joined.drop("period_end")


def issuer_fundamentals(
    links: DataFrame, prices: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join each linked ticker's annual financials in NOK to its closing price as of period end.

    ``links`` maps ``ticker`` to ``org_id``; pass only high-confidence matches.
    """
    figures = ["revenue", "net_profit", "equity"]
    statements = (
        accounts_in_nok(filter_company_accounts(accounts), rates, figures)
        .join(links.select("ticker", "org_id"), "org_id")
        .select(
            "ticker",
            "fiscal_year",
            "org_id",
            "period_end",
            *(f"{f}_nok" for f in figures),
        )
    )
    closing_prices = prices.selectExpr("ticker", "trade_date as price_date", "close")
    return asof_join(
        statements, closing_prices, "ticker", at="period_end", since="price_date"
    )
