"""Balance sheet reconciliation checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed imbalance as a fraction of total assets, since amounts are rounded when filed.
BALANCE_TOLERANCE = 0.001


def is_material(gap: Column, tolerance: float = BALANCE_TOLERANCE) -> Column:
    """Return whether ``gap`` relative to assets exceeds ``tolerance``; false for a null gap."""
    relative_gap = F.abs(gap) / F.greatest(F.abs("assets"), F.lit(1.0))
    return F.coalesce(relative_gap > tolerance, F.lit(False))


def flag_balance(
    accounts: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Add ``balance_gap`` (assets minus equity and liabilities) and flag material gaps.

    If any of the three amounts is null, the gap is null and ``balance_flag`` is false.
    """
    gap = F.col("assets") - (F.col("equity") + F.col("liabilities"))
    return accounts.withColumns(
        {"balance_gap": gap, "balance_flag": is_material(gap, tolerance)}
    )
