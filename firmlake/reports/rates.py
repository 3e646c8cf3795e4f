"""Reports on the available exchange rates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_fx(rates: DataFrame) -> DataFrame:
    """Return the latest rate, year range and last fetch time for each currency."""
    return rates.groupBy("currency").agg(
        F.max("rate_date").alias("rate_date"),
        F.max_by("rate", "rate_date").alias("rate"),
        F.year(F.min("rate_date")).alias("first_year"),
        F.year(F.max("rate_date")).alias("last_year"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def fx_catalog(rates: DataFrame) -> DataFrame:
    """Return one row with all currencies, the overall year range and the last fetch time."""
    return latest_fx(rates).agg(
        F.sort_array(F.collect_set("currency")).alias("currencies"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def fx_series(
    rates: DataFrame, currencies: Collection[str], from_year: int, to_year: int
) -> DataFrame:
    """Return daily rates for the given currencies and inclusive year range, ordered by date."""
    in_range = F.col("rate_date").between(date(from_year, 1, 1), date(to_year, 12, 31))
    filtered = rates.filter(F.col("currency").isin(list(currencies)) & in_range)
    return filtered.select("currency", "rate_date", "rate").orderBy(
        "rate_date", "currency"
    )
