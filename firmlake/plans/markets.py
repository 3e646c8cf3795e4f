"""Queries for exchange rates, share prices and share issuers."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs.dashboard import CHARTED_CURRENCIES, CHARTED_YEARS
from firmlake.jobs.shares import load_shares
from firmlake.operators import linking, prices
from firmlake.plans.dataset import NOW, Dataset
from firmlake.reports import companies, rates
from firmlake.sources.landing import Landing
from firmlake.tables import ISSUERS, SHARE_PRICES


def latest_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange rate and the years covered for each currency."""
    return rates.latest_fx(Dataset(spark, data_dir).fx_rates)


def fx_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currencies and years available for charting."""
    return rates.fx_catalog(Dataset(spark, data_dir).fx_rates)


def fx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily USD and EUR exchange rates for the last six complete years."""
    fx_rates = Dataset(spark, data_dir).fx_rates
    return rates.fx_series(
        fx_rates, CHARTED_CURRENCIES, NOW.year - CHARTED_YEARS, NOW.year - 1
    )


def prices_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape quotes to long format, with one row per ticker and trading day."""
    return prices.prices_to_long(Landing(spark, data_dir).quotes())


def load_share_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed quotes and return share prices with the issuer's ``org_id``, if known."""
    dataset = Dataset(spark, data_dir)
    load_shares(
        dataset.store, dataset.landing.quotes(), dataset.landing.verified_links()
    )
    links = dataset.store.read(ISSUERS).select("ticker", "org_id")
    return dataset.store.read(SHARE_PRICES).join(links, "ticker")


def link_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tickers to registered companies and write a CSV for reviewing uncertain matches."""
    dataset = Dataset(spark, data_dir)
    links = linking.link_issuers(dataset.landing.quotes(), dataset.entities)
    return dataset.outputs.publish("issuer_links", links, "csv").rows


def issuer_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual financials and period-end prices for tickers with an exact name match."""
    dataset = Dataset(spark, data_dir)
    quotes = dataset.landing.quotes()
    links = linking.link_by_exact_name(quotes, dataset.entities)
    closing_prices = prices.prices_to_long(quotes)
    return companies.issuer_fundamentals(
        links, closing_prices, dataset.accounts, dataset.fx_rates
    )
