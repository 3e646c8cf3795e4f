"""Daily share prices. The input has one array of bars per ticker, so no shuffle is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.dates import weekdays_between

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")


def _with_daily_bars(quotes: DataFrame) -> DataFrame:
    """Return each ticker's last bar per date as ``days``, ignoring undated and empty bars."""
    has_value = " or ".join(f"b.bar.{name} is not null" for name in OHLCV_COLUMNS)
    indexed_bars = "transform(bars, (bar, i) -> struct(bar.trade_date as day, i as place, bar as bar))"
    sorted_bars = (
        f"sort_array(filter({indexed_bars}, b -> b.day is not null and ({has_value})))"
    )
    return quotes.selectExpr("ticker", f"{sorted_bars} as ordered").selectExpr(
        "ticker",
        "filter(ordered, (b, i) -> not b.day <=> get(ordered, i + 1).day).bar as days",
    )


def prices_to_long(quotes: DataFrame) -> DataFrame:
    """Return one row per ticker and trading day that has a closing price."""
    return (
        _with_daily_bars(quotes)
        .select("ticker", F.inline_outer("days"))
        .filter("close is not null")
    )


def price_series_quality(quotes: DataFrame) -> DataFrame:
    """Summarize the date range and gaps of each ticker's series. Holidays count as missing."""
    day_count = F.coalesce(F.array_size("days"), F.lit(0))
    first_date = F.array_min("days.trade_date")
    last_date = F.array_max("days.trade_date")
    non_null_ratios = (
        F.expr(
            f"try_divide(array_size(array_compact(days.{name})), size(days)) as {name}_share"
        )
        for name in ("close", "volume")
    )
    return _with_daily_bars(quotes).select(
        "ticker",
        day_count.alias("day_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        (weekdays_between(first_date, last_date) - day_count).alias("missing_weekdays"),
        *non_null_ratios,
    )
