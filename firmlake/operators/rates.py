"""Parse downloaded exchange rate files and convert financial statements to NOK."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.csv import parse_csv
from firmlake.functions.json import DATE, DOUBLE
from firmlake.operators.accounts import KEY_FIGURES
from firmlake.operators.merge import latest_per_key
from firmlake.tables import FX_RATES

HOME_CURRENCY = "NOK"

# Columns read from a rate file. OBS_VALUE is the price of 10 ** UNIT_MULT units.
_FILE_COLUMNS = ("BASE_CUR", "TIME_PERIOD", "OBS_VALUE", "UNIT_MULT")


def parse_rate_files(files: DataFrame) -> DataFrame:
    """Parse each CSV file into a ``rates`` array in line order, in NOK per currency unit.

    A missing column or a single invalid line sets ``problem``, which rejects the entire file.
    """
    price = DOUBLE.sql("trim(l.OBS_VALUE)")
    exponent = f"if(coalesce(trim(l.UNIT_MULT), '') = '', 0, {DOUBLE.sql('trim(l.UNIT_MULT)')})"
    rates = f"""transform(lines, l -> struct(
        if(trim(l.BASE_CUR) = '', null, l.BASE_CUR) as currency,
        {DATE.sql("l.TIME_PERIOD")} as rate_date,
        try_divide({price}, power(10, {exponent})) as rate))"""
    is_invalid = "transform(rates, r -> r.currency is null or r.rate_date is null or r.rate is null)"
    error_message = f"""coalesce(
        concat('no column ', get(missing_columns, 0)),
        concat('bad value on data line ', nullif(array_position({is_invalid}, true), 0)))"""
    return (
        parse_csv(files, "content", _FILE_COLUMNS)
        # Use a generator so that a filter on `problem` cannot make Spark parse the file again.
        .selectExpr("*", f"explode(array({rates})) as rates").selectExpr(
            "file_id", "fetched_at", f"{error_message} as problem", "rates"
        )
    )


def get_daily_rates(parsed_files: DataFrame) -> DataFrame:
    """Return one rate per currency and day, keeping its last entry in the latest valid file."""
    rate_rows = (
        parsed_files.filter("problem is null")
        .select("fetched_at", "file_id", F.posexplode("rates").alias("line_no", "line"))
        .select("line.*", "fetched_at", "file_id", "line_no")
    )
    latest_rates = latest_per_key(
        rate_rows, FX_RATES.key, ["fetched_at", "file_id", "line_no"]
    )
    return latest_rates.select(*FX_RATES.columns)


def accounts_in_nok(
    accounts: DataFrame, rates: DataFrame, figures: Sequence[str] = KEY_FIGURES
) -> DataFrame:
    """Add the ``rate`` as of each statement's period end, and ``<figure>_nok`` columns.

    Each rate is valid until the next one, and the latest is open-ended. Statements with no
    effective rate get nulls. Rates are forward-filled to allow plain equi-joins, so statements
    are not shuffled as long as the rates are small enough to broadcast.
    """
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    intervals = rates.select(
        F.col("currency").alias("_currency"),
        F.struct("rate_date", "rate").alias("quote"),
        F.date_sub(next_date, 1).alias("until"),
    )
    daily_rates = intervals.select(
        "_currency",
        F.explode(F.sequence("quote.rate_date", "until")).alias("_day"),
        "quote",
    )
    latest_rates = intervals.filter("until is null").selectExpr(
        "_currency as _open", "quote as newest"
    )
    effective_quote = F.coalesce("quote", "newest")
    is_home_currency = F.col("currency") == HOME_CURRENCY
    rate = F.when(is_home_currency, 1.0).otherwise(effective_quote["rate"])
    return (
        accounts.join(
            daily_rates, F.expr("currency = _currency and period_end = _day"), "left"
        )
        .join(
            latest_rates,
            F.expr("currency = _open and period_end >= newest.rate_date"),
            "left",
        )
        .select(
            *accounts.columns,
            F.when(~is_home_currency, effective_quote["rate_date"]).alias("rate_date"),
            rate.alias("rate"),
            *((F.col(figure) * rate).alias(f"{figure}_nok") for figure in figures),
        )
    )
