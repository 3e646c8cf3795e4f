"""Extract key figures from the text of filed annual reports.

The accounts source only provides a company's latest year, while its filed reports go back much
further. They land as one row of text per page, from either a PDF text layer or OCR output, with
table cells delimited by tabs or by two or more spaces. A statement consists of a title, an
optional unit, a heading listing its years, and one line per figure.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.balance import flag_balance
from firmlake.operators.accounts import COMPANY_ACCOUNTS, GROUP_ACCOUNTS
from firmlake.operators.merge import earliest_per_key, latest_per_key
from firmlake.operators.rates import HOME_CURRENCY
from firmlake.tables import ACCOUNTS

PAGE_KEY = ("org_id", "fiscal_year", "page_no")
_READING_COLUMNS = ("year", "accounts_type", "figure", "amount")

# Statement titles and total-line captions used in Norwegian income statements and balance sheets.
_ACCOUNTS_TYPE_BY_TITLE = {
    "Resultatregnskap": COMPANY_ACCOUNTS,
    "Balanse": COMPANY_ACCOUNTS,
    "Konsernresultatregnskap": GROUP_ACCOUNTS,
    "Konsernbalanse": GROUP_ACCOUNTS,
    "Resultatregnskap konsern": GROUP_ACCOUNTS,
    "Balanse konsern": GROUP_ACCOUNTS,
}
_FIGURE_BY_CAPTION = {
    "Sum driftsinntekter": "revenue",
    "Sum inntekter": "revenue",
    "Driftsresultat": "operating_profit",
    "Resultat før skattekostnad": "pretax_profit",
    "Ordinært resultat før skattekostnad": "pretax_profit",
    "Årsresultat": "net_profit",
    "Sum eiendeler": "assets",
    "Sum anleggsmidler": "fixed_assets",
    "Sum omløpsmidler": "current_assets",
    "Sum egenkapital": "equity",
    "Sum innskutt egenkapital": "paid_in_equity",
    "Sum opptjent egenkapital": "retained_equity",
    "Sum gjeld": "liabilities",
    "Sum kortsiktig gjeld": "current_liabilities",
    "Sum langsiktig gjeld": "long_term_liabilities",
    "Sum egenkapital og gjeld": "equity_and_liabilities",
}
FIGURES = tuple(dict.fromkeys(_FIGURE_BY_CAPTION.values()))

# Map the tokens in a unit label to a power of ten and a currency code.
_UNIT_EXPONENTS = {"": 0, "hele": 0, "tusen": 3, "1000": 3, "mill": 6, "mill.": 6}
_CURRENCY_CODES = ("NOK", "USD", "EUR", "SEK", "DKK", "GBP", "CAD", "CHF")
_CURRENCIES = {**dict(zip(_CURRENCY_CODES, _CURRENCY_CODES)), "kroner": HOME_CURRENCY}

# Whitespace variants and characters that OCR confuses, paired with their canonical replacements.
_CONFUSABLE_CHARS = ("oøliå\r\N{NO-BREAK SPACE}\N{MINUS SIGN}", "0011a  -")


def _normalize_text(text: str) -> str:
    """Normalize text for matching by lowercasing it and replacing confusable characters."""
    return text.lower().replace("rn", "m").translate(str.maketrans(*_CONFUSABLE_CHARS))


def _regex_alternation(terms: Iterable[str]) -> str:
    return "|".join(re.escape(_normalize_text(term)) for term in terms if term)


_UNIT_PATTERN = f"{_normalize_text('Beløp i')}:? (?:({_regex_alternation(_UNIT_EXPONENTS)}) )?({_regex_alternation(_CURRENCIES)})"
_YEAR_PATTERN = r"(?:\d\d\.\d\d\.)?\d{4}"
_HEADING_PATTERN = rf"^(?:{_UNIT_PATTERN}\t)?((?:{_normalize_text('Note')}\t)?{_YEAR_PATTERN}(?:\t{_YEAR_PATTERN})*+)\z"
_NUMBER_PATTERN = r"(?:\d{1,3}(?:[ .]\d{3})++|\d+)(?:,\d+)?"


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each page."""
    return latest_per_key(pages, PAGE_KEY, ["fetched_at", "page_id"])


def extract_report_figures(pages: DataFrame) -> DataFrame:
    """Run :func:`extract_page_readings` and :func:`build_statements` on the latest pages."""
    return build_statements(extract_page_readings(get_latest_pages(pages)))


def extract_page_readings(pages: DataFrame) -> DataFrame:
    """Return one row per ``amount`` that maps unambiguously to a ``figure`` and ``year``.

    Titles, headings and units are forward-filled within each page. A line is kept only if it
    follows a title, which excludes notes and prose, and its heading includes the report's fiscal
    year; later years are dropped. Without a unit, amounts are unscaled and ``currency`` is null.
    Lines with too few or too many cells, or whose first amount could be a note reference, are
    dropped as ambiguous.
    """
    normalized = F.translate(
        F.replace(F.lower("text"), F.lit("rn"), F.lit("m")), *_CONFUSABLE_CHARS
    )
    line = F.regexp_replace(F.btrim("raw_line", F.lit(" \t")), r"[ \t]{2,}+", "\t")
    first_cell = F.substring_index("line", "\t", 1)
    header_cols = {
        "accounts_type": _lookup_cell(first_cell, _ACCOUNTS_TYPE_BY_TITLE),
        "unit": _parse_unit(first_cell),
        "heading": F.nullif(F.regexp_extract("line", _HEADING_PATTERN, 3), F.lit("")),
    }
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("line_no")
    years = F.regexp_extract_all("heading", F.lit(r"\d{4}"), 0).cast("array<int>")
    has_note = f"startswith(heading, '{_normalize_text('note')}')"
    is_unambiguous = rf"""case size(cells) - size(years)
        when 1 then not ({has_note} and get(cells, 1) rlike r'^[1-9][0-9]?\z')
        when 2 then {has_note}
    end"""
    cell = F.expr("get(cells, size(cells) - size(years) + column)")
    return (
        pages.select(
            "*", F.posexplode(F.split(normalized, "\n")).alias("line_no", "raw_line")
        )
        .select(*PAGE_KEY, "fetched_at", "line_no", line.alias("line"))
        .withColumns(
            {
                name: F.last(header_cols[name], True).over(page_window)
                for name in header_cols
            }
        )
        .withColumns({"cells": F.split("line", "\t"), "years": years})
        .withColumn("figure", _lookup_cell(first_cell, _FIGURE_BY_CAPTION))
        .filter(f"array_contains(years, fiscal_year) and {is_unambiguous}")
        .select("*", F.posexplode("years").alias("column", "year"))
        .filter("year <= fiscal_year")
        .withColumn(
            "amount", _parse_amount(cell, F.coalesce("unit.exponent", F.lit(0)))
        )
        .select(
            *PAGE_KEY,
            "fetched_at",
            "line_no",
            "column",
            "unit.currency",
            *_READING_COLUMNS,
        )
        .dropna(subset=_READING_COLUMNS)
    )


def build_statements(readings: DataFrame) -> DataFrame:
    """Build one statement per company, year and accounts type, with a balance check.

    A year's own report takes precedence. The prior-year comparative column of a later report
    fills in missing years and unreadable figures. Each statement uses the first declared currency
    and excludes amounts in other or unspecified currencies. Unreadable figures are null, and
    misread figures are usually caught by ``balance_flag``.
    """
    position = F.struct("fiscal_year", "page_no", "line_no", "column")

    def get_first_amount(figure: str) -> Column:
        return F.min_by("amount", F.when(F.col("figure") == figure, position)).alias(
            figure
        )

    per_currency = (
        readings.groupBy("org_id", "year", "accounts_type", "currency")
        .agg(
            *map(get_first_amount, FIGURES),
            F.max("fetched_at").alias("fetched_at"),
            F.struct(F.isnull("currency"), F.min(position)).alias("precedence"),
        )
        .withColumnRenamed("year", "fiscal_year")
    )
    statements = earliest_per_key(per_currency, ACCOUNTS.key, ["precedence"])
    return flag_balance(statements.drop("precedence"))


def _lookup_cell(cell: Column, mapping: Mapping[str, object]) -> Column:
    keys = F.lit(list(map(_normalize_text, mapping)))
    values = F.lit(list(mapping.values()))
    return F.try_element_at(F.map_from_arrays(keys, values), cell)


def _parse_unit(cell: Column) -> Column:
    """Parse a unit label into its power of ten and currency, or null if it does not match."""
    pattern = rf"^{_UNIT_PATTERN}\z"
    unit = F.struct(
        _lookup_cell(F.regexp_extract(cell, pattern, 1), _UNIT_EXPONENTS).alias(
            "exponent"
        ),
        _lookup_cell(F.regexp_extract(cell, pattern, 2), _CURRENCIES).alias("currency"),
    )
    return F.when(cell.rlike(pattern), unit)


def _parse_amount(cell: Column, exponent: Column) -> Column:
    """Parse amounts like ``1 234,5``, ``-1.234``, ``(1 234)`` or ``-`` (zero); null if invalid."""
    digits = F.translate(cell, ",( .)", ".-")
    scaled = F.concat(F.when(cell == "-", "0").otherwise(digits), F.lit("e"), exponent)
    amount = F.when(
        cell.rlike(rf"^(?:-|-?{_NUMBER_PATTERN}|\({_NUMBER_PATTERN}\))$"),
        scaled.try_cast("double"),
    )
    return F.when(F.abs(amount) < float("inf"), amount)
