"""Extract named columns from CSV files with varying separators and column orders.

Spark's CSV reader needs one layout for all files. Here each file is held in a single row and
parsed using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# A record ends at the next line break outside a quoted field.
_RECORD_PATTERN = rf'(?:(?<![^,;\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|")++'


def _split_on_separator(record: str, separator: str) -> str:
    field_pattern = (
        f"{separator}({_QUOTED_FIELD_PATTERN}(?![^{separator}])|[^{separator}]*+)"
    )
    return f"regexp_extract_all(concat('{separator}', {record}), r'{field_pattern}', 1)"


def _split_record(record: str) -> str:
    return f"if(_has_commas, {_split_on_separator(record, ',')}, {_split_on_separator(record, ';')})"


def _unquote(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} like '"%"', {unquoted}, {field})"""


def parse_csv(files_df: DataFrame, text_col: str, columns: Sequence[str]) -> DataFrame:
    """Add ``lines`` (a struct of ``columns`` as strings per data record) and ``missing_columns``.

    The separator is a comma, or a semicolon if splitting the header on commas gives one field.
    Fields may be quoted. Header matching is case-insensitive; a BOM and blank lines are ignored.
    """
    without_bom = f"trim(leading '\N{BYTE ORDER MARK}' from {text_col})"
    records = rf"filter(regexp_extract_all({without_bom}, r'{_RECORD_PATTERN}', 0), r -> r rlike r'\S')"
    header = "coalesce(get(_records, 0), '')"
    column_indices = (
        rf"""int(array_position(transform(_titles, t -> t rlike r'(?i)^\s*"?{name}"?\s*$'),"""
        f" true)) - 1 as _{name}"
        for name in columns
    )
    fields = f"transform(slice(_records, 2, size(_records)), record -> {_split_record('record')})"
    projection = ", ".join(
        f"{_unquote(f'get(fields, _{name})')} as {name}" for name in columns
    )
    missing_columns = ", ".join(f"if(_{name} < 0, '{name}', null)" for name in columns)
    return (
        files_df.selectExpr("*", f"{records} as _records")
        .selectExpr("*", f"size({_split_on_separator(header, ',')}) > 1 as _has_commas")
        .selectExpr("*", f"{_split_record(header)} as _titles")
        .selectExpr("*", *column_indices)
        .selectExpr(
            *files_df.columns,
            f"transform({fields}, fields -> struct({projection})) as lines",
            f"array_compact(array({missing_columns})) as missing_columns",
        )
    )
