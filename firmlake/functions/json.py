"""Parse JSON strings into typed columns using a fixed schema.

Upstream documents have two distinct kinds of error. Malformed JSON (anything but one complete
value) invalidates the whole document. An invalid value in a well-formed document only nulls its own
column. Documents are therefore parsed with untyped leaves, and each leaf is validated separately.
"""

import re
import uuid
from collections.abc import Iterable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from firmlake.functions.expressions import let, quoted, running


class FieldType(NamedTuple):
    """A JSON leaf's target column type, parsed type and conversion SQL.

    In ``reader``, ``@`` is a placeholder for the parsed leaf.
    """

    column_type: str
    leaf_type: str
    reader: str

    def sql(self, leaf: str) -> str:
        """Return SQL that converts the parsed value ``leaf``, yielding null if it is invalid."""
        return self.reader.replace("@", leaf)


def _regex_field_type(column_type: str, pattern: str) -> FieldType:
    cast_sql = rf"if(@ rlike r'^{pattern}\z', try_cast(@ as {column_type}), null)"
    return FieldType(column_type, "string", cast_sql)


def _integer_field_type(column_type: str) -> FieldType:
    # The parser returns 12345678.0 as 1.2345678E7, which is lossless for up to 15 digits.
    cast_sql = rf"""case
        when @ rlike r'^-?\d+(\.0+)?\z'
            then try_cast(substring_index(@, '.', 1) as {column_type})
        when @ rlike r'^-?\d\.\d+E(\d|1[0-4])\z' and try_cast(@ as double) % 1 = 0
            then try_cast(try_cast(@ as double) as {column_type})
        end"""
    return FieldType(column_type, "string", cast_sql)


INT = _integer_field_type("int")
BIGINT = _integer_field_type("bigint")
YEAR = _regex_field_type("int", r"\d{1,4}")
DATE = _regex_field_type("date", r"(?!0000)\d{4}-\d\d-\d\d")
TIMESTAMP = _regex_field_type(
    "timestamp", r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
)
BOOLEAN = FieldType(
    "boolean", "string", "case @ when 'true' then true when 'false' then false end"
)
DOUBLE = FieldType(
    "double",
    "string",
    r"if(abs(try_cast(@ as double)) < double('inf') and @ rlike r'^[-+.\deE]+\z',"
    " try_cast(@ as double), null)",
)
# A string or a number. Only a variant leaf can distinguish the string "[1]" from an array.
TEXT = FieldType(
    "string",
    "variant",
    "if((string(@) in ('true', 'false') or left(string(@), 1) in ('{', '['))"
    " and schema_of_variant(@) <> 'STRING', null, string(@))",
)
# True if the key exists. A variant leaf distinguishes a JSON null from a missing key.
PRESENT = FieldType("boolean", "variant", "@ is not null")


class Field(NamedTuple):
    """Mapping from a dotted JSON path to a typed column."""

    name: str
    path: str
    kind: FieldType

    def read(self, struct_col: str) -> Column:
        """Extract this field from the parsed struct column ``struct_col``."""
        return F.expr(self.kind.sql(f"{struct_col}.{self.path}")).alias(self.name)


def column_types(fields: Iterable[Field]) -> dict[str, str]:
    """Map each field's column name to its SQL type."""
    return {field.name: field.kind.column_type for field in fields}


def document_schema(
    fields: Iterable[Field] = (), extra: Mapping[str, str] | None = None
) -> str:
    """Build the nested struct DDL for ``fields`` and the ``extra`` path-to-type mapping."""
    return _build_struct_ddl(
        {**{field.path: field.kind.leaf_type for field in fields}, **(extra or {})}
    )


def _build_struct_ddl(types_by_path: Mapping[str, str]) -> str:
    children: dict[str, dict[str, str]] = {}
    for path, leaf_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        children.setdefault(key, {})[subpath] = leaf_type
    field_ddls = (
        f"`{key}`:{subtree.get('') or _build_struct_ddl(subtree)}"
        for key, subtree in children.items()
    )
    return f"struct<{','.join(field_ddls)}>"


_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_TOKEN_PATTERN = (
    rf"""(?s)(?:"(?:[^"\\]++|\\.)*+"?|{_NUMBER_PATTERN})(?:[ \t\r\n]*+:)?|."""
)
_VALID_KEY_PATTERN = (
    r"""^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"[ \t\r\n]*+:"""
)

# Approximate JVM parser limits: one for number length and nesting depth, one for key length.
_PARSER_LIMIT = 900
_MAX_KEY_LENGTH = 50_000


def parse_json(
    rows: DataFrame, text: str, shape: Column | None = None, **schemas: str
) -> DataFrame:
    """Parse the column ``text``, adding ``readable`` and one column per entry in ``schemas``.

    ``readable`` is true if the text is one complete JSON value; otherwise all parsed columns are
    null. With multiple schemas, ``shape`` names the one to apply to each row; the rest are null.

    Most documents are tokenised once. Only rows that fail the first-pass checks are reparsed by
    the fallback, :func:`_careful_reading`. Both steps use generator functions so that predicate
    pushdown cannot duplicate and re-evaluate the parse expression.
    """
    shape = F.lit(next(iter(schemas))) if shape is None else shape
    sentinels = uuid.uuid4().hex, uuid.uuid4().hex
    wrapped_schemas = {
        name: f"map<string,{schema}>" for name, schema in schemas.items()
    }
    first_pass = F.from_json(
        _parse_with_sentinels(text, shape, *sentinels),
        _build_struct_ddl({**wrapped_schemas, "_misfit": "string"}),
        _STRICT_JSON_OPTIONS,
    )

    values = {name: f"get(map_values(_json.{name}), 0)" for name in schemas}
    keys = ", ".join(f"map_keys(_json.{name})" for name in schemas)
    reformat_checks = (
        _may_reformat_number(values[name], _parse_ddl(schemas[name]))
        for name in schemas
    )
    is_first_pass_valid = (
        f"_json._misfit is null and coalesce({keys}) = array{sentinels}"
        f" and ({' or '.join(filter(None, reformat_checks)) or 'false'}) is not true"
    )
    struct_fields = "".join(f"{value} as {name}, " for name, value in values.items())
    parsed = F.when(
        F.expr(is_first_pass_valid), F.expr(f"struct({struct_fields}true as readable)")
    ).otherwise(
        _careful_reading(
            text, shape, _build_struct_ddl({**schemas, "readable": "boolean"})
        )
    )
    return (
        rows.select("*", F.explode(F.array(first_pass)).alias("_json"))
        .select("*", F.inline(F.array(parsed)))
        .drop("_json")
        .withColumn("readable", F.isnotnull("readable"))
    )


def _parse_with_sentinels(
    text: str, shape: Column, start_sentinel: str, end_sentinel: str
) -> Column:
    """Wrap ``text`` in a JSON map with two random sentinel keys that a document cannot forge.

    Spark's parsers ignore trailing content after the first value, so the raw text cannot be parsed
    directly. The map has exactly these two keys if ``text`` is one complete value: input such as
    ``1, "more": 2`` adds a key, and input that closes the map early drops the end sentinel.
    """
    prefix = f'":{{"{start_sentinel}":'
    suffix = f',"{end_sentinel}":null}}}}'
    return F.concat(F.lit('{"'), shape, F.lit(prefix), text, F.lit(suffix))


@cache
def _parse_ddl(schema: str) -> DataType:
    return DataType.fromDDL(schema)


def _may_reformat_number(value: str, kind: DataType, depth: int = 0) -> str:
    """Return a SQL predicate for whether any text leaf in ``value`` may be a reformatted number.

    The parser normalises 68.100 to 68.1 and -0 to 0. The result is an empty string if the type has
    no text leaves.
    """
    match kind:
        case VariantType():
            return f"""case schema_of_variant({value})
                when 'STRING' then false
                when 'BIGINT' then string({value}) = '0'
                else schema_of_variant({value}) rlike '^(DECIMAL|DOUBLE)'
            end"""
        case StructType():
            field_checks = (
                _may_reformat_number(f"{value}.`{f.name}`", f.dataType, depth)
                for f in kind
            )
            return " or ".join(filter(None, field_checks))
        case ArrayType():
            item = f"item{depth}"
            item_check = _may_reformat_number(item, kind.elementType, depth + 1)
            return item_check and f"exists({value}, {item} -> {item_check})"
    return ""


def _careful_reading(text: str, shape: Column, schema: str) -> Column:
    """Parse ``text`` as a variant and cast to ``schema``; null unless it is one complete value.

    ``from_json`` discards an entire array if one element has the wrong type, whereas a variant cast
    nulls only that element. Numbers under text-leaf keys are quoted first to preserve their format.
    """

    def single_value_or_null(name: str) -> str:
        return f"if(json_array_length('[' || {name} || ']') = 1, {name}, null)"

    may_exceed_limits = (
        rf"length({text}) > {_MAX_KEY_LENGTH} or {text} rlike r'\d{{{_PARSER_LIMIT // 3}}}'"
        rf" or regexp_count({text}, r'[\[{{]') > {_PARSER_LIMIT}"
    )
    sanitised = let(single_value_or_null("eased"), eased=_apply_parser_limits(text))
    value = F.expr(
        f"coalesce({single_value_or_null(text)}, if({may_exceed_limits}, {sanitised}, null))"
    )
    wrapped = F.concat(
        F.lit('{"'), shape, F.lit('":'), value, F.lit(',"readable":true}')
    )
    if text_keys := "|".join(sorted(set(re.findall(r"`(\w+)`:variant", schema)))):
        wrapped = F.regexp_replace(
            wrapped, rf'("(?:{text_keys})"\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
        )
    return F.try_variant_get(F.try_parse_json(wrapped), "$", schema)


def _apply_parser_limits(text: str) -> str:
    """Return SQL that rewrites only the parts of a document that exceed the JVM parser's limits.

    Long numbers are quoted, long keys are emptied, and values nested too deeply become null.
    Removed content is still validated, and the result is null if any of it is invalid. To do this,
    nesting levels are split into depth bands within the parser's limit. A container that starts a
    new band leaves a null placeholder in its parent band, so sorting the tokens by band flattens
    all such containers into one list.
    """
    is_opening = "token in ('[', '{')"
    is_closing = "token in (']', '}')"
    sanitised_token = f"""case
        when length(token) <= {_PARSER_LIMIT} then token
        when endswith(token, ':') then if(token rlike {quoted(_VALID_KEY_PATTERN)}, '"":', ':')
        else if(startswith(token, '"'), token, '"' || token || '"')
    end"""
    depth_band = f"int((depths[i] + int({is_closing}) - 1) div {_PARSER_LIMIT})"

    def build_fragment(band_expr: str, text_expr: str) -> str:
        return f"struct({band_expr} as band, i as place, {text_expr} as text)"

    fragments = f"""if({is_opening} and band > 0 and depths[i] = band * {_PARSER_LIMIT} + 1,
        array({build_fragment("band - 1", "'null'")}, {build_fragment("band", "',' || token")}),
        array({build_fragment("band", sanitised_token)}))"""
    truncated_json = "array_join(filter(pieces, piece -> piece.band <= 0).text, '')"
    overflow_json = (
        "array_join(sort_array(filter(pieces, piece -> piece.band > 0)).text, '')"
    )
    return let(
        f"if(try_parse_json('[0' || {overflow_json} || ']') is null, null, {truncated_json})",
        tokens=f"regexp_extract_all({text}, {quoted(_TOKEN_PATTERN)}, 0)",
        depths=running(
            f"transform(tokens, token -> int({is_opening}) - int({is_closing}))",
            "a + b",
        ),
        pieces=f"flatten(transform(tokens, (token, i) -> {let(fragments, band=depth_band)}))",
    )
