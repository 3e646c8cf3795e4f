"""Erase personal data from role tables and raw roles documents, keeping the roles themselves.

Persons are matched on case-insensitive ``person_name`` and ``person_born_on``. The erasure list is
any DataFrame with these two columns; rows with a null in either are ignored.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.json import parse_json
from firmlake.functions.shipping import register_pickle_by_value
from firmlake.operators.joins import join_summary
from firmlake.operators.roles import flatten_roles, build_roles_schema
from firmlake.store.scratch import materialize

register_pickle_by_value(__name__)

_PII_COLUMNS = ("person_name", "person_born_on", "person_deceased")
_PERSON_JSON_PATH = ["rollegrupper", "roller", "person"]
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]', re.DOTALL)


def find_deceased_persons(roles: DataFrame) -> DataFrame:
    """Return an erasure list of the persons marked as deceased in any role."""
    return roles.filter("person_deceased").select("person_name", "person_born_on")


def erase_from_roles(roles: DataFrame, persons: DataFrame) -> DataFrame:
    """Null out the name, birth date and deceased flag of the given persons, keeping every row."""
    redactions = {
        name: F.when(F.isnull("_listed"), F.col(name)) for name in _PII_COLUMNS
    }
    return (
        _join_listed_persons(roles, persons, "left")
        .withColumns(redactions)
        .select(*roles.columns)
    )


def erase_from_documents(
    df: DataFrame, json_column: str, persons: DataFrame
) -> DataFrame:
    """Replace the given persons with ``{}`` in the roles documents in ``json_column``.

    Keeps every row, and adds ``readable`` and the number of roles ``erased``. The rest of each
    document is preserved, including whitespace. Text that is not a single JSON object cannot be
    redacted and becomes null.

    Parsing and matching run in the JVM. Only documents with a matching person are sent to Python.
    """

    @F.arrow_udf("string")
    def redact_persons(docs: pa.Array, positions: pa.Array) -> pa.Array:
        pairs = zip(docs.to_pylist(), positions.to_pylist(), strict=True)
        return pa.array(
            (doc and _erase_persons_from_json(doc, matches) for doc, matches in pairs),
            pa.string(),
        )

    indexed = df.withColumn("_row", F.monotonically_increasing_id())
    parsed = materialize(parse_json(indexed, json_column, roles=build_roles_schema()))
    roles = flatten_roles(
        parsed.selectExpr(
            "_row response_id", "'' org_id", "timestamp(null) fetched_at", "roles"
        )
    )
    role_positions = (
        _join_listed_persons(roles, persons, "inner")
        .groupBy(F.col("response_id").alias("_row"))
        .agg(F.collect_list(F.array("group_no", "role_no")).alias("_places"))
    )
    is_readable = F.isnotnull("roles")
    redacted = redact_persons(
        F.when(F.isnotnull("_places"), F.col(json_column)), "_places"
    )
    return (
        parsed.join(role_positions, "_row", "left")
        .withColumn(json_column, F.when(is_readable, F.coalesce(redacted, json_column)))
        .select(
            *df.columns,
            is_readable.alias("readable"),
            F.coalesce(F.array_size("_places"), F.lit(0)).alias("erased"),
        )
    )


def _join_listed_persons(roles: DataFrame, persons: DataFrame, how: str) -> DataFrame:
    join_key = {"_name": F.lower("person_name"), "_born_on": F.col("person_born_on")}
    person_keys = persons.withColumns(join_key).select(*join_key).dropna().distinct()
    return join_summary(
        roles.withColumns(join_key),
        person_keys.withColumn("_listed", F.lit(True)),
        join_key,
        how,
    )


def _erase_persons_from_json(text: str, positions: list[list[int]]) -> str:
    """Empty the person object of each role at the given (group index, role index) positions."""
    targets = set(map(tuple, positions))
    # One entry per open container: the current array index or object key (None until it is read).
    path: list[int | str | None] = []
    segments, segment_start = [], 0

    def is_target_person() -> bool:
        return (
            len(path) == 5
            and path[::2] == _PERSON_JSON_PATH
            and (path[1], path[3]) in targets
        )

    for token in _JSON_TOKEN_PATTERN.finditer(text):
        match token[0]:
            case "[":
                path.append(0)
            case "{":
                if is_target_person():
                    segments.append(text[segment_start : token.end()])
                path.append(None)
            case "]":
                path.pop()
            case "}":
                path.pop()
                if is_target_person():
                    segment_start = token.start()
            case ",":
                path[-1] = path[-1] + 1 if type(path[-1]) is int else None
            case key if path[-1] is None:
                path[-1] = json.loads(key)
    return "".join([*segments, text[segment_start:]])
