"""Test data builders. All companies, people and amounts are synthetic."""

import gzip
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.tables import Table

NOW = datetime(2026, 8, 21, 12, tzinfo=UTC)
_landing_ids = count(1)


def at(hours: float = 0, days: float = 0) -> datetime:
    """Return a timestamp offset from the fixed test time ``NOW``."""
    return NOW + timedelta(hours=hours, days=days)


def to_arrow(schema: Table | str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    names = struct.fieldNames()
    dicts = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows))


def land(
    folder: Path,
    table: Table,
    rows: Iterable[dict | tuple],
    name: str | None = None,
    below: str = "",
) -> Path:
    """Append a Parquet file to a table in a landing or data folder, optionally in a subfolder."""
    target_dir = folder / f"{name or table.name}.parquet" / below
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), target_dir / ".unfinished")
    return (target_dir / ".unfinished").rename(
        target_dir / f"{next(_landing_ids):06d}.parquet"
    )


def write_file(folder: Path, name: str, text: str) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


def corrupt_files(*files: Path) -> None:
    """Corrupt the given files so that any job that reads them fails."""
    assert files
    for file in files:
        file.write_bytes(b"not a table")


def records(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving their order, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    collected = [
        tuple(row.values()) for row in records(rows.select(*columns or rows.columns))
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def _serialize_body(body) -> str | None:
    return (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )


def entity_doc(
    org_id: str, name: str = "PRØVE AS", form: str = "AS", **overrides
) -> dict:
    return {
        "organisasjonsnummer": org_id,
        "navn": name,
        "organisasjonsform": {"kode": form},
        **overrides,
    }


def make_dump(day: int, *docs) -> list[dict]:
    """Build dump rows for the given day in August 2026."""
    dump_date = date(2026, 8, day)
    return [
        {
            "doc_no": next(_landing_ids),
            "dump_date": dump_date,
            "doc": _serialize_body(d),
        }
        for d in docs
    ]


def statement(
    year: int = 2025, assets=500.0, equity=200.0, debt=300.0, **overrides
) -> dict:
    return {
        "regnskapsperiode": {"fraDato": f"{year}-01-01", "tilDato": f"{year}-12-31"},
        "valuta": "NOK",
        "eiendeler": {"sumEiendeler": assets},
        "egenkapitalGjeld": {
            "egenkapital": {"sumEgenkapital": equity},
            "gjeldOversikt": {"sumGjeld": debt},
        },
        **overrides,
    }


def seat(first_name: str, code: str = "MEDL", **overrides) -> dict:
    person = {
        "navn": {"fornavn": first_name, "etternavn": "Dikt"},
        "fodselsdato": "1971-02-03",
    }
    return {"type": {"kode": code}, "person": person, **overrides}


def make_roles_body(*members: dict | str) -> dict:
    """Build a roles response body with one group. Each member is a role dict or a first name."""
    roles = [seat(member) if isinstance(member, str) else member for member in members]
    return {"rollegrupper": [{"type": {"kode": "STYR"}, "roller": roles}]}


def make_response(
    source: str, org_id: str, body=None, when=NOW, code: int | None = 200, **overrides
) -> dict:
    return {
        "response_id": next(_landing_ids),
        "source": source,
        "org_id": org_id,
        "fetched_at": when,
        "http_status": code,
        "body": _serialize_body(body),
        **overrides,
    }


def page(
    endpoint: str, body, request_id: int = 1, page_no: int = 0, when=NOW, **overrides
) -> dict:
    return {
        "page_id": next(_landing_ids),
        "endpoint": endpoint,
        "request_id": request_id,
        "page_no": page_no,
        "fetched_at": when,
        "body": _serialize_body(body),
        **overrides,
    }


def change(
    update_id, org_id: str | None, kind="Endring", time="2026-06-01T23:30:00.250Z"
) -> dict:
    return {
        "oppdateringsid": update_id,
        "dato": time,
        "organisasjonsnummer": org_id,
        "endringstype": kind,
    }


def make_feed_page(*changes) -> dict:
    return page("changes", {"_embedded": {"oppdaterteEnheter": list(changes)}})


def make_search_page(
    request_id: int, page_no: int, *org_ids: str, total=None, **overrides
) -> dict:
    body = {
        "_embedded": {"enheter": list(map(entity_doc, org_ids))},
        "page": {"totalElements": total},
    }
    return page("search", body, request_id, page_no, **overrides)


def company(
    org_id: str, name: str = "PRØVE AS", legal_form: str = "AS", **overrides
) -> dict:
    return {
        "org_id": org_id,
        "name": name,
        "legal_form": legal_form,
        "fetched_at": NOW,
        **overrides,
    }


def sampled(org_id: str, stratum: str = "as-0") -> dict:
    return {
        "org_id": org_id,
        "stratum": stratum,
        "rule": stratum,
        "selected_at": at(days=-90),
    }


def status(
    org_id: str, source: str = "accounts", state: str = "ok", when=NOW, **overrides
) -> dict:
    row = {"org_id": org_id, "source": source, "status": state, "last_attempt_at": when}
    return {**row, "failures": 0, "permanent": False, **overrides}


def make_accounts_row(org_id: str, year: int = 2025, **overrides) -> dict:
    return {
        "org_id": org_id,
        "fiscal_year": year,
        "accounts_type": "SELSKAP",
        "period_end": date(year, 12, 31),
        "currency": "NOK",
        "fetched_at": at(days=-90),
        **overrides,
    }


def role(
    org_id: str, day: date = date(2026, 1, 5), person: str | None = None, **overrides
) -> dict:
    return {
        "org_id": org_id,
        "snapshot_date": day,
        "role_group": "STYR",
        "role_type": "MEDL",
        "is_person": person is not None,
        "person_name": person and f"{person} Dikt",
        "person_born_on": person and date(1971, 2, 3),
        "fetched_at": datetime(day.year, day.month, day.day, 6, tzinfo=UTC),
        **overrides,
    }


def make_rate_file(
    file_id: int,
    *lines: str,
    header="BASE_CUR,TIME_PERIOD,OBS_VALUE,UNIT_MULT",
    when=NOW,
):
    return {
        "file_id": file_id,
        "fetched_at": when,
        "content": "\n".join([header, *lines]),
    }
