"""Tests for personal data erasure. All persons and malformed documents here are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from firmlake.operators.erasure import erase_from_documents
from firmlake.plans.role_upkeep import erase_persons
from firmlake.sources.landing import RESPONSES
from firmlake.tables import ROLES, SAMPLE
from tests.comparison import run_sql
from tests.made_up import (
    make_roles_body,
    make_df,
    seat,
    values,
)

PERSONS_SCHEMA = "person_name string, person_born_on date"
BIRTH_DATE = date(1971, 2, 3)


def test_erases_only_listed_person_and_preserves_all_other_text(spark):
    person_json = json.dumps(seat("ÅSE")["person"])
    template = (
        '{ "n": 1.50, "person": LISTED, "rollegrupper": [7, {"roller": [null,\n'
        ' {"p\\u0065rson" : HERE, "note": "}\\"person\\":{", "more": {"person": LISTED}},'
        ' {"person": NAMESAKE}, {"person": HERE, "fratraadt": true}]}], "deep": DEEP}'
    )
    for placeholder, text in {
        "LISTED": person_json,
        "NAMESAKE": person_json.replace("1971", "1972"),
        "DEEP": "[" * 2000 + "]" * 2000,
    }.items():
        template = template.replace(placeholder, text)
    other_doc = json.dumps(make_roles_body("Per"))
    texts = [
        template.replace("HERE", person_json),
        other_doc,
        other_doc,
        person_json[:-1],
        f"[{person_json}]",
        None,
    ]
    persons = make_df(
        spark,
        PERSONS_SCHEMA,
        [("åse DIKT", BIRTH_DATE)] * 2 + [("Per Dikt", None), (None, BIRTH_DATE)],
    )

    erased_once = erase_from_documents(
        make_df(spark, "n int, doc string", enumerate(texts)), "doc", persons
    )
    erased_twice = erase_from_documents(erased_once.select("n", "doc"), "doc", persons)

    assert [row[1:] for row in values(erased_once)] == [
        (template.replace("HERE", "{}"), True, 2),
        *[(other_doc, True, 0)] * 2,
        *[(None, False, 0)] * 3,
    ]
    assert values(erased_twice) == [(*row[:3], 0) for row in values(erased_once)]


def test_dataset_erasure_matches_python_reference(spark, data_root):
    folder = data_root / "sf0.01"
    deceased_sql = "SELECT person_name, person_born_on::TEXT FROM stored_roles WHERE person_deceased"
    erasure_keys = {
        (name.lower(), birth_date)
        for name, birth_date in zip(*run_sql(deceased_sql, folder).to_pydict().values())
        if name and birth_date
    }

    def erase_in_python(text: str | None) -> tuple:
        try:
            doc = json.loads(text or "")
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            return False, 0, None
        erased_count = 0
        for group in doc.get("rollegrupper") or []:
            for role in group.get("roller") or []:
                person = role.get("person") or {}
                names = map(
                    (person.get("navn") or {}).get,
                    ("fornavn", "mellomnavn", "etternavn"),
                )
                if (
                    " ".join(filter(None, names)).lower(),
                    person.get("fodselsdato"),
                ) in erasure_keys:
                    role["person"], erased_count = {}, erased_count + 1
        return True, erased_count, doc

    documents_sql = """SELECT 'role_dump', doc_no, doc FROM role_dump
        UNION SELECT 'responses', response_id, body FROM responses WHERE source = 'roles'"""
    inputs = zip(*run_sql(documents_sql, folder).to_pydict().values())
    expected = [
        (origin, record_id, *erase_in_python(text))
        for origin, record_id, text in sorted(inputs)
    ]
    actual = values(erase_persons(spark, str(folder)))
    assert [(*row[:4], row[4] and json.loads(row[4])) for row in actual] == expected
    assert any(row[3] for row in actual)
