"""The register never exposes a partial dump. All corrupt files here are synthetic."""

import gzip
import json
import random
from datetime import date
from functools import partial

import pytest

from firmlake.jobs.register import get_dump_states, load_register
from firmlake.jobs.sync import get_loaded_dump_date, sync_register
from firmlake.operators.entities import flatten_entities
from firmlake.sources import dumps
from firmlake.sources.landing import API_PAGES, ENTITY_DUMP, RESPONSES
from firmlake.store.store import Store
from firmlake.tables import ENTITIES
from tests.made_up import (
    NOW,
    change,
    company,
    make_dump,
    entity_doc,
    make_feed_page,
    make_df,
    land,
    make_response,
    values,
    write_file,
)

TRUNCATED_JSON = '{"organisasjonsnummer": "9", "na'


def lines(org_ids: str) -> str:
    return "".join(json.dumps(entity_doc(org_id)) + "\n" for org_id in org_ids)


@pytest.fixture
def after(store, landing, tmp_path):
    """Provide a function that lands dump files, loads them and returns the register's org IDs."""

    def land_and_load(files: dict[str, str]) -> str:
        for name, text in files.items():
            write_file(tmp_path / "entity_dump", name, text)
        load_register(store, landing, NOW)
        return "".join(values(store.read(ENTITIES), "org_id"))

    return land_and_load


def get_logged_runs(store) -> list[tuple]:
    runs = values(store.runs(), "run_id", "status", "rows_written", "details")
    return [(*run[1:3], json.loads(run[3]).get("withdrawn")) for run in runs]


def test_multipart_dump_waits_for_success_marker(store, landing, after):
    assert after({"2026-08-19.json.gz": lines("123")}) == "123"
    assert after({"2026-08-20/a.jsonl": lines("1")}) == "123"
    assert values(get_dump_states(store, landing), "state") == ["landing", "loaded"]
    assert (
        after({"2026-08-20/b.jsonl": lines("24"), "2026-08-20/_SUCCESS": ""}) == "124"
    )
    assert after({}) == after({"2026-08-18.jsonl": lines("7")}) == "124"
    assert get_logged_runs(store) == [("ok", 3, None), ("ok", 3, None), ("ok", 1, None)]


def test_manifest_can_arrive_before_part_files(store, after):
    manifest = '{\n"files": 2, "documents": 3\n}'
    assert (
        after({"2026-08-19/all.manifest": manifest, "2026-08-19/a.jsonl": lines("1")})
        == ""
    )
    assert store.runs().isEmpty()
    assert after({"2026-08-19/deeper/b.jsonl": lines("23")}) == "123"
    incomplete = {
        "2026-08-20.manifest": '{"documents": 5}',
        "2026-08-20.jsonl": lines("45"),
    }
    assert (
        after(
            {
                **incomplete,
                "2026-08-21/x.manifest": "{",
                "2026-08-21/a.jsonl": lines("6"),
            }
        )
        == "123"
    )
    assert values(store.runs(), "status", "error_count") == [("failed", 3), ("ok", 0)]


def test_table_dump_waits_for_manifest_document_count(after, tmp_path):
    land(tmp_path, ENTITY_DUMP, make_dump(20, entity_doc("1")))
    assert after({"2026-08-20.manifest": '{"documents": 2}'}) == ""
    land(tmp_path, ENTITY_DUMP, make_dump(20, entity_doc("2")))
    assert after({}) == "12"


def test_dump_that_becomes_invalid_is_rolled_back(store, landing, after):
    premature_dump = {"2026-08-20/a.jsonl": lines("1"), "2026-08-20/_SUCCESS": ""}
    assert after({"2026-08-19.jsonl": lines("123"), **premature_dump}) == "1"
    assert after({"2026-08-20/b.jsonl": TRUNCATED_JSON}) == after({}) == "123"
    assert get_loaded_dump_date(store) == date(2026, 8, 19)
    assert get_logged_runs(store)[2:] == [("failed", 0, None), ("ok", 3, "2026-08-20")]
    states = values(get_dump_states(store, landing), "state", "documents")
    assert states == [("loaded", 3), ("rejected", 2)]


def test_rollback_restores_initial_rows_when_no_dump_is_valid(spark, store, after):
    store.replace(ENTITIES, make_df(spark, ENTITIES, [company("7"), company("8")]))
    assert after({"2026-08-20-a.jsonl": lines("1")}) == "1"
    assert after({"2026-08-20-b.jsonl": lines("2")}) == "78"
    assert get_loaded_dump_date(store) is None
    assert after({"2026-08-20.manifest": '{"files": 2}'}) == "12"


def test_archiving_loaded_dump_leaves_register_unchanged(after, tmp_path):
    assert (
        after({"2026-08-19.jsonl": lines("1"), "2026-08-20.jsonl": lines("2")}) == "2"
    )
    (tmp_path / "entity_dump/2026-08-20.jsonl").rename(tmp_path / "archived")
    assert after({}) == "2"


def test_rollback_restores_archived_dump(store, after, tmp_path):
    assert after({"2026-08-19.jsonl": lines("123")}) == "123"
    assert after({"2026-08-20/a.jsonl": lines("1"), "2026-08-20/_SUCCESS": ""}) == "1"
    (tmp_path / "entity_dump/2026-08-19.jsonl").rename(tmp_path / "archived")
    assert after({"2026-08-20/b.jsonl": TRUNCATED_JSON}) == after({}) == "123"
    assert get_loaded_dump_date(store) == date(2026, 8, 19)
    assert get_logged_runs(store)[2:] == [("failed", 0, None), ("ok", 3, "2026-08-20")]


def test_rollback_skips_archived_dump_that_became_invalid(after, tmp_path):
    assert after({"2026-08-19/a.jsonl": lines("1"), "2026-08-19/_SUCCESS": ""}) == "1"
    assert after({"2026-08-20/a.jsonl": lines("2"), "2026-08-20/_SUCCESS": ""}) == "2"
    assert after({"2026-08-19/b.jsonl": TRUNCATED_JSON}) == "2"
    (tmp_path / "entity_dump/2026-08-19").rename(tmp_path / "archived")
    assert after({"2026-08-20/b.jsonl": TRUNCATED_JSON}) == ""


def test_empty_dump_is_rejected_once(store, landing, after):
    assert (
        after({"2026-08-19.jsonl": lines("12"), "2026-08-20.json": "[]"})
        == after({})
        == "12"
    )
    assert get_logged_runs(store) == [("ok", 2, None), ("failed", 0, None)]
    states = values(get_dump_states(store, landing), "state", "documents")
    assert states == [("loaded", 2), ("rejected", 0)]


def test_load_interrupted_after_write_is_rolled_back(store, after, monkeypatch):
    def replace_and_interrupt(*args):
        original_replace(*args)
        raise KeyboardInterrupt

    assert after({"2026-08-19.jsonl": lines("123")}) == "123"
    original_replace = Store.replace
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "replace", replace_and_interrupt)
        after({"2026-08-20/a.jsonl": lines("1"), "2026-08-20/_SUCCESS": ""})
    assert after({"2026-08-20/b.jsonl": TRUNCATED_JSON}) == "123"


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_and_job_order_matches_single_clean_run(
    spark, store, landing, tmp_path, seed
):
    files = {
        "2026-08-17.jsonl": lines("1237"),
        "2026-08-18/a.jsonl": lines("12"),
        "2026-08-18/more/b.jsonl": lines("34"),
        "2026-08-18/parts.manifest": '{"files": 2}',
        "2026-08-20/a.jsonl": lines("1"),
        "2026-08-20/b.jsonl": TRUNCATED_JSON,
    }
    early = "2026-08-17T08:00:00Z"
    between = "2026-08-19T08:00:00Z"
    pages = (
        make_feed_page(
            change(1, "3", "Sletting", early), change(3, "2", "Sletting", between)
        ),
        make_feed_page(
            change(2, "5", "Ny", between), change(4, "1", time="2026-08-21T08:00:00Z")
        ),
    )
    lookups = [
        make_response("entities", org_id, entity_doc(org_id, "NY")) for org_id in "15"
    ]
    writes = [
        partial(write_file, tmp_path / "entity_dump", *file) for file in files.items()
    ]
    writes += [
        partial(land, tmp_path, API_PAGES, [page], below="night") for page in pages
    ]
    writes.append(partial(land, tmp_path, RESPONSES, lookups))
    write_file(tmp_path, "entity_dump/2026-08-20/_SUCCESS", "")
    rng = random.Random(seed)
    for write in rng.sample(writes, len(writes)):
        write()
        if write.func is write_file:
            load_register(store, landing, NOW)
        if rng.random() < 0.3:
            sync_register(store, landing)

    for target in (store, Store(spark, str(tmp_path / "clean"), buckets=1)):
        load_register(target, landing, NOW)
        sync_register(target, landing)
        assert values(
            target.read(ENTITIES), "org_id", "name", "last_update_id", "deleted"
        ) == [
            ("1", "NY", 4, False),
            ("2", "PRØVE AS", 3, True),
            ("3", "PRØVE AS", None, False),
            ("4", "PRØVE AS", None, False),
            ("5", "NY", 2, False),
        ]


def test_each_corrupt_file_is_detected_in_single_decompression_pass(
    spark, tmp_path, monkeypatch
):
    text = "".join(json.dumps(entity_doc(str(number))) + "\n" for number in range(3000))
    valid_gzip = gzip.compress(text.encode())
    corrupt_files = [
        b"not even gzip",
        valid_gzip[:15],
        valid_gzip[: len(valid_gzip) // 2],
        valid_gzip[:-4],
        valid_gzip[:-8] + bytes(8),
        # All lines are intact; only the trailing gzip member is truncated.
        valid_gzip + valid_gzip[:12],
        gzip.compress(text.strip().encode())[:-8],
    ]
    for day, content in enumerate([*corrupt_files, valid_gzip, gzip.compress(b"")], 1):
        (tmp_path / f"2026-08-0{day}.jsonl.gz").write_bytes(content)
    calls, materialize = [], dumps.materialize
    monkeypatch.setattr(
        dumps, "materialize", lambda df: calls.append(df) or materialize(df)
    )

    documents = flatten_entities(dumps.read_json_dump(spark, str(tmp_path)))

    counts = values(documents.groupBy("dump_date", "is_object").count())
    assert [day.day for day, is_object, _ in counts if not is_object] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert counts[-1] == (date(2026, 8, 8), True, 3000)
    assert len(calls) == 1


def test_file_arriving_after_listing_is_not_read(spark, tmp_path):
    write_file(tmp_path, "2026-08-20/a.jsonl", lines("1"))
    dump_files = dumps.DumpFiles(spark, str(tmp_path))
    write_file(tmp_path, "2026-08-20/b.jsonl", lines("23"))
    assert dump_files.documents().count() == 1
