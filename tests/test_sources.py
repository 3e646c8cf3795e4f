"""Test ingestion of raw downloaded files. The corrupt files are synthetic test data."""

import gzip
import json
import os
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmlake.errors import JobError
from firmlake.jobs.register import load_register
from firmlake.operators.entities import flatten_entities
from firmlake.operators.rates import get_daily_rates, parse_rate_files
from firmlake.operators.search import explode_search_pages
from firmlake.sources.dumps import read_json_dump
from firmlake.sources.json_blocks import _split_blocks, materialize_blocks
from firmlake.sources.landing import API_PAGES, FX_FILES, RESPONSES, Landing
from firmlake.tables import ENTITIES, ROLES
from tests.made_up import (
    NOW,
    at,
    entity_doc,
    make_df,
    land,
    page,
    make_rate_file,
    make_response,
    make_search_page,
    values,
    write_file,
)

DOCS = [
    entity_doc(str(n), name=f'{{"Å{n}"}}, ]\n\\', extra=[{}, {"deep": [n]}])
    for n in range(40)
]
JSON_LINES = "\r\n\n".join(map(json.dumps, DOCS))


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_all_dump_layouts_yield_same_documents(spark, spark_conf, tmp_path, batch_rows):
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    files = {
        "2026-08-01.json.gz": json.dumps(
            DOCS, separators=(",", ":"), ensure_ascii=False
        ),
        "2026-08-02.json.gz": "\n " + json.dumps(DOCS, indent=2) + "\n",
        "2026-08-03.json.gz": JSON_LINES,
        "2026-08-04.jsonl.gz": JSON_LINES,
        "2026-08-05.jsonl": JSON_LINES + "\n",
        "2026-08-06/first.json": json.dumps(DOCS[:15]),
        "2026-08-06/second.json.gz": json.dumps(DOCS[15:]),
        "2026-08-06/nothing.json.gz": "[ ]",
    }
    for name, text in files.items():
        write_file(tmp_path, name, text)
    rows = values(read_json_dump(spark, str(tmp_path)))
    for day in range(1, 7):
        docs = [
            json.loads(doc)
            for dump_date, doc in rows
            if dump_date == date(2026, 8, day)
        ]
        assert sorted(docs, key=lambda doc: int(doc["organisasjonsnummer"])) == DOCS


def test_malformed_json_array_always_yields_corrupt_record(spark, tmp_path):
    valid = json.dumps(DOCS[:3])
    malformed = [
        valid[:-1],
        valid[:-9],
        valid[:-1] + ", {",
        valid[:-1] + ",]",
        valid + "x",
        "[",
    ]
    malformed.append(valid.replace('}, {"org', '} {"org'))
    for day, text in enumerate(malformed, 1):
        write_file(tmp_path, f"2026-08-0{day}.json.gz", text)
    corrupt_df = flatten_entities(read_json_dump(spark, str(tmp_path))).filter(
        "not is_object"
    )
    assert {day.day for day in values(corrupt_df, "dump_date")} == set(
        range(1, len(malformed) + 1)
    )


def test_previously_loaded_dumps_are_not_opened(spark, tmp_path):
    write_file(tmp_path, "entity_dump/2026-08-02.json.gz", json.dumps(DOCS))
    (tmp_path / "entity_dump/2026-08-01.json.gz").write_bytes(b"not even gzip")
    assert Landing(spark, str(tmp_path)).dumps(dates=[date(2026, 8, 2)]).count() == len(
        DOCS
    )


def test_truncated_download_fails_only_affected_dump(spark, store, tmp_path):
    dump_dir = tmp_path / "landing/entity_dump"
    write_file(dump_dir, "2026-08-02.json.gz", json.dumps(DOCS))
    write_file(dump_dir, "2026-08-03/first.jsonl", json.dumps(entity_doc("alone")))
    write_file(dump_dir, "2026-08-03/_SUCCESS", "")
    files_to_truncate = {
        "2026-08-01.json.gz": json.dumps(DOCS),
        "2026-08-03/rest.jsonl.gz": JSON_LINES,
    }
    for name, text in files_to_truncate.items():
        (dump_dir / name).write_bytes(gzip.compress(text.encode())[:-20])
    load_register(store, Landing(spark, str(dump_dir.parent)), NOW)
    assert store.read(ENTITIES).count() == len(DOCS)
    runs = values(store.runs(), "run_id", "status")
    assert [status for _, status in runs] == ["failed", "ok", "failed"]


def test_undated_file_uses_default_date_or_modification_time(spark, tmp_path):
    write_file(tmp_path, "latest.jsonl", JSON_LINES)
    os.utime(tmp_path / "latest.jsonl", (at(11.5).timestamp(),) * 2)
    for default_date, expected in (
        (None, NOW.date()),
        (date(2026, 1, 2), date(2026, 1, 2)),
    ):
        assert (
            read_json_dump(spark, str(tmp_path), undated=default_date).first().dump_date
            == expected
        )


def test_uncompressed_files_support_arbitrary_split_boundaries(
    spark, spark_conf, tmp_path
):
    spark_conf({"spark.sql.files.maxPartitionBytes": 997})
    write_file(tmp_path, "2026-08-01/array.json", json.dumps(DOCS))
    write_file(tmp_path, "2026-08-01/lines.json", JSON_LINES)
    actual = values(read_json_dump(spark, str(tmp_path)), "doc")
    assert actual == sorted(map(json.dumps, DOCS * 2))


def test_json_array_supports_large_and_deeply_nested_documents(spark, tmp_path):
    large_doc = json.dumps(entity_doc("large", extra=[{"note": "x" * 2**14}] * 4200))
    docs = [
        large_doc,
        '{"deep":' + "[" * 20_000 + "]" * 20_000 + "}",
        '{"n":' + "7" * 5000 + "}",
    ]
    write_file(tmp_path, "2026-08-01.json.gz", f"[{','.join(docs)}]")
    assert values(read_json_dump(spark, str(tmp_path)), "doc") == sorted(docs)


def test_materialize_blocks_limits_arrow_batch_size_and_preserves_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    blocks = session.range(1000, numPartitions=1).selectExpr(
        "lpad(id, 20000, ' ') as text"
    )
    batch_sizes = values(
        materialize_blocks(blocks.mapInArrow(get_batch_sizes, "size long")), "size"
    )
    assert sum(batch_sizes) > 20e6 and max(batch_sizes) < 3e6
    assert session.conf.get(config_key, None) is None


def test_split_blocks_limits_output_batch_size():
    text = JSON_LINES.encode()
    block = {
        "block": {"is_array": False},
        "item": 0,
        "text": text,
        "inside": 0,
        "depth": 0,
    }
    copies = 12_000_000 // len(text)
    chunks = [
        batch["text"]
        for batch in _split_blocks([pa.RecordBatch.from_pylist([block] * copies)])
    ]
    assert max(chunk.nbytes for chunk in chunks) < 3e6
    assert b"".join(pa.concat_arrays(chunks).to_pylist()) == text * copies


def test_run_is_logged_for_failed_extraction_but_not_missing_dump(
    store, landing, tmp_path, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    load_register(store, landing, NOW)
    assert store.runs().isEmpty()
    write_file(tmp_path, "entity_dump/2026-08-20.jsonl", JSON_LINES)
    monkeypatch.setattr("firmlake.sources.dumps.materialize", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        load_register(store, landing, NOW)
    assert values(store.runs(), "status") == ["failed"]


def test_landing_supports_json_lines_and_missing_datasets(spark, tmp_path):
    row = make_response("roles", "007", {"rollegrupper": []})
    write_file(
        tmp_path,
        "responses/night-1.jsonl",
        json.dumps(row, default=lambda t: t.isoformat()),
    )
    landing = Landing(spark, str(tmp_path))
    assert values(landing.responses(), *row) == [tuple(row.values())]
    assert landing.pages().isEmpty()
    with pytest.raises(JobError, match="does not exist"):
        Landing(spark, str(tmp_path / "misspelt"))


def test_landing_reads_both_file_formats_recursively(landing, tmp_path):
    land(tmp_path, RESPONSES, [make_response("accounts", "flat")])
    land(
        tmp_path,
        RESPONSES,
        [make_response(None, "partitioned")],
        below="source=roles/run_id=7",
    )
    write_file(tmp_path, "responses/2026/08/night.jsonl", '{"org_id": "nested"}')
    assert values(landing.responses(), "org_id", "source", "run_id") == [
        ("flat", "accounts", None),
        ("nested", None, None),
        ("partitioned", "roles", 7),
    ]


def test_rate_files_are_parsed_using_per_file_headers(spark, tmp_path):
    files = {
        "b.csv": "Label,unit_mult,OBS_VALUE,Time_Period,BASE_CUR\n"
        '"a, ""b""\nc",2,95.5,2026-01-02,SEK\n',
        "a.csv": '\N{BYTE ORDER MARK}"BASE_CUR";TIME_PERIOD;OBS_VALUE;Note;UNIT_MULT\r\n\r\n'
        '"USD";"2026-01-02";"10";5" tall;\r\nSEK;2026-01-02;96;a,b;2\r\nUSD;2026-01-02;11;;""',
    }
    for hour_offset, (name, text) in enumerate(files.items()):
        write_file(tmp_path, f"fx_files/{name}", text)
        os.utime(tmp_path / "fx_files" / name, (at(hour_offset).timestamp(),) * 2)
    rates = get_daily_rates(
        parse_rate_files(Landing(spark, str(tmp_path)).rate_files())
    )
    day = date(2026, 1, 2)
    assert values(rates) == [("SEK", day, 0.96, at(1)), ("USD", day, 11.0, at(1))]


def test_rejects_rate_file_with_invalid_line_or_missing_column(spark):
    valid_line = "USD,2026-01-02,10,0"
    invalid_lines = [
        " ,2026-01-05,1,0",
        "USD,,1,0",
        "USD,2026-02-30,1,0",
        "USD,2026,1,0",
        "USD",
    ]
    invalid_lines += ["USD,2026-01-05,,0", "USD,2026-01-05,NaN,0", "USD,2026-01-05,1,x"]
    files = [make_rate_file(1, valid_line), make_rate_file(2)]
    files += [
        make_rate_file(3, "USD,2026-01-02,10", header="BASE_CUR,TIME_PERIOD,OBS_VALUE")
    ]
    files += [make_rate_file(4, header="")]
    files += [
        make_rate_file(file_id, valid_line, line)
        for file_id, line in enumerate(invalid_lines, 5)
    ]
    errors = values(
        parse_rate_files(make_df(spark, FX_FILES, files)), "file_id", "problem"
    )
    assert [error for _, error in errors] == [
        None,
        None,
        "no column UNIT_MULT",
        "no column BASE_CUR",
        *["bad value on data line 2"] * len(invalid_lines),
    ]


def test_uses_latest_search_page_version_even_if_malformed(spark):
    pages = [
        make_search_page(1, 0, "new", total=9, when=at(1)),
        make_search_page(1, 0, "old", "old", total=5),
        make_search_page(1, 1, "lost"),
        page("search", '{"_embedded": {"enheter": [{"navn', 1, 1, when=at(1)),
        make_search_page(1, 2, "beyond"),
        make_search_page(2, 0, "untold"),
        make_search_page(2, 1, "untold", total=7),
    ]
    hits = flatten_entities(explode_search_pages(make_df(spark, API_PAGES, pages)))
    assert values(hits, "request_id", "hit_no", "org_id", "total_hits") == [
        (1, 1, "new", 9),
        (2, 1, "untold", 0),
        (2, 2, "untold", 0),
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 3] * 4 + [0, None]), max_size=14), min_size=25
    )
)
def test_hits_are_numbered_across_blocks_until_first_missing_or_empty_page(
    spark, searches
):
    pages, expected = [], []
    for request_id, page_sizes in enumerate(searches):
        ids_by_page = [
            [f"{n}.{hit}" for hit in range(size or 0)]
            for n, size in enumerate(page_sizes)
        ]
        pages += [
            make_search_page(request_id, page_no, *org_ids)
            for page_no, org_ids in enumerate(ids_by_page)
            if page_sizes[page_no] is not None
        ]
        expected_ids = sum(ids_by_page[: [*ids_by_page, []].index([])], [])
        expected += [
            (request_id, hit_no, org_id)
            for hit_no, org_id in enumerate(expected_ids, 1)
        ]
    hits = explode_search_pages(make_df(spark, API_PAGES, pages), block_pages=3)
    assert values(flatten_entities(hits), "request_id", "hit_no", "org_id") == expected
