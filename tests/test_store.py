"""Tests for atomic writes and lossless round trips of tables, outputs, cursors and the journal."""

import json
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmlake.errors import JobError
from firmlake.jobs.common import run_concurrently
from firmlake.jobs.exports import export_table
from firmlake.jobs.loads import check_store, init_store
from firmlake.operators.merge import insert_missing, resolve_upserts
from firmlake.store.journal import RunResult
from firmlake.store.scratch import materialize, scratch_scope
from firmlake.store.store import Store
from firmlake.tables import (
    ALL_TABLES,
    COUNTIES,
    ENTITIES,
    ROLES,
    SAMPLE,
    SOURCES,
    Table,
)
from tests.made_up import (
    company,
    make_df,
    land,
    records,
    role,
    sampled,
    corrupt_files,
    values,
)


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(spark, store):
    table = Table(
        "values", {"key": "string", "version": "int", "value": "string"}, key=("key",)
    )
    current = [("kept", 1, "a"), ("newer", 5, "a"), ("tie", 2, "a")]
    store.replace(table, make_df(spark, table, current))
    incoming = [("newer", 4, "b"), ("tie", 2, None), ("new", 1, "b"), ("new", 2, "c")]
    expected = [("kept", 1, "a"), ("new", 2, "c"), ("newer", 5, "a"), ("tie", 2, None)]
    for _ in range(2):
        incoming_df = make_df(spark, table, incoming)
        store.merge(
            table,
            resolve_upserts(store.read(table), incoming_df, table.key, ["version"]),
        )
        assert values(store.read(table)) == expected


def test_insert_missing_keeps_existing_rows_and_inserts_earliest_version(spark):
    schema = "key string, version int"
    current = [("a", 5)]
    incoming = [("a", 1), ("b", 3), ("b", 2)]
    merged_df = insert_missing(
        make_df(spark, schema, current),
        make_df(spark, schema, incoming),
        ["key"],
        ["version"],
    )
    assert values(merged_df) == [("a", 5, False), ("b", 2, True)]


@pytest.mark.parametrize("write", [Store.replace, Store.merge])
def test_failed_write_preserves_existing_rows(spark, store, write):
    store.replace(SAMPLE, make_df(spark, SAMPLE, [sampled("1")]))
    df = make_df(spark, SAMPLE, [sampled("1", "new"), sampled("2", "new")]).repartition(
        2
    )
    failing_col = F.when(df.org_id == "2", F.raise_error("disk full")).otherwise(
        df.rule
    )
    with pytest.raises(PySparkException, match="disk full"):
        write(store, SAMPLE, df.withColumn("rule", failing_col))
    assert values(store.read(SAMPLE), "org_id", "stratum") == [("1", "as-0")]
    assert write(store, SAMPLE, df) == 2
    assert values(store.read(SAMPLE), "stratum") == ["new", "new"]


def test_reads_have_snapshot_isolation(spark, store):
    store.replace(SAMPLE, make_df(spark, SAMPLE, [sampled("1")]))
    snapshot_df = store.read(SAMPLE)
    store.replace(SAMPLE, snapshot_df.withColumn("org_id", F.lit("2")))
    assert values(snapshot_df, "org_id") == ["1"]
    assert values(store.read(SAMPLE), "org_id") == ["2"]


@pytest.mark.parametrize("buckets", [1, 4])
def test_merge_replaces_all_rows_per_key_in_adopted_table_and_after_compaction(
    spark, tmp_path, buckets
):
    old_date = date(2025, 1, 1)
    new_date = date(2026, 1, 1)
    expected = {
        ("1", old_date): ["A", "A"],
        ("1", new_date): ["A"],
        ("2", new_date): ["B"],
    }

    def make_role_rows(snapshots):
        return [
            role(*key, person)
            for key, persons in snapshots.items()
            for person in persons
        ]

    land(tmp_path, ROLES, make_role_rows(expected))
    adopted_path = tmp_path / "roles.parquet"
    adopted_files = sorted(adopted_path.iterdir())
    store = Store(spark, str(tmp_path / "store"), {ROLES: str(adopted_path)}, buckets)
    merge_batches = [
        {},
        {("1", new_date): ["C", "C"], ("3", new_date): ["D"]},
        {("1", new_date): [], ("2", new_date): ["E"]},
        {("1", new_date): ["F"]},
        {("1", old_date): []},
    ]
    for batch_index, snapshots in enumerate(merge_batches):
        keys_df = make_df(spark, "org_id string, snapshot_date date", snapshots)
        store.merge(ROLES, make_df(spark, ROLES, make_role_rows(snapshots)), keys_df)
        expected |= snapshots
        assert values(store.read(ROLES)) == values(
            make_df(spark, ROLES, make_role_rows(expected))
        )
        if batch_index == 3:
            store.compact(ROLES)
    versions = sorted(map(str, (tmp_path / "store/tables/roles").iterdir()))
    assert (len(versions), store.superseded(ROLES)) == (5, versions[:3])
    assert sorted(adopted_path.iterdir()) == adopted_files


def test_merge_reads_only_affected_partitions_and_buckets(spark, bucketed, tmp_path):
    days = date(2026, 1, 5), date(2026, 1, 6)
    bucketed.replace(
        ROLES,
        make_df(spark, ROLES, [role(str(n), d) for n in range(200) for d in days]),
    )
    original_files = {
        file: file.read_bytes() for file in tmp_path.rglob("part-*.parquet")
    }
    [affected_file] = [
        file
        for file in original_files
        if str(days[1]) in str(file)
        and "7" in pq.ParquetFile(file).read()["org_id"].to_pylist()
    ]
    corrupt_files(*original_files.keys() - {affected_file})

    updates_df = make_df(spark, ROLES, [role("7", days[1], "Eva")] * 2)
    assert bucketed.merge(ROLES, updates_df, keys=updates_df) == 2

    assert len(list(tmp_path.rglob("part-*.parquet"))) == len(original_files) + 1
    for file, content in original_files.items():
        file.write_bytes(content)
    assert bucketed.read(ROLES).count() == 401
    assert values(bucketed.read_for(ROLES, updates_df), "person_name") == [
        None,
        "Eva Dikt",
        "Eva Dikt",
    ]


def test_bucket_count_is_preserved_until_full_rewrite(spark, bucketed):
    bucketed.replace(
        ENTITIES, make_df(spark, ENTITIES, [company(str(n)) for n in range(40)])
    )
    reopened_store = Store(spark, bucketed.root.path, buckets=3)
    reopened_store.merge(ENTITIES, make_df(spark, ENTITIES, [company("7", "NY")]))
    reopened_store.delete(ENTITIES, make_df(spark, "org_id string", [("8",)]))
    reopened_store.compact(ENTITIES)
    assert len(bucketed.read(ENTITIES).inputFiles()) == 3
    expected = [("7", "NY")] + [
        (str(n), "PRØVE AS") for n in range(40) if n not in (7, 8)
    ]
    assert values(bucketed.read(ENTITIES), "org_id", "name") == sorted(expected)
    bucketed.clear(ENTITIES)
    assert bucketed.exists(ENTITIES) and bucketed.read(ENTITIES).isEmpty()


def test_init_store_is_idempotent_and_preserves_data(spark, store):
    init_store(store)
    store.merge(SAMPLE, make_df(spark, SAMPLE, [sampled("1")]))
    init_store(store)
    assert all(store.exists(table) for table in ALL_TABLES)
    row_counts = [
        store.read(table).count() for table in (SOURCES, COUNTIES, SAMPLE, ROLES)
    ]
    assert row_counts == [6, 17, 1, 0]


def test_check_store_detects_duplicate_keys_and_nulls(spark, store):
    store.replace(
        SAMPLE, make_df(spark, SAMPLE, [*map(sampled, "1112"), {"org_id": "3"}, {}, {}])
    )
    store.replace(ROLES, make_df(spark, ROLES, [role("1"), role("1")]))
    assert values(check_store(store).filter("row_count > 0 or not sound")) == [
        ("roles", 2, 0, 0, 0, True),
        ("sample", 7, 3, 1, 2, False),
    ]


def test_cursor_advances_monotonically(store):
    assert store.cursors.read("feed") is None
    for position in (9, 10, 10, 3, None):
        store.cursors.advance("feed", position)
    assert (store.cursors.read("feed"), store.cursors.read("other")) == (10, None)


def test_journal_records_running_then_final_status(store):
    with store.journal.run("sample", note="æ") as results:
        assert values(store.runs(), "status", "finished_at") == [("running", None)]
        results.append(RunResult(rows_written=3, max_date=date(2026, 8, 21)))
    for source, error in (
        ("roles", ValueError("no good")),
        ("accounts", KeyboardInterrupt()),
    ):
        with pytest.raises(type(error)), store.journal.run(source):
            raise error
    succeeded, failed, aborted = records(store.runs().orderBy("run_id"))
    assert (succeeded["status"], succeeded["rows_written"], succeeded["max_date"]) == (
        "ok",
        3,
        date(2026, 8, 21),
    )
    assert json.loads(succeeded["details"]) == {"note": "æ"}
    assert succeeded["started_at"] < succeeded["finished_at"] <= datetime.now(UTC)
    assert (failed["status"], failed["details"]) == (
        "failed",
        '{"error": "ValueError: no good"}',
    )
    assert aborted["status"] == "aborted"


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "007",
    '""',
    '"',
    "\\",
    '\\"',
    "a,b;c",
    "#x",
    "null",
    "\\N",
    " ø ",
]
EDGE_CASE_TEXTS += [
    "a\nb",
    "a\r\nb",
    "\r",
    "a\r",
    "\n",
    "\t",
    '"\0',
    "\N{BYTE ORDER MARK}",
    "😀",
]
CHARACTERS = st.sampled_from('a" ,\\\n\r#\t\0') | st.characters(codec="utf-8")


@given(st.lists(st.text(CHARACTERS), min_size=40))
def test_exports_round_trip_losslessly_and_overwrite_previous_exports(
    spark, store, texts
):
    timestamp = datetime(2026, 3, 8, 10, 30, 0, 123_456, tzinfo=UTC)
    rows = [
        (text, timestamp, date(1801, 2, 3), 0.1, False, text)
        for text in EDGE_CASE_TEXTS + texts
    ]
    schema = "first string, moment timestamp, day date, amount double, flag boolean, last string"
    df = make_df(spark, schema, [*rows, {}])
    exported = values(export_table(store.outputs, "texts", df))
    expected = values(df)
    for file_format in ("parquet", "json", "csv"):
        assert [
            row[1:] for row in exported if row[0] == file_format
        ] == expected, file_format
    assert store.outputs.read("texts_csv", schema).count() == len(expected)


def test_reading_unpublished_output_raises(store):
    with pytest.raises(JobError, match="has not been published"):
        store.outputs.read("nothing", "a int")


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df = materialize(session.range(3))
    assert values(df, "id") == [0, 1, 2]
    assert all(str(tmp_path) in path for path in df.inputFiles())
    with scratch_scope():
        run_concurrently(session, lambda: materialize(df), lambda: materialize(df))
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert df.count() == 3
