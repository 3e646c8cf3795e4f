"""Tests that streaming results are independent of arrival order, batch boundaries and crashes."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from firmlake.jobs.sync import publish_lookups_due
from firmlake.operators.feed import build_synced_view
from firmlake.sources.landing import API_PAGES, RESPONSES, Landing
from firmlake.streaming.feed import stream_change_counts, stream_sync_register
from firmlake.streaming.harvest import (
    stream_accounts_upsert,
    stream_fetch_status,
    stream_role_history,
)
from firmlake.tables import (
    ACCOUNTS,
    CHANGE_BITMAPS,
    CHANGE_COUNTS,
    ENTITIES,
    FETCH_STATUS,
    ROLE_HISTORY,
    ROLES,
)
from tests.made_up import (
    at,
    make_roles_body,
    change,
    company,
    make_feed_page,
    make_df,
    land,
    make_response,
    role,
    statement,
    status,
    values,
)


def snapshot_after_each_batch(
    store, landing_dir, start_stream, table, columns, *batches
) -> list[list]:
    """Run the stream and return a snapshot of the table after each batch of responses."""
    (landing_dir / "responses.parquet").mkdir()
    query = start_stream(store, Landing(store.spark, str(landing_dir)), "0 seconds")
    snapshots = []
    try:
        for batch in batches:
            land(landing_dir, RESPONSES, batch)
            query.processAllAvailable()
            snapshots.append(values(store.read(table), *columns))
    finally:
        query.stop()
    return snapshots


def test_late_arriving_success_clears_only_earlier_failures(spark, store, tmp_path):
    store.replace(
        FETCH_STATUS,
        make_df(spark, FETCH_STATUS, [status("1", "roles", "failed", failures=1)]),
    )

    def make_batch(status_code: int, *hours: int) -> list[dict]:
        return [
            make_response("roles", "1", when=at(hour), code=status_code)
            for hour in hours
        ]

    batches = make_batch(503, -1, 2, 6), make_batch(404, 3), make_batch(503, 1, 4)
    columns = ("failures", "permanent", "last_ok_at")
    assert snapshot_after_each_batch(
        store, tmp_path, stream_fetch_status, FETCH_STATUS, columns, *batches
    ) == [
        [(3, True, None)],
        [(1, False, at(3))],
        [(2, False, at(3))],
    ]


def test_landing_sequence_number_breaks_ties_across_batches(store, tmp_path):
    lower_seq, higher_seq = (
        make_response("accounts", "1", statement(assets=amount))
        for amount in (1.0, 2.0)
    )
    snapshots = snapshot_after_each_batch(
        store,
        tmp_path,
        stream_accounts_upsert,
        ACCOUNTS,
        ["assets"],
        [higher_seq],
        [lower_seq],
    )
    assert snapshots == [[2.0], [2.0]]


def test_late_snapshot_splits_validity_interval_and_newer_snapshot_merges_it(
    spark, store, tmp_path
):
    store.replace(ROLES, make_df(spark, ROLES, [role("1", date(2026, 8, 1), "Eva")]))
    batches = (
        [make_response("roles", "1", make_roles_body("Eva"))],
        [make_response("roles", "1", make_roles_body(), at(days=-10))],
        [make_response("roles", "1", make_roles_body("Eva"), at(days=-10, hours=-1))],
        [make_response("roles", "1", make_roles_body("Eva"), at(days=-10, hours=1))],
    )
    single_interval = [(date(2026, 8, 1), None)]
    split_intervals = [(date(2026, 8, 1), date(2026, 8, 11)), (date(2026, 8, 21), None)]
    columns = ("valid_from", "valid_to")
    snapshots = snapshot_after_each_batch(
        store, tmp_path, stream_role_history, ROLE_HISTORY, columns, *batches
    )
    assert snapshots == [
        single_interval,
        split_intervals,
        split_intervals,
        single_interval,
    ]


def test_change_counts_store_one_bitmap_row_per_id_block(store, landing, tmp_path):
    query = stream_change_counts(store, landing, "0 seconds")
    try:
        boundary_ids = [-(2**63), -1, 2**63 - 1]
        for ids in (range(400), [*range(200, 640), *boundary_ids], range(100)):
            land(
                tmp_path,
                API_PAGES,
                [make_feed_page(*(change(update_id, "1") for update_id in ids))] * 2,
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(CHANGE_COUNTS)) == [(date(2026, 6, 1), "Endring", 643)]
    assert store.read(CHANGE_BITMAPS).count() == 640 // 64 + len(boundary_ids)
    assert not any(progress.stateOperators for progress in query.recentProgress)


def test_register_stream_applies_changes_ingested_by_another_job(
    spark, store, landing, tmp_path
):
    store.replace(ENTITIES, make_df(spark, ENTITIES, [company("1")]))
    land(tmp_path, API_PAGES, [make_feed_page(change(1, "1", "Sletting"))])
    publish_lookups_due(store, landing)
    stream_sync_register(store, landing).awaitTermination()
    assert values(store.read(ENTITIES), "deleted") == [True]
