"""Tests that the daily sync recovers from failures without data loss or duplicate processing."""

import json
import os
from firmlake.jobs.register import load_register
from firmlake.jobs.sync import extract_new_changes, publish_lookups_due, sync_register
from firmlake.operators import feed
from firmlake.operators.feed import build_synced_view
from firmlake.sources.landing import API_PAGES, ENTITY_DUMP, RESPONSES
from firmlake.store.store import Store
from firmlake.tables import (
    ACCOUNTS,
    ACCOUNTS_TO_FETCH,
    ENTITIES,
    STALE_ENTITIES,
    FETCH_STATUS,
    ROLES,
    SAMPLE,
)
from tests.made_up import (
    NOW,
    at,
    change,
    company,
    make_dump,
    entity_doc,
    make_feed_page,
    make_df,
    land,
    make_response,
    corrupt_files,
    statement,
    status,
    values,
    write_file,
)

MORNING = "2026-08-20T08:00:00Z"


def lookup(org_id: str, name: str = "NY", year: int = 2025) -> dict:
    return make_response(
        "entities", org_id, entity_doc(org_id, name, sisteInnsendteAarsregnskap=year)
    )


def test_sync_after_failures_and_late_data_matches_clean_run(
    spark, store, landing, tmp_path, stop_at
):
    docs = [
        entity_doc(org_id) for org_id in ("renamed", "deleted", "late page", "quick")
    ]
    land(tmp_path, ENTITY_DUMP, make_dump(18, *docs))
    load_register(store, landing, NOW)
    change_types = {
        "renamed": "Endring",
        "new": "Ny",
        "deleted": "Sletting",
        "quick": "Endring",
    }
    changes = (
        change(i, *item, MORNING) for i, item in enumerate(change_types.items(), 2)
    )
    land(tmp_path, API_PAGES, [make_feed_page(*changes)])
    failures = [
        make_response("entities", org_id, code=503) for org_id in ("renamed", "new")
    ]
    land(tmp_path, RESPONSES, [lookup("quick"), *failures])

    sync_register(store, landing)
    assert values(publish_lookups_due(store, landing), "org_id") == ["new", "renamed"]
    land(tmp_path, RESPONSES, map(lookup, ("renamed", "new", "late page")))
    land(tmp_path, API_PAGES, [make_feed_page(change(1, "late page", time=MORNING))])
    with stop_at(ENTITIES):
        sync_register(store, landing)
    land(tmp_path, ENTITY_DUMP, make_dump(19, *docs))
    load_register(store, landing, NOW)
    for _ in range(2):
        sync_register(store, landing)

    clean_store = Store(spark, str(tmp_path / "clean"))
    load_register(clean_store, landing, NOW)
    sync_register(clean_store, landing)
    assert values(build_synced_view(store.read(ENTITIES))) == values(
        build_synced_view(clean_store.read(ENTITIES))
    )
    expected = [(org_id, 2025) for org_id in ("late page", "new", "quick", "renamed")]
    assert (
        values(store.read(ACCOUNTS_TO_FETCH))
        == values(clean_store.read(ACCOUNTS_TO_FETCH))
        == expected
    )
    assert values(store.read(ENTITIES).filter("deleted"), "org_id") == ["deleted"]


def test_sync_reads_each_file_once_including_nested_and_late_files(
    store, landing, tmp_path
):
    processed_files = [
        land(tmp_path, API_PAGES, [make_feed_page(change(2, "1"))]),
        land(tmp_path, RESPONSES, [lookup("1")]),
    ]
    sync_register(store, landing)
    assert values(extract_new_changes(store, landing, "partner"), "update_id") == [2]

    corrupt_files(*processed_files)
    late_file = land(
        tmp_path, API_PAGES, [make_feed_page(change(1, "2"))], below="2026/08"
    )
    os.utime(late_file, (0, 0))
    land(tmp_path, RESPONSES, [lookup("2")], below="retries")
    deletion_page = make_feed_page(change(3, "1", "Sletting"))
    write_file(
        tmp_path, "api_pages/2026-08-20/b.jsonl", json.dumps(deletion_page, default=str)
    )
    sync_register(store, landing)

    assert values(store.read(ENTITIES), "org_id", "deleted") == [
        ("1", True),
        ("2", False),
    ]
    assert values(extract_new_changes(store, landing, "partner"), "update_id") == [3]


def test_file_is_marked_processed_only_after_rows_are_committed(
    store, landing, tmp_path, stop_at
):
    land(tmp_path, API_PAGES, [make_feed_page(change(1, "1"))])
    land(tmp_path, RESPONSES, [lookup("1")])
    with stop_at(STALE_ENTITIES):
        sync_register(store, landing)
    assert store.cursors.read("entities") is None
    sync_register(store, landing)
    assert values(store.read(ENTITIES), "org_id") == ["1"]
    assert values(store.runs(), "status") == ["aborted", "ok"]


def test_incremental_sync_joins_only_changed_company(
    spark, bucketed, landing, tmp_path, monkeypatch
):
    org_ids = list(map(str, range(60)))
    bucketed.replace(ENTITIES, make_df(spark, ENTITIES, map(company, org_ids)))
    land(tmp_path, API_PAGES, [make_feed_page(*map(change, range(60), org_ids))])
    land(tmp_path, RESPONSES, map(lookup, org_ids))
    sync_register(bucketed, landing)
    input_counts = []
    original_apply = feed.apply_changes
    files_before = set(tmp_path.rglob("part-*.parquet"))

    def spy_apply_changes(*dfs):
        input_counts.append([df.count() for df in dfs])
        return original_apply(*dfs)

    monkeypatch.setattr(feed, "apply_changes", spy_apply_changes)
    land(tmp_path, API_PAGES, [make_feed_page(change(60, "7", "Sletting"))])
    for _ in range(2):
        sync_register(bucketed, landing)

    assert input_counts == [[1, 1, 1]]
    new_files = (
        set(tmp_path.glob("store/tables/entities/**/part-*.parquet")) - files_before
    )
    assert len(new_files) == 1
    assert bucketed.read(STALE_ENTITIES).isEmpty()
    assert values(bucketed.read(ENTITIES).groupBy("deleted").count()) == [
        (False, 59),
        (True, 1),
    ]
