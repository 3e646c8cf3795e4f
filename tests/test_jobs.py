"""End-to-end tests for the batch jobs: output, run logging and recovery."""

import json
from datetime import date

import pytest

from firmlake.config import SampleRule
from firmlake.errors import JobError
from firmlake.jobs import register, surveys
from firmlake.jobs.loads import run_all_loads
from firmlake.jobs.rates import load_fx_rates
from firmlake.jobs.sample import draw_sample, extend_sample
from firmlake.jobs.shares import load_shares
from firmlake.jobs.sync import (
    extract_new_changes,
    get_loaded_dump_date,
    publish_lookups_due,
    sync_register,
)
from firmlake.sources.landing import (
    API_PAGES,
    ENTITY_DUMP,
    FX_FILES,
    ISSUER_QUOTES,
    RESPONSES,
    SUB_ENTITY_DUMP,
    SUB_ENTITY_RESPONSES,
    VERIFIED_LINKS,
)
from firmlake.store.snapshot import Snapshot
from firmlake.tables import (
    ACCOUNTS,
    ENTITIES,
    FETCH_STATUS,
    FILING_YEARS,
    FX_RATES,
    ISSUERS,
    ROLES,
    RUNS,
    SAMPLE,
    SHARE_PRICES,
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
    page,
    make_rate_file,
    records,
    make_response,
    sampled,
    make_search_page,
    statement,
    status,
    values,
)


def seed_table(store, table, rows) -> None:
    store.replace(table, make_df(store.spark, table, rows))


def get_logged_runs(store, *columns: str) -> list[tuple]:
    return [row[1:] for row in values(store.runs(), "run_id", *columns)]


def test_latest_valid_dump_replaces_register(store, landing, tmp_path):
    seed_table(store, ENTITIES, [company("old")])
    dated_doc = entity_doc(
        "2", registreringsdatoEnhetsregisteret="2001-02-03", antallAnsatte="many"
    )
    dumps = make_dump(18, entity_doc("1")) + make_dump(19, dated_doc, entity_doc("3"))
    dumps += make_dump(20, entity_doc("4"), entity_doc("4"))
    land(tmp_path, ENTITY_DUMP, dumps)
    register.load_register(store, landing, NOW)
    first, second = records(store.read(ENTITIES).orderBy("org_id"))
    assert (json.loads(first["raw"]), first["fetched_at"], second["org_id"]) == (
        dated_doc,
        NOW,
        "3",
    )
    assert get_loaded_dump_date(store) == date(2026, 8, 19)
    assert get_logged_runs(
        store, "status", "rows_written", "error_count", "max_date"
    ) == [
        ("ok", 1, 0, None),
        ("ok", 2, 0, date(2001, 2, 3)),
        ("failed", 0, 1, None),
    ]


def test_rejected_dumps_leave_register_unchanged(store, landing, tmp_path):
    seed_table(store, ENTITIES, [company("old")])
    land(tmp_path, ENTITY_DUMP, make_dump(20, entity_doc("1"), {}))
    register.load_register(store, landing, NOW)
    assert values(store.read(ENTITIES), "org_id", "dump_date") == [("old", None)]


def test_sync_soft_deletes_restores_and_resumes_from_cursor(store, landing, tmp_path):
    seed_table(store, ENTITIES, [company(org_id, employees=5) for org_id in "1234"])
    store.cursors.advance("entities", 10)
    lookups = [
        make_response("entities", org_id, entity_doc(org_id, "NY")) for org_id in "145"
    ]
    lookups += [
        make_response("entities", "1", entity_doc("9", "ANNEN"), when=at(1)),
        make_response("entities", "1", entity_doc("1", None), when=at(2)),
        make_response("entities", "1", entity_doc("1", "DELVIS"), when=at(3), code=206),
    ]
    pages = [
        make_feed_page(
            change(10, "4"), change(11, "1"), change(12, "5", "Ny"), change(13, "6")
        )
    ]
    pages += [
        make_feed_page(
            change(14, "2", "Sletting"), change(15, "3", "Sletting"), change(16, None)
        )
    ]
    land(tmp_path, API_PAGES, pages)
    land(tmp_path, RESPONSES, lookups)

    def sync_and_read() -> list[tuple]:
        sync_register(store, landing)
        columns = ("org_id", "name", "employees", "last_update_id", "deleted_on")
        return values(store.read(ENTITIES), *columns)

    expected = [
        ("1", "NY", None, 11, None),
        ("2", "PRØVE AS", 5, 14, date(2026, 6, 1)),
        ("3", "PRØVE AS", 5, 15, date(2026, 6, 1)),
        ("4", "PRØVE AS", 5, None, None),
        ("5", "NY", None, 12, None),
    ]
    assert sync_and_read() == sync_and_read() == expected
    assert store.cursors.read("entities") == 16
    land(tmp_path, API_PAGES, [make_feed_page(change(17, "3"))])
    assert sync_and_read()[2] == ("3", "PRØVE AS", 5, 17, None)
    assert get_logged_runs(store, "rows_written") == [(4,), (0,), (1,)]
    assert values(Snapshot.of(store).entities, "org_id") == ["1", "3", "4", "5"]


def test_lookup_is_due_until_one_succeeds_after_latest_change(store, landing, tmp_path):
    store.cursors.advance("entities", 1)
    noon = "2026-08-21T12:00:00Z"
    org_ids = ["synced", "never", "stale", "fresh", "failed", "deleted", None]
    changes = [
        change(update_id, org_id, time=noon)
        for update_id, org_id in enumerate(org_ids, 1)
    ]
    land(
        tmp_path,
        API_PAGES,
        [make_feed_page(*changes, change(9, "deleted", "Sletting"))],
    )
    lookups = [
        make_response("entities", "stale", entity_doc("stale"), at(-1)),
        make_response("entities", "fresh", entity_doc("fresh"), at(1)),
        make_response("entities", "failed", when=at(1), code=503),
    ]
    land(tmp_path, RESPONSES, lookups)
    due_lookups = publish_lookups_due(store, landing)
    assert values(due_lookups, "org_id", "last_lookup_at") == [
        ("failed", None),
        ("never", None),
        ("stale", at(-1)),
    ]


def test_change_extract_resumes_from_cursor(store, landing, tmp_path):
    land(tmp_path, API_PAGES, [make_feed_page(change(1, "1"), change(5, None))])
    first, second = (extract_new_changes(store, landing, "partner") for _ in range(2))
    assert values(first, "update_id", "next_cursor") == [(1, 5), (5, 5)]
    assert second.isEmpty()
    assert store.cursors.read("partner") == 5


def test_sub_entities_sync_from_own_feed_and_join_to_parent(store, landing, tmp_path):
    seed_table(store, ENTITIES, [company("1", "MOR AS")])
    docs = [
        entity_doc(org_id, overordnetEnhet=org_id[0])
        for org_id in ("11", "12", "21", "13")
    ]
    before_dump = "2026-08-19T23:59:59Z"
    after_dump = "2026-08-20T00:00:00Z"
    changes = [
        change(0, "21", "Sletting", before_dump),
        change(1, "12", "Sletting", after_dump),
    ]
    changes += [change(2, "13", "Ny", after_dump), change(-1, "21", time=None)]
    responses = [
        page("changes", {"_embedded": {"oppdaterteUnderenheter": changes}}),
        make_response(None, "13", docs[3], endpoint="lookup"),
        make_response(None, "12", entity_doc("12"), at(days=-5), endpoint="lookup"),
    ]
    land(tmp_path, SUB_ENTITY_DUMP, make_dump(20, *docs[:3]))
    land(tmp_path, SUB_ENTITY_RESPONSES, responses)
    land(tmp_path, API_PAGES, [make_feed_page(change(3, "11", "Sletting", after_dump))])
    sub_entities = register.load_sub_entities(store, landing, NOW)
    assert values(
        sub_entities, "org_id", "parent_name", "orphan", "last_update_id", "deleted"
    ) == [
        ("11", "MOR AS", False, None, False),
        ("12", "MOR AS", False, 1, True),
        ("13", "MOR AS", False, 2, False),
        ("21", None, True, -1, False),
    ]
    assert (store.cursors.read("sub_entities"), store.cursors.read("entities")) == (
        2,
        None,
    )


def test_draw_sample_fails_on_empty_register(store):
    seed_table(store, SAMPLE, [sampled("1")])
    with pytest.raises(JobError, match="register is empty"):
        draw_sample(store, [SampleRule("all", "AS")], NOW)
    assert values(store.read(SAMPLE), "org_id") == ["1"]
    assert get_logged_runs(store, "status") == [("failed",)]


def test_extend_sample_is_idempotent_and_draw_sample_overwrites(store):
    seed_table(
        store, ENTITIES, [company("1"), company("2"), company("3", deleted=True)]
    )
    seed_table(store, SAMPLE, [sampled("1", "old"), sampled("9", "old")])
    rules = [SampleRule("all", "AS"), SampleRule("none", "ASA")]
    extended = values(extend_sample(store, rules, NOW), "org_id", "rule", "added")
    assert extended == [("1", "old", False), ("2", "all", True), ("9", "old", False)]
    assert extend_sample(store, rules, NOW).filter("added").isEmpty()
    draw_sample(store, rules, NOW)
    assert values(store.read(SAMPLE), "org_id", "rule") == [("1", "all"), ("2", "all")]
    [details] = get_logged_runs(store, "details")[-1]
    assert json.loads(details) == {"per_rule": {"all": 2, "none": 0}, "total": 2}


def test_fx_rate_upsert_ignores_stale_updates_and_invalid_files(spark, store):
    first_batch = [make_rate_file(1, "USD,2026-01-02,10,0", "USD,2026-01-05,11,0")]
    second_batch = [
        make_rate_file(2, "USD,2026-01-02,99,0", "USD,2025-12-31,9,0", when=at(-1)),
        make_rate_file(3, "USD,2026-01-05,12,0", when=at(1)),
        make_rate_file(4, "USD,2026-01-05,99,0", "USD,soon,1,0", when=at(2)),
    ]
    for files in (first_batch, second_batch):
        load_fx_rates(store, make_df(spark, FX_FILES, files))
    assert values(store.read(FX_RATES), "rate") == [9.0, 10.0, 12.0]
    assert get_logged_runs(store, "status", "rows_written") == [
        ("ok", 2),
        ("ok", 2),
        ("ok", 1),
        ("failed", 0),
    ]


def test_share_price_upsert_writes_only_new_or_revised_days(spark, store):
    for closes in ({5: 10.0, 6: 11.0, 7: 12.0}, {6: 11.0, 7: 12.5, 8: 13.0}):
        bars = [
            {"trade_date": date(2026, 1, day), "close": close}
            for day, close in closes.items()
        ]
        quotes = make_df(spark, ISSUER_QUOTES, [("HAV", "Hav ASA", bars)])
        load_shares(store, quotes, make_df(spark, VERIFIED_LINKS))
    assert values(store.read(SHARE_PRICES), "close") == [10.0, 11.0, 12.5, 13.0]
    assert get_logged_runs(store, "rows_written") == [(3,), (2,)]


def test_verified_link_overrides_name_match_and_inexact_match_is_not_stored(
    spark, store
):
    seed_table(
        store, ENTITIES, [company("1", "HAV ASA"), company("2", "FJELL DRIFT AS")]
    )
    names = {
        "exact": "Hav ASA",
        "foreign": "Hav ASA",
        "guess": "Fjell ASA",
        "renamed": "Fjell ASA",
    }
    verified_links = [
        ("foreign", "1", at(-1)),
        ("foreign", None, NOW),
        ("renamed", "2", NOW),
    ]
    quotes = make_df(
        spark, ISSUER_QUOTES, [(ticker, name, None) for ticker, name in names.items()]
    )
    load_shares(store, quotes, make_df(spark, VERIFIED_LINKS, verified_links))
    assert values(store.read(ISSUERS), "ticker", "org_id", "verified") == [
        ("exact", "1", False),
        ("foreign", None, True),
        ("guess", None, False),
        ("renamed", "2", True),
    ]


def test_register_survey_writes_extracts(spark, store):
    pages = [
        make_search_page(1, 0, "1", "1", stratum="as"),
        make_search_page(2, 0, "no stratum"),
    ]
    profile = surveys.profile_register(store.outputs, make_df(spark, API_PAGES, pages))
    assert values(profile) == [("as", 2, 0.0, 0.0, None, None)]
    read = store.outputs.read
    assert (
        values(read("search_hits", "org_id string, stratum string"))
        == [("1", "as")] * 2
    )
    docs = values(read("search_documents", "value string"), "value")
    assert list(map(json.loads, docs)) == [entity_doc("1")] * 2
    paths = read(
        "search_paths", "kind string, path string, documents long, share double"
    )
    assert values(paths, "path") == [
        "navn",
        "organisasjonsform.kode",
        "organisasjonsnummer",
    ]


def test_accounts_survey_reports_http_errors_and_statement_counts(spark, store):
    responses = [
        make_response("accounts", "1", [{"id": 1}, {}]),
        make_response("accounts", "2", code=429),
    ]
    sample = make_df(spark, SAMPLE, map(sampled, "123"))
    surveys.survey_accounts(store.outputs, sample, make_df(spark, RESPONSES, responses))
    read = store.outputs.read
    errors = read(
        "accounts_http_errors", "org_id string, stratum string, http_error int"
    )
    assert values(errors) == [("2", "as-0", 429)]
    assert values(read("statements_per_company", "statements int, companies int")) == [
        (0, 2),
        (2, 1),
    ]
    paths = read(
        "accounts_paths", "kind string, path string, documents long, share double"
    )
    assert values(paths, "path", "share") == [("id", 0.5)]
