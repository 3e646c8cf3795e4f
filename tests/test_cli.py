"""End-to-end tests for the CLI and settings file, from downloaded files to SQL on the store."""

import gzip
import json
from pathlib import Path

import pytest

from firmlake import cli
from firmlake.config import Settings
from firmlake.errors import JobError
from firmlake.jobs.analyses import analyses
from firmlake.sources.landing import API_PAGES, RESPONSES
from firmlake.tables import (
    ACCOUNTS,
    ACCOUNTS_TO_FETCH,
    ENTITIES,
    FETCH_STATUS,
    ROLES,
    SAMPLE,
)
from tests.made_up import (
    make_roles_body,
    change,
    company,
    entity_doc,
    make_feed_page,
    make_accounts_row,
    make_df,
    land,
    make_rate_file,
    make_response,
    sampled,
    statement,
    status,
    values,
)


def cells(output: str) -> list[list[str]]:
    rows = (
        line.strip("|").split("|")
        for line in output.splitlines()
        if line.startswith("|")
    )
    return [[cell.strip() for cell in row] for row in rows]


def test_example_settings_match_defaults():
    example = Settings.from_toml(Path(__file__).parents[1] / "settings.example.toml")
    assert example == Settings(store="data/store", landing="data/landing")


def test_unknown_setting_raises(tmp_path):
    (tmp_path / "settings.toml").write_text("fresh_day = 3")
    with pytest.raises(JobError, match="fresh_day"):
        Settings.from_toml(tmp_path / "settings.toml")


def test_error_names_missing_folder_option(spark):
    with pytest.raises(JobError, match="--store"):
        cli.run(["status"], spark)


def test_status_reports_zero_counts_for_new_store(spark, tmp_path, capsys):
    for command in ("init", "status"):
        cli.run(["--store", str(tmp_path), command], spark)
    assert [row[1] for row in cells(capsys.readouterr().out)[1:7]] == ["0"] * 6


def test_all_loads_run_from_downloaded_files(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    bodies = {
        "accounts": statement(),
        "roles": make_roles_body("Eva", "Per"),
        "filing_years": [2023, 2024, 2025],
    }
    land(
        landing,
        RESPONSES,
        [
            make_response(source, org_id, body)
            for source, body in bodies.items()
            for org_id in "12"
        ],
    )
    docs = [
        entity_doc("1", form="SA", forretningsadresse={"kommunenummer": "0301"}),
        entity_doc("2"),
    ]
    for folder in ("entity_dump", "fx_files"):
        (landing / folder).mkdir()
    (landing / "entity_dump/2026-08-20.json.gz").write_bytes(
        gzip.compress(json.dumps(docs).encode())
    )
    (landing / "fx_files/rates.csv").write_text(
        make_rate_file(1, "USD,2026-01-02,10,0")["content"]
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'store = "{tmp_path / "store"}"\nlanding = "{landing}"\n'
        'sample_rules = [{ name = "co-ops", legal_form = "SA" }]'
    )

    def run_cli(*command: str) -> str:
        cli.run(
            ["--settings", str(settings_path), "--now", "2026-08-21T12:00", *command],
            spark,
        )
        return capsys.readouterr().out

    assert dict(row[:2] for row in cells(run_cli("all"))[1:7]) == {
        "entities": "2",
        "sample": "1",
        "accounts": "1",
        "roles": "2",
        "filing_years": "3",
        "fx_rates": "1",
    }
    run_cli("compact")
    join_sql = "enriched_accounts join entities_with_county using (org_id)"
    assert cells(run_cli("sql", f"select stratum, county from {join_sql}"))[1:] == [
        ["co-ops", "Oslo"]
    ]
    assert cells(run_cli("sql", "select distinct last_status from source_overview"))[
        1:
    ] == [["ok"]]
    [due_csv] = Path(run_cli("due", "--force").strip()).glob("*.csv")
    assert due_csv.read_text().split()[1:] == [
        "accounts,1,",
        "filing_years,1,",
        "roles,1,",
    ]


def test_sync_publishes_change_reports(spark, store, tmp_path):
    store.replace(
        ENTITIES,
        make_df(spark, ENTITIES, [company("1", has_website=False), company("2")]),
    )
    land(
        tmp_path,
        API_PAGES,
        [make_feed_page(change(5, "2", "Sletting"), change(6, "1"))],
    )
    updated_doc = entity_doc("1", konkurs=True, sisteInnsendteAarsregnskap="2025")
    land(tmp_path, RESPONSES, [make_response("entities", "1", updated_doc)])
    options = ["--store", store.root.path, "--landing", str(tmp_path)]
    cli.run([*options, "sync", "--cursor", "5", "--report-changes"], spark)
    assert values(
        store.outputs.read("register_diff", "changed_fields array<string>")
    ) == [(["bankrupt", "last_accounts_year"],)]
    for output in ("distress_events", "accounts_refetch_candidates"):
        assert values(store.outputs.read(output, "org_id string"), "org_id") == ["1"]


def test_changes_from_interrupted_sync_appear_in_next_report(
    spark, store, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def sync_and_get_reported_ids() -> list[str]:
        cli.run(sync_args, spark)
        return values(store.outputs.read("distress_events", "org_id string"), "org_id")

    store.replace(ENTITIES, make_df(spark, ENTITIES, [company("1")]))
    land(tmp_path, API_PAGES, [make_feed_page(change(6, "1"))])
    land(
        tmp_path,
        RESPONSES,
        [make_response("entities", "1", entity_doc("1", konkurs=True))],
    )
    sync_args = [
        "--store",
        store.root.path,
        "--landing",
        str(tmp_path),
        "sync",
        "--report-changes",
    ]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "firmlake.jobs.analyses.publish_register_changes", raise_interrupt
        )
        cli.run(sync_args, spark)

    assert sync_and_get_reported_ids() == ["1"]
    assert sync_and_get_reported_ids() == []


def test_refetch_harvests_new_filers_even_if_fresh_or_unsampled(spark, store, tmp_path):
    store.replace(SAMPLE, make_df(spark, SAMPLE, map(sampled, "12")))
    store.replace(FETCH_STATUS, make_df(spark, FETCH_STATUS, map(status, "12")))
    filers = [("1", 2025), ("3", 2025), ("5", 2025)]
    store.replace(ACCOUNTS_TO_FETCH, make_df(spark, ACCOUNTS_TO_FETCH, filers))
    land(
        tmp_path,
        RESPONSES,
        [make_response("accounts", org_id, statement()) for org_id in "1234"],
    )
    options = [
        "--store",
        store.root.path,
        "--landing",
        str(tmp_path),
        "--now",
        "2026-08-22",
    ]
    cli.run([*options, "harvest", "accounts", "--refetch"], spark)
    assert values(store.read(ACCOUNTS), "org_id") == ["1", "3"]
    assert values(store.read(ACCOUNTS_TO_FETCH), "org_id") == ["5"]


def test_survey_prints_results_for_first_n_entities_per_stratum(
    spark, store, tmp_path, capsys
):
    store.replace(SAMPLE, make_df(spark, SAMPLE, map(sampled, "123")))
    land(
        tmp_path,
        RESPONSES,
        [make_response("accounts", org_id, statement()) for org_id in "13"],
    )
    land(tmp_path, API_PAGES, [make_feed_page(change(1, "1", "Ny"))])
    options = ["--store", store.root.path, "--landing", str(tmp_path)]
    cli.run([*options, "survey", "--per-stratum", "2", "--since", "2026-06-01"], spark)
    output_rows = cells(capsys.readouterr().out)
    assert ["as-0", "2", "0.5", "0"] in output_rows
    assert ["Ny", "1"] in output_rows


def test_role_dumps_and_shares_load_from_downloaded_files(spark, store, tmp_path):
    store.replace(ENTITIES, make_df(spark, ENTITIES, [company("1", "HAV ASA")]))
    store.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [make_accounts_row("1", 2025)]))
    role_docs = [{"organisasjonsnummer": "1", **make_roles_body("Eva", "Per")}]
    (tmp_path / "role_dump").mkdir()
    (tmp_path / "role_dump/2026-08-20.json").write_text(json.dumps(role_docs))
    bars = [
        {"trade_date": "2025-12-30", "close": 4.5},
        {"trade_date": "2026-01-02", "close": 5},
    ]
    quote = {"ticker": "HAV", "issuer_name": "Hav ASA", "bars": bars}
    (tmp_path / "issuer_quotes").mkdir()
    (tmp_path / "issuer_quotes/today.jsonl").write_text(json.dumps(quote))
    for command in ("role-dumps", "shares", "report issuer_fundamentals"):
        cli.run(
            ["--store", store.root.path, "--landing", str(tmp_path), *command.split()],
            spark,
        )
    assert values(store.read(ROLES), "person_name") == ["Eva Dikt", "Per Dikt"]
    fundamentals = store.outputs.read(
        "issuer_fundamentals", "ticker string, close double"
    )
    assert values(fundamentals) == [("HAV", 4.5)]


def test_all_analyses_run_on_empty_store(store):
    for name, analysis in analyses(store).items():
        assert analysis().count() == (17 if name == "population_by_stratum" else 0)


def test_named_queries_can_be_listed_and_run(spark, data_root, capsys):
    cli.run(["queries"], spark)
    assert "top_legal_forms" in capsys.readouterr().out
    cli.run(
        ["--rows", "1", "query", "top_legal_forms", str(data_root / "sf0.001")], spark
    )
    assert [row[1] for row in cells(capsys.readouterr().out)] == ["rank", "1"]
