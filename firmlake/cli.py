"""CLI with one subcommand per job, run against the configured store and landing zone."""

import argparse
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.config import Settings
from firmlake.errors import JobError
from firmlake.jobs import (
    analyses,
    dashboard,
    erasure,
    exports,
    harvest,
    loads,
    models,
    rates,
    register,
    report_text,
    role_sync,
    roles,
    sample,
    shares,
    surveys,
    sync,
)
from firmlake.operators import fetch_status
from firmlake.operators.sampling import head_per_stratum
from firmlake.plans import discover_queries
from firmlake.registers import WORKPLACES
from firmlake.reports import estimates, overview
from firmlake.session import build_session
from firmlake.sources.landing import RESPONSES, Landing
from firmlake.store.snapshot import Snapshot
from firmlake.store.store import Store
from firmlake.streaming import feed as feed_streams
from firmlake.streaming import harvest as harvest_streams
from firmlake.tables import (
    ACCOUNTS_TO_FETCH,
    ALL_TABLES,
    ENTITIES,
    HARVESTED_SOURCES,
    ROLES,
    ROLES_TO_FETCH,
    SAMPLE,
)

_STREAMS = {
    "change-counts": feed_streams.stream_change_counts,
    "register": feed_streams.stream_sync_register,
    "workplaces": partial(feed_streams.stream_sync_register, register=WORKPLACES),
    "accounts": harvest_streams.stream_accounts_upsert,
    "fetch-status": harvest_streams.stream_fetch_status,
    "role-history": harvest_streams.stream_role_history,
}
_TABLES = {table.name: table for table in ALL_TABLES}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS = {
    "source": {"choices": HARVESTED_SOURCES},
    "stream": {"choices": _STREAMS},
    "table": {"choices": _TABLES},
    "statement": {"help": "Spark SQL over the tables and views"},
    "name": {"help": "one of the names that the command 'queries' lists"},
    "report": {"help": "a dashboard report or an analysis; a wrong name lists them"},
    "data_dir": {"help": "a folder of landed and stored tables"},
    "persons": {"help": "a CSV file with the columns person_name and person_born_on"},
    "folder": {"help": "a new folder for the clean tables and input"},
    "year": {"type": int, "help": "the fiscal year"},
    "--reload": {
        "action": "store_true",
        "help": "also read dumps that were loaded before",
    },
    "--cursor": {"type": int, "help": "first move the cursor to this update id"},
    "--report-changes": {
        "action": "store_true",
        "help": "publish what changed in the register",
    },
    "--extend": {
        "action": "store_true",
        "help": "add to the sample instead of replacing it",
    },
    "--force": {"action": "store_true", "help": "treat every sampled company as due"},
    "--limit": {"type": int, "help": "only the first N due companies, by number"},
    "--refetch": {
        "action": "store_true",
        "help": "add the companies that have filed anew",
    },
    "--format": {
        "choices": exports.EXPORT_FORMATS,
        "default": "parquet",
        "help": "of the files",
    },
    "--per-stratum": {
        "type": int,
        "help": "only the first N companies of each stratum",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "count changes from then on, not for the last day",
    },
    "--interval": {"help": "keep running with a batch this often, such as '1 minute'"},
}


@dataclass
class CommandContext:
    """Settings, arguments and resources for a command. The Spark session is created lazily."""

    settings: Settings
    args: argparse.Namespace
    given_session: SparkSession | None

    @cached_property
    def spark(self) -> SparkSession:
        return self.given_session or _create_interruptible_session()

    @cached_property
    def store(self) -> Store:
        return Store(
            self.spark, self._folder("store"), buckets=self.settings.company_buckets
        )

    @cached_property
    def landing(self) -> Landing:
        return Landing(self.spark, self._folder("landing"), undated=self.args.dump_date)

    @property
    def due_options(self) -> dict:
        return {
            "fresh_days": self.settings.fresh_days,
            "force": self.args.force,
            "limit": self.args.limit,
            "newly_filed": (
                self.store.read(ACCOUNTS_TO_FETCH) if self.args.refetch else None
            ),
        }

    def show(self, df: DataFrame) -> None:
        df.show(self.args.rows, truncate=False)

    def _folder(self, name: str) -> str:
        if (folder := getattr(self.settings, name)) is None:
            raise JobError(f"give --{name}, or set {name} in the settings file")
        return folder


type Command = Callable[[CommandContext], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return decorator


@_register_command("init")
def _init(ctx: CommandContext) -> None:
    """Create missing tables and seed the source and county lookup tables."""
    loads.init_store(ctx.store)


@_register_command("register", "--reload", "--report-changes")
def _load_register(ctx: CommandContext) -> None:
    """Overwrite the register with the latest valid dump."""
    with (
        analyses.reporting_changes(ctx.store)
        if ctx.args.report_changes
        else nullcontext()
    ):
        register.load_register(
            ctx.store, ctx.landing, ctx.args.now, reload=ctx.args.reload
        )


@_register_command("dumps")
def _show_dumps(ctx: CommandContext) -> None:
    """Show which dumps are still landing, unchecked, rejected, superseded or loaded."""
    ctx.show(register.get_dump_states(ctx.store, ctx.landing))


@_register_command("lookups", "--cursor")
def _publish_lookups(ctx: CommandContext) -> None:
    """Publish the changed companies that the fetcher should look up before the next sync."""
    ctx.store.cursors.advance(ENTITIES.name, ctx.args.cursor)
    sync.publish_lookups_due(ctx.store, ctx.landing)
    print(ctx.store.outputs.location("lookups_due").path)


@_register_command("sync", "--cursor", "--report-changes")
def _sync(ctx: CommandContext) -> None:
    """Apply the change feed to the register, resuming from the saved cursor."""
    ctx.store.cursors.advance(ENTITIES.name, ctx.args.cursor)
    with (
        analyses.reporting_changes(ctx.store)
        if ctx.args.report_changes
        else nullcontext()
    ):
        sync.sync_register(ctx.store, ctx.landing)


@_register_command("workplaces")
def _load_workplaces(ctx: CommandContext) -> None:
    """Load the workplace register, apply its change feed, and publish workplace employment."""
    register.load_sub_entities(ctx.store, ctx.landing, ctx.args.now)
    analyses.publish_workplace_employment(ctx.store)


@_register_command("sample", "--extend")
def _draw_sample(ctx: CommandContext) -> None:
    """Draw the sample of companies to harvest."""
    job = sample.extend_sample if ctx.args.extend else sample.draw_sample
    job(ctx.store, ctx.settings.sample_rules, ctx.args.now)


@_register_command("due", "--force", "--limit", "--refetch")
def _publish_due_companies(ctx: CommandContext) -> None:
    """Publish the work list of companies due to be fetched from each source."""
    snapshot = Snapshot.of(ctx.store)
    due_df = fetch_status.select_due(
        snapshot.sample, snapshot.fetch_status, ctx.args.now, **ctx.due_options
    )
    work_list_df = fetch_status.with_industry(due_df, snapshot.entities).orderBy(
        "source", "org_id"
    )
    ctx.store.outputs.publish("due", work_list_df, "csv")
    print(ctx.store.outputs.location("due").path)


@_register_command("harvest", "source", "--force", "--limit", "--refetch")
def _harvest(ctx: CommandContext) -> None:
    """Merge one source's landed responses for the companies that are due."""
    responses = ctx.landing.stream(RESPONSES)
    harvest.harvest(
        ctx.store, responses, ctx.args.source, ctx.args.now, **ctx.due_options
    )


@_register_command("inbox")
def _inbox(ctx: CommandContext) -> None:
    """Show pending responses for companies that are not yet due, oldest first."""
    ctx.show(harvest.waiting_responses(ctx.store).orderBy("first_fetched_at"))


@_register_command("refresh")
def _refresh(ctx: CommandContext) -> None:
    """Sync the register and merge the accounts of companies with new filings."""
    ctx.show(harvest.refresh_changed_accounts(ctx.store, ctx.landing))


@_register_command("close-runs")
def _close_runs(ctx: CommandContext) -> None:
    """Close the fetcher's open runs in the run log."""
    ctx.show(harvest.close_harvest_runs(ctx.store, ctx.landing.responses()))


@_register_command("role-dumps", "--reload")
def _load_role_dumps(ctx: CommandContext) -> None:
    """Load the bulk dumps of all companies' roles as snapshots."""
    roles.load_role_dumps(ctx.store, ctx.landing, ctx.args.reload)


@_register_command("role-history")
def _rebuild_role_history(ctx: CommandContext) -> None:
    """Rebuild the validity intervals of roles from the snapshots."""
    roles.rebuild_role_history(ctx.store)


@_register_command("sync-roles", "--cursor")
def _sync_roles(ctx: CommandContext) -> None:
    """Update role history from dumps and the change feed, and publish the companies to fetch."""
    ctx.store.cursors.advance(ROLES.name, ctx.args.cursor)
    role_sync.sync_roles(ctx.store, ctx.landing)
    ctx.store.outputs.publish(
        ROLES_TO_FETCH.name, ctx.store.read(ROLES_TO_FETCH), "csv"
    )
    print(ctx.store.outputs.location(ROLES_TO_FETCH.name).path)


@_register_command("erase", "persons", "folder")
def _erase(ctx: CommandContext) -> None:
    """Rewrite all datasets with personal data to a new folder, excluding the listed persons."""
    schema = "person_name string, person_born_on date"
    # Fail fast on malformed input: a misparsed row would leave that person's data unerased.
    csv_options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
    }
    persons_df = ctx.spark.read.csv(ctx.args.persons, schema, **csv_options)
    erasure.erase_persons(ctx.store, ctx.landing, persons_df, ctx.args.folder)


@_register_command("report-figures")
def _load_report_figures(ctx: CommandContext) -> None:
    """Extend the accounts history with figures extracted from the text of filed reports."""
    report_text.extend_accounts_from_reports(ctx.store, ctx.landing.report_pages())


@_register_command("rates")
def _load_rates(ctx: CommandContext) -> None:
    """Load the downloaded exchange-rate files."""
    rates.load_fx_rates(ctx.store, ctx.landing.rate_files())


@_register_command("shares")
def _load_shares(ctx: CommandContext) -> None:
    """Load the listed shares with their companies and daily prices."""
    shares.load_shares(ctx.store, ctx.landing.quotes(), ctx.landing.verified_links())


@_register_command("all")
def _run_all(ctx: CommandContext) -> None:
    """Run init, register, sample, the three harvests and rates, then show the status."""
    loads.run_all_loads(ctx.store, ctx.landing, ctx.settings, ctx.args.now)
    _show_status(ctx)


@_register_command("status")
def _show_status(ctx: CommandContext) -> None:
    """Show a summary of each source, the fetch status, and the ten latest runs."""
    snapshot = Snapshot.of(ctx.store)
    ctx.show(overview.status_report(snapshot.by_source, snapshot.runs))
    ctx.show(overview.fetch_status_counts(snapshot.fetch_status))
    ctx.show(overview.recent_runs(snapshot.runs, 10))


@_register_command("stream", "stream", "--interval")
def _run_stream(ctx: CommandContext) -> None:
    """Stream landed input into a table; without an interval, process the backlog and stop."""
    _STREAMS[ctx.args.stream](
        ctx.store, ctx.landing, ctx.args.interval
    ).awaitTermination()


@_register_command("dashboard")
def _publish_dashboard(ctx: CommandContext) -> None:
    """Publish all dashboard reports."""
    snapshot = Snapshot.of(ctx.store)
    today = ctx.args.now.date()
    ctx.show(dashboard.publish_dashboard(snapshot, ctx.store.outputs, today))


@_register_command("report", "report", "--format")
def _publish_report(ctx: CommandContext) -> None:
    """Publish and show one report or analysis."""
    snapshot = Snapshot.of(ctx.store)
    name = ctx.args.report
    reports = analyses.analyses(ctx.store)
    for page in dashboard.dashboard_pages(snapshot, ctx.args.now.date()).values():
        reports |= page
    if name not in reports:
        raise JobError(
            f"there is no report called {name}; choose from {', '.join(reports)}"
        )
    ctx.show(ctx.store.outputs.publish(name, reports[name](), ctx.args.format).rows)


@_register_command("totals", "year", "--format")
def _publish_totals(ctx: CommandContext) -> None:
    """Publish and show each stratum's totals for a year, as estimated from the sample."""
    snapshot, args = Snapshot.of(ctx.store), ctx.args
    totals_df = estimates.weighted_register_totals(
        snapshot.entities,
        snapshot.sample,
        snapshot.accounts,
        snapshot.fx_rates,
        args.year,
    )
    ctx.show(
        ctx.store.outputs.publish(
            "weighted_register_totals", totals_df, args.format
        ).rows
    )


@_register_command("survey", "--per-stratum", "--since")
def _profile_sources(ctx: CommandContext) -> None:
    """Publish extracts from each source and show their data quality profiles."""
    args, sample_df = ctx.args, ctx.store.read(SAMPLE)
    if args.per_stratum is not None:
        sample_df = head_per_stratum(sample_df, args.per_stratum)
    since = args.since or args.now - timedelta(days=1)
    profiles = surveys.profile_sources(ctx.store.outputs, ctx.landing, sample_df, since)
    for name, profile_df in profiles.items():
        print(name)
        ctx.show(profile_df)


@_register_command("models")
def _train_models(ctx: CommandContext) -> None:
    """Train the distress and employee count models, and publish predictions and accuracy."""
    snapshot = Snapshot.of(ctx.store)
    for job in (models.score_distress, models.estimate_employees):
        job(ctx.store.outputs, snapshot.entities, snapshot.accounts)


@_register_command("export", "table")
def _export(ctx: CommandContext) -> None:
    """Export a table as Parquet, CSV and JSON Lines."""
    table = _TABLES[ctx.args.table]
    exports.export_table(ctx.store.outputs, table.name, ctx.store.read(table))


@_register_command("check")
def _check(ctx: CommandContext) -> None:
    """Count missing required values and duplicate keys in each table."""
    ctx.show(loads.check_store(ctx.store))


@_register_command("compact")
def _compact(ctx: CommandContext) -> None:
    """Compact each table into one folder and list the superseded folders."""
    for table in ALL_TABLES:
        ctx.store.compact(table)
        for path in ctx.store.superseded(table):
            print(path)


@_register_command("sql", "statement")
def _run_sql(ctx: CommandContext) -> None:
    """Run a SQL statement against the store."""
    dashboard.register_views(ctx.store)
    ctx.show(ctx.spark.sql(ctx.args.statement))


@_register_command("queries")
def _list_queries(ctx: CommandContext) -> None:
    """List the named queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{query.__doc__}")


@_register_command("query", "name", "data_dir")
def _run_query(ctx: CommandContext) -> None:
    """Run a named query against a data folder."""
    if (query := discover_queries().get(ctx.args.name)) is None:
        raise JobError(f"there is no query called {ctx.args.name}")
    ctx.show(query(ctx.spark, ctx.args.data_dir))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmlake", description="Company-register jobs on Spark."
    )
    parser.add_argument("--settings", help="a TOML settings file")
    parser.add_argument(
        "--store", help="the store's folder, instead of the one in the settings"
    )
    parser.add_argument(
        "--landing", help="the landing folder, instead of the one in the settings"
    )
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the clock, in UTC",
    )
    parser.add_argument(
        "--dump-date", type=date.fromisoformat, help="of dump files that name none"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run one command, using the given Spark session or a new one."""
    args = _build_parser().parse_args(argv)
    settings = Settings.from_toml(args.settings) if args.settings else Settings()
    settings = replace(
        settings,
        store=args.store or settings.store,
        landing=args.landing or settings.landing,
    )
    args.run(CommandContext(settings, args, spark))


def _create_interruptible_session() -> SparkSession:
    """Create a Spark session and make both SIGINT and SIGTERM raise ``KeyboardInterrupt``.

    This is the only exception that leaves the JVM callable, so the run can be logged as aborted.
    """
    spark = build_session()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return spark


def main() -> None:
    """Configure logging and run the command in ``sys.argv``, exiting non-zero on failure."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    try:
        run()
    except JobError as error:
        sys.exit(f"firmlake: {error}")
    except KeyboardInterrupt:
        sys.exit("firmlake: stopped")
