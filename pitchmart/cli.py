"""Command-line interface. Every command exits with a non-zero status on failure, so any scheduler can run it."""

from __future__ import annotations

import argparse
import inspect
import shlex
import signal
import subprocess
import threading
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from pitchmart.analytics.dashboard import (
    refresh_dashboard,
    slice_matches,
    slice_players,
)
from pitchmart.plans.backfill import rebuild_warehouse
from pitchmart.plans.csv_load import load_csv_files, load_feed_files
from pitchmart.plans.initial_load import run_initial_load, copy_archive, land_history
from pitchmart.plans.landing import LoadMode
from pitchmart.plans.maintenance import compact
from pitchmart.plans.refresh import daily_refresh
from pitchmart.plans.restatement import restate_scores
from pitchmart.plans.teams import add_new_teams, apply_aliases
from pitchmart.quality.integrity import build_integrity_report
from pitchmart.registry import QUERIES, REPORTS, run_report
from pitchmart.session import get_session
from pitchmart.sources.archive import Archive
from pitchmart.sources.csv_files import read_list
from pitchmart.sources.feeds import ALIAS_COLUMNS, FEEDS
from pitchmart.streaming.inbox import Inbox
from pitchmart.streaming.raw_feeds import follow_csv_inbox
from pitchmart.warehouse.catalog import publish_views
from pitchmart.warehouse.model import ALL_TABLES, DASHBOARD_SLICES
from pitchmart.warehouse.star import StoredArchive, StoredStar
from pitchmart.warehouse.store import Warehouse

Arguments = argparse.Namespace
# Displayed results are sorted by whichever of these columns are present.
DISPLAY_ORDER = ("slice_id", "season", "group_name", "pos_name", "place", "row_no")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _csv_load(arguments: Arguments) -> None:
    """Load a day's CSV files into staging and landing."""
    paths = {
        feed.name: path for feed in FEEDS if (path := getattr(arguments, feed.name))
    }
    if bool(paths) == bool(arguments.inbox):
        raise SystemExit("Give either --inbox or the path of at least one feed's file")
    if paths:
        print(
            load_feed_files(
                _warehouse(arguments), paths, arguments.date, arguments.mode
            )
        )
    else:
        print(
            load_csv_files(
                _warehouse(arguments),
                arguments.inbox,
                arguments.date,
                mode=arguments.mode,
            )
        )


def _initial_load(arguments: Arguments) -> None:
    """Create the star schema and populate its dimensions from the landing tables."""
    warehouse = _warehouse(arguments)
    if arguments.archive:
        archive = Archive(warehouse.spark, arguments.archive)
        copy_archive(warehouse, archive)
        land_history(warehouse, archive)
        stadiums = archive.stadiums
    else:
        stadiums = read_list(warehouse.spark, arguments.stadiums)
    print(run_initial_load(warehouse, stadiums, arguments.date))


def _refresh(arguments: Arguments) -> None:
    """Refresh the dimensions and facts from the landing tables. SIGTERM stops the job before the fact load."""
    stop_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        print(
            daily_refresh(
                _warehouse(arguments), arguments.date, should_stop=stop_event.is_set
            )
        )
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _admit_teams(arguments: Arguments) -> None:
    """Add teams first seen after the initial load; the next refresh loads their matches and players."""
    print(add_new_teams(_warehouse(arguments), arguments.date))


def _aliases(arguments: Arguments) -> None:
    """Save approved team aliases for future loads, and backfill the matches and players they resolve."""
    warehouse = _warehouse(arguments)
    print(
        apply_aliases(
            warehouse,
            read_list(warehouse.spark, arguments.file, ALIAS_COLUMNS),
            arguments.date,
        )
    )


def _follow(arguments: Arguments) -> None:
    """Ingest new inbox files and refresh the warehouse, once or continuously."""
    follow_csv_inbox(
        _warehouse(arguments), Inbox(arguments.inbox, arguments.every)
    ).awaitTermination()


def _dashboard(arguments: Arguments) -> None:
    """Rebuild the dashboard cube and publish all tables as catalog views, which later jobs keep up to date."""
    warehouse = _warehouse(arguments)
    if arguments.slices:
        warehouse.table(DASHBOARD_SLICES).replace(
            warehouse.spark.read.parquet(arguments.slices)
        )
    star = StoredStar(warehouse)
    refresh_dashboard(warehouse, star.match_fact, star.team_dim, star.stadium_dim)
    print(*publish_views(warehouse), sep="\n")


def _restate(arguments: Arguments) -> None:
    """Update each loaded match with its latest reported score."""
    warehouse = _warehouse(arguments)
    print(
        restate_scores(warehouse, _resolve_archive(warehouse, arguments).match_results)
    )


def _rebuild(arguments: Arguments) -> None:
    """Rebuild the star schema as if it had been refreshed after every delivery."""
    warehouse = _warehouse(arguments)
    archive = _resolve_archive(warehouse, arguments)
    if arguments.archive:
        copy_archive(warehouse, archive)
    print(rebuild_warehouse(warehouse, archive))


def _compact(arguments: Arguments) -> None:
    """Compact tables that have accumulated many files from appends."""
    print(compact(_warehouse(arguments)))


def _check(arguments: Arguments) -> int:
    """Run integrity checks on all keys and the player history; exit with status 1 if any check fails."""
    results = sorted(build_integrity_report(_warehouse(arguments)).collect())
    for table_name, rule, offending_rows in results:
        print(
            f"{table_name}: {rule}: {f'BROKEN by {offending_rows} rows' if offending_rows else 'ok'}"
        )
    return int(any(result.offending_rows for result in results))


def _status(arguments: Arguments) -> None:
    """List the stored tables or their unused directories."""
    warehouse = _warehouse(arguments)
    for table in map(warehouse.table, ALL_TABLES):
        if arguments.unused:
            for folder in table.unused_folders():
                print(folder)
        elif (version := table.version()).number:
            print(f"{table.spec}: version {version.number}, {version.rows} rows")


def _report(arguments: Arguments) -> None:
    """Run a report on the warehouse."""
    star = StoredStar(_warehouse(arguments))
    options = {}
    if arguments.team or arguments.stadium:
        params = inspect.signature(REPORTS[arguments.name]).parameters
        filters = (arguments.team, arguments.stadium)
        for name, slice_fn in (
            ("match_fact", slice_matches),
            ("players", slice_players),
        ):
            if name in params:
                options[name] = slice_fn(
                    getattr(star, name), star.team_dim, star.stadium_dim, *filters
                )
        if not options:
            raise SystemExit(
                f"{arguments.name} reads neither fact, so it cannot be sliced"
            )
    _output_result(run_report(arguments.name, star, **options), arguments)


def _sql(arguments: Arguments) -> None:
    """Run a SQL statement over views such as landing.standings and warehouse.match_fact."""
    warehouse = _warehouse(arguments)
    publish_views(warehouse, keep_current=False)
    _output_result(warehouse.spark.sql(arguments.statement), arguments)


def _query(arguments: Arguments) -> None:
    """Run a report, check, model or trial load directly against an archive."""
    _output_result(QUERIES[arguments.name](get_session(), arguments.archive), arguments)


def _list(_: Arguments) -> None:
    """List all queries with their descriptions; those marked * can also run as warehouse reports."""
    for name, query in QUERIES.items():
        print(f"{name + '*' * (name in REPORTS):32}{inspect.getdoc(query)}")


def _warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(
        get_session(),
        arguments.warehouse,
        arguments.notify and partial(_notify, arguments.notify),
    )


def _resolve_archive(warehouse: Warehouse, arguments: Arguments) -> Archive:
    return (
        Archive(warehouse.spark, arguments.archive)
        if arguments.archive
        else StoredArchive(warehouse)
    )


def _notify(command: str, subject: str, message: str) -> None:
    argv = [token.replace("{subject}", subject) for token in shlex.split(command)]
    subprocess.run(argv, input=message, text=True, check=True, timeout=60)


def _output_result(df: DataFrame, arguments: Arguments) -> None:
    if arguments.out:
        df.write.parquet(arguments.out)
    else:
        sort_cols = [name for name in DISPLAY_ORDER if name in df.columns]
        (df.orderBy(*sort_cols) if sort_cols else df).show(
            arguments.rows, truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, date_args, archive_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_args.add_argument(
        "--notify",
        help="a command that gets each job's outcome as input; {subject} is filled in",
    )
    date_args.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD, by default today",
    )
    archive_args.add_argument(
        "--archive",
        help="archived Parquet tables to use in place of the warehouse's own lines",
    )
    output_args.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="pitchmart", description="A football data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    csv_load = add_command("csv-load", _csv_load, warehouse_args, date_args)
    csv_load.add_argument(
        "--inbox",
        help="a folder laid out as load_date=DAY/feed=FEED/sender=SENDER/FILE",
    )
    csv_load.add_argument(
        "--mode",
        choices=list(LoadMode),
        default=LoadMode.UPSERT,
        help="for keys that are known",
    )
    for feed in FEEDS:
        csv_load.add_argument(
            f"--{feed.name.replace('_', '-')}",
            metavar="FILE",
            help=f"a {feed.name} file",
        )

    source = add_command(
        "initial-load", _initial_load, warehouse_args, date_args
    ).add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--stadiums", metavar="FILE", help="a CSV file of stadium ids and names"
    )
    source.add_argument(
        "--archive", help="land this archive first and take its stadium list"
    )

    add_command("refresh", _refresh, warehouse_args, date_args)
    add_command("admit-teams", _admit_teams, warehouse_args, date_args)
    add_command("aliases", _aliases, warehouse_args, date_args).add_argument(
        "file", help=f"a CSV file of {', '.join(ALIAS_COLUMNS)}"
    )
    follow = add_command("follow", _follow, warehouse_args)
    follow.add_argument(
        "--inbox", required=True, help="a folder laid out as for csv-load"
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look this often, such as "5 minutes"',
    )
    add_command("dashboard", _dashboard, warehouse_args).add_argument(
        "--slices", help="store the saved slices in this Parquet table"
    )
    add_command("restate", _restate, warehouse_args, archive_args)
    add_command("rebuild", _rebuild, warehouse_args, archive_args)
    add_command("compact", _compact, warehouse_args)
    add_command("check", _check, warehouse_args)
    add_command("status", _status, warehouse_args).add_argument(
        "--unused", action="store_true", help="list reclaimable folders"
    )

    report = add_command("report", _report, warehouse_args, output_args)
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--team",
        action="append",
        default=[],
        help="only this team's rows; may be repeated",
    )
    report.add_argument(
        "--stadium",
        action="append",
        default=[],
        help="only this ground's rows; may be repeated",
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    query = add_command("query", _query, output_args)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--archive", required=True, help="a folder of archived Parquet tables"
    )
    add_command("list", _list)
    return parser
