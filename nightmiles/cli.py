"""Collect, store and analyse wheel rotations.

Locations may be on any Hadoop file system. Device folders must also be within PyArrow's reach.
"""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from posixpath import join

from nightmiles.functions.clock import today
from nightmiles.operators import archive
from nightmiles.operators.hour_files import UPLOAD_INTERVAL_SECONDS
from nightmiles.operators.readings import DEVICE_KEYS, FLEET_KEYS
from nightmiles.operators.reports import last_month_start
from nightmiles.plans import adhoc_sql, services
from nightmiles.plans.inputs import FACT_TABLE_CONF_KEY, read_readings_for_sql
from nightmiles.plans.registry import discover_jobs
from nightmiles.plans.standing_reports import LIFETIME, STANDING_REPORTS, ReportSet
from nightmiles.session import build_session, materialize, scoped_settings
from nightmiles.sources import device_folders
from nightmiles.sources.fact_table import FactTable
from nightmiles.sources.report_store import ReportStore
from nightmiles.sources.tables import stream_table
from nightmiles.streaming import collector
from nightmiles.streaming.pulse_windows import PulseWindows
from nightmiles.streaming.uploader import Uploader

_LOCATIONS = {
    "source": "data folder that holds the input tables",
    "devices": "folder with one folder of hour files per device",
    "state": "folder for this service's checkpoint and tables; reuse it to resume",
    "table": "folder of the fact table",
    "results": "folder for the results of each run",
    "public": "folder, in any store, in which reports get their fixed names",
}
_STREAMING_JOBS = {
    "minutes": PulseWindows.count_minutes,
    "hours": PulseWindows.release_hours,
    "spells": PulseWindows.detect_spells,
}


def collect(args: argparse.Namespace) -> None:
    """Count arriving pulses into hour files, and keep each device's marker current."""
    feed = stream_table(build_session(), args.source, "pulses", args.files_per_batch)
    collector.collect(feed, args.devices, args.state, args.every)


def upload(args: argparse.Namespace) -> None:
    """Merge arriving hour files into the fact table, and republish the reports when any land."""
    uploader = _build_uploader(args)
    published = _build_report_set(args)
    if args.devices is None:
        services.serve_uploads(
            uploader,
            args.source,
            published,
            args.as_of,
            args.every,
            args.files_per_batch,
        )
    else:
        uploader.serve_folder(
            args.devices,
            lambda: published.refresh(
                uploader.table.hourly_sums(), args.as_of or today()
            ),
            args.every,
        )


def ingest(args: argparse.Namespace) -> None:
    """Make one upload pass over the devices' folders."""
    outcome = _build_uploader(args).run_folder_pass(args.devices)
    outcome.receipts.groupBy("status").count().orderBy("status").show()
    print(f"{outcome.n_moved} files moved")


def refresh(args: argparse.Namespace) -> None:
    """Recompute and publish the reports from the fact table."""
    sums = FactTable(build_session(), args.table).hourly_sums()
    chosen = (*STANDING_REPORTS, LIFETIME) if args.lifetime else STANDING_REPORTS
    _build_report_set(args).refresh(sums, args.as_of or today(), chosen)


def compact(args: argparse.Namespace) -> None:
    """Fold the fact table's recent loads together, and list the folders no longer needed."""
    table = FactTable(build_session(), args.table)
    if args.roll_up:
        table.roll_up(before=last_month_start(args.as_of or today()))
    table.compact(args.whole)
    for folder in table.obsolete_folders():
        print(folder)


def released(args: argparse.Namespace) -> None:
    """List the files in the devices' folders that are safely stored, and so may be removed."""
    files, _ = device_folders.list_pending_files(build_session(), args.devices)
    stored = files.join(_build_uploader(args).released_files(), "file_id", "left_semi")
    for file in stored.toLocalIterator():
        print(join(args.devices, str(file.device_id), file.file_name))


def expired(args: argparse.Namespace) -> None:
    """List the folders of report runs that are over 30 days old, and so may be removed."""
    for folder in ReportStore(
        build_session(), args.results, args.public
    ).obsolete_folders():
        print(folder)


def repair(args: argparse.Namespace) -> None:
    """Rewrite the archived hour files that hold NUL bytes, under their own names."""
    objects = device_folders.read_archive(build_session(), args.devices)
    repaired = materialize(archive.compute_repairs(objects))
    if not args.dry_run:
        device_folders.write_files(
            repaired.withColumnRenamed("object_key", "name"), args.devices
        )
    print(f"{repaired.count()} files {'to repair' if args.dry_run else 'repaired'}")


def watch(args: argparse.Namespace) -> None:
    """Append the live feed's minutes, hours or spells to a table as they close."""
    feed = stream_table(build_session(), args.source, "pulses", args.files_per_batch)
    _STREAMING_JOBS[args.windows](PulseWindows(feed, args.state, args.every))


def sql(args: argparse.Namespace) -> None:
    """Run a query over the readings, and print the first page of its result."""
    with _use_fact_table(args.table):
        table = read_readings_for_sql(build_session(), args.source)
    finished = adhoc_sql.execute(table, args.statement, args.results, args.view)
    print(f"Run {finished.name}", file=sys.stderr)
    csv.writer(sys.stdout).writerows([finished.schema.names, *finished.first_page()])


def run(args: argparse.Namespace) -> None:
    """Run one of the jobs over a data folder."""
    job = discover_jobs()[args.job]
    offered = {"as_of": args.as_of or today(), "output_dir": args.output}
    offered |= {"interval": args.every, "end_feed": args.end_feed}
    accepted = inspect.signature(job).parameters
    options = {name: value for name, value in offered.items() if name in accepted}
    with _use_fact_table(args.table):
        result = job(build_session(), args.source, **options)
    if args.save is None:
        result.show()
    else:
        result.write.parquet(args.save)


def jobs(_args: argparse.Namespace) -> None:
    """List the jobs that can be run."""
    for name, job in discover_jobs().items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _use_fact_table(table: str | None) -> AbstractContextManager:
    return scoped_settings(
        build_session(), {FACT_TABLE_CONF_KEY: table} if table else {}
    )


def _build_uploader(args: argparse.Namespace) -> Uploader:
    return Uploader(
        FactTable(build_session(), args.table), join(args.table, "uploader")
    )


def _build_report_set(args: argparse.Namespace) -> ReportSet:
    store = ReportStore(build_session(), args.results, args.public)
    return ReportSet(store, FLEET_KEYS if args.whole_fleet else DEVICE_KEYS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightmiles", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for name in locations:
            own.add_argument(f"--{name}", required=True, help=_LOCATIONS[name])
        return own

    def one_of(
        own: argparse.ArgumentParser, *locations: str
    ) -> argparse.ArgumentParser:
        choice = own.add_mutually_exclusive_group(required=True)
        for name in locations:
            choice.add_argument(f"--{name}", help=_LOCATIONS[name])
        return own

    def polling(own: argparse.ArgumentParser, interval: str) -> argparse.ArgumentParser:
        own.add_argument(
            "--every", default=interval, help="how often to poll (%(default)s)"
        )
        own.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="catch up, then stop",
        )
        own.add_argument(
            "--files-per-batch", type=int, help="work off a backlog in steps"
        )
        return own

    def dated(own: argparse.ArgumentParser) -> argparse.ArgumentParser:
        own.add_argument(
            "--as-of", type=date.fromisoformat, help="date to report on (today)"
        )
        return own

    def reporting(own: argparse.ArgumentParser) -> argparse.ArgumentParser:
        own.add_argument(
            "--whole-fleet", action="store_true", help="report all devices as one"
        )
        return dated(own)

    polling(command(collect, "source", "devices", "state"), "1 minute")
    own = one_of(
        reporting(command(upload, "table", "results", "public")), "source", "devices"
    )
    polling(own, f"{UPLOAD_INTERVAL_SECONDS} seconds")
    command(ingest, "devices", "table")
    command(released, "devices", "table")
    command(expired, "results", "public")
    own = reporting(command(refresh, "table", "results", "public"))
    own.add_argument(
        "--lifetime", action="store_true", help="also publish all nights ever"
    )
    own = dated(command(compact, "table"))
    own.add_argument("--whole", action="store_true", help="rewrite it all")
    own.add_argument(
        "--roll-up", action="store_true", help="keep old months only as hourly rows"
    )
    command(repair, "devices").add_argument(
        "--dry-run", action="store_true", help="only count"
    )
    own = polling(command(watch, "source", "state"), "1 minute")
    own.add_argument("windows", choices=_STREAMING_JOBS)
    own = one_of(command(sql, "results"), "source", "table")
    own.add_argument("statement")
    own.add_argument(
        "--view", default="readings", help="what the query calls the table"
    )
    own = dated(command(run))
    own.add_argument("--source", default=".", help=_LOCATIONS["source"])
    own.add_argument("--table", help="take the readings from this fact table instead")
    own.add_argument(
        "--end-feed", action="store_true", help="close all live windows for good"
    )
    own.add_argument("job", choices=discover_jobs(), metavar="JOB")
    own.add_argument("--output", help="folder for the files that the job writes")
    own.add_argument("--every", help="keep a streaming job polling at this interval")
    own.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    command(jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nightmiles").setLevel(logging.INFO)
    args.action(args)
    return 0
