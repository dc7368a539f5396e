"""The command line: `python -m snapsync <command>`, or this file through `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import dropwhile
from pathlib import Path

from pyspark.sql import functions as F

from snapsync import film
from snapsync.jobs import discover_jobs
from snapsync.plans.dimensions import ListTables
from snapsync.plans.feed_sync import Mode, sync_deliveries, sync_delivery
from snapsync.plans.ledger import now, read_ledger
from snapsync.plans.publish import publish_feed, sync_database
from snapsync.plans.table_sync import SyncedTable
from snapsync.session import build_session, create_local_df
from snapsync.sources.filesystem import FileSystem
from snapsync.sources.jdbc import Database, DatabaseTable
from snapsync.sources.landing import (
    delivery_folder,
    list_landed_dates,
    scan_folder,
    scan_landing,
)
from snapsync.sources.store import Store
from snapsync.sources.tsv import read_deliveries
from snapsync.spec import FeedSpec
from snapsync.streaming.tables import FILES_PER_BATCH, watch_landing

Arguments = argparse.Namespace

_LISTINGS_SCHEMA = "snapshot_date date, listing string, build string"


def _open_store(args: Arguments) -> Store:
    return Store(build_session(), args.store)


def _load_feed_spec(args: Arguments) -> FeedSpec:
    return (
        FeedSpec.from_dict(json.loads(args.feed.read_text()))
        if args.feed
        else film.FEED
    )


def _get_database(args: Arguments) -> Database:
    return Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )


def _get_latest_build(store: Store, feed: FeedSpec) -> str:
    return max(SyncedTable(store, spec).create().build for spec in feed.tables)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _fail_on_unloaded_snapshots(store: Store, since: datetime) -> None:
    """End with an error if this run has left any snapshot unloaded."""
    unloaded = (
        read_ledger(store)
        .filter(F.col("started_at") >= since)
        .filter("status = 'refused' OR error IS NOT NULL")
    )
    reason = "coalesce(error, 'refused because of invalid rows')"
    if found := unloaded.selectExpr(
        f"concat({reason}, ': ', table_name, ' of ', snapshot_date)"
    ).collect():
        raise SystemExit("\n".join(sorted(line for (line,) in found)))


def load(args: Arguments) -> None:
    """Load one delivery from a folder that holds its dump files side by side."""
    store = _open_store(args)
    feed = _load_feed_spec(args)
    started_at = now()
    deliveries = read_deliveries(
        scan_folder(store.spark, args.input, args.date), feed.tables
    )
    missing = [
        spec.file_name
        for spec in feed.tables
        if not any(spec.name in d.snapshots for d in deliveries)
    ]
    # A full run would leave the tables of missing files empty.
    if not deliveries or (missing and args.mode == Mode.FULL):
        raise SystemExit(f"{args.input} lacks {', '.join(missing)}")
    sync_delivery(store, feed, deliveries[0], args.mode, args.strict, args.force)
    _fail_on_unloaded_snapshots(store, started_at)


def sync(args: Arguments) -> None:
    """Load, in date order, the deliveries of a landing folder from the first that is new or has changed."""
    store = _open_store(args)
    feed = _load_feed_spec(args)
    started_at = now()
    landed = list_landed_dates(store.spark, args.input)
    if not landed:
        raise SystemExit(f"{args.input} has no folder snapshot_date=<date>")
    files = FileSystem(store.spark, args.input)
    seen = store.table("landing_listings").create(_LISTINGS_SCHEMA)
    listings = [
        (day, files.listing_digest(delivery_folder(args.input, day))) for day in landed
    ]
    # A listing counts as seen only by the build of the tables that it was merged into.
    known = set(
        map(
            tuple,
            seen.read()
            .filter(F.col("build") == _get_latest_build(store, feed))
            .drop("build")
            .collect(),
        )
    )
    if pending := [
        delivery_folder(args.input, day)
        for day, _ in dropwhile(known.__contains__, listings)
    ]:
        deliveries = read_deliveries(
            scan_landing(store.spark, args.input, pending), feed.tables
        )
        _fail_on_unloaded_snapshots(
            sync_deliveries(store, feed, deliveries, args.strict), started_at
        )
        build = _get_latest_build(store, feed)
        seen.replace(
            create_local_df(
                store.spark,
                [(*listing, build) for listing in listings],
                _LISTINGS_SCHEMA,
            ).coalesce(1)
        )


def watch(args: Arguments) -> None:
    """Merge the files that are new in a landing folder, in any order, as a stream with saved progress."""
    store = _open_store(args)
    feed = _load_feed_spec(args)
    watch_landing(args.input, store, feed.tables, args.files_per_batch)
    for spec in feed.lists:
        ListTables(store, spec).create().catch_up(store.table(spec.table.name))


def publish(args: Arguments) -> None:
    """Upsert the stored tables into a relational database, recreating its tables for a new build of the store."""
    for name, n_rows in publish_feed(
        _open_store(args), _load_feed_spec(args), _get_database(args), args.recreate
    ).items():
        print(f"{name}: {n_rows} rows written")


def adopt(args: Arguments) -> None:
    """Merge one delivery straight into database tables that another loader made, without altering or reloading them."""
    store = _open_store(args)
    feed = _load_feed_spec(args)
    tables = [
        DatabaseTable(store.spark, _get_database(args), spec, plain=True)
        for spec in feed.tables
    ]
    if not (
        deliveries := read_deliveries(
            scan_folder(store.spark, args.input, args.date), feed.tables
        )
    ):
        raise SystemExit(f"{args.input} has no file of the feed")
    for name, n_rows in sync_database(store, tables, deliveries).items():
        print(f"{name}: {n_rows} rows written")


def migrate(args: Arguments) -> None:
    """Rewrite the tables whose declared columns have changed, renewing their fingerprints."""
    store = _open_store(args)
    for spec in _load_feed_spec(args).tables:
        print(
            f"{spec.name}: {'migrated' if SyncedTable(store, spec).migrate() else 'up to date'}"
        )


def compact(args: Arguments) -> None:
    """Rewrite each table as one part, and print the folders that no current version needs."""
    for table in map(_open_store(args).table, _load_feed_spec(args).table_names):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def ledger(args: Arguments) -> None:
    """Show what the most recent runs did to each table."""
    read_ledger(_open_store(args)).orderBy("started_at", ascending=False).show(
        args.rows, truncate=40
    )


def jobs(_: Arguments) -> None:
    """List the jobs on the film catalogue."""
    for name, job in discover_jobs().items():
        print(f"{name}: {_get_docstring_summary(job)}")


def run(args: Arguments) -> None:
    """Run one job on a folder of archived tables."""
    job = discover_jobs()[args.job]
    given = {name: getattr(args, name) for name in ("output", "source", "chunk_rows")}
    settings = {name: value for name, value in given.items() if value is not None}
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} has no setting {', '.join(sorted(unknown))}")
    rows = job(build_session(), args.data, **settings)
    if args.result:
        rows.write.parquet(args.result)
    else:
        rows.show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapsync", description="Keep tables in sync with periodic snapshot dumps."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Arguments], None], on_store: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        options.set_defaults(action=action)
        if on_store:
            options.add_argument(
                "--store", required=True, help="folder of the stored tables"
            )
            options.add_argument(
                "--feed",
                type=Path,
                help="JSON declaration of the feed (default: the film catalogue)",
            )
        return options

    def reading_command(
        action: Callable[[Arguments], None], can_refuse: bool = True
    ) -> argparse.ArgumentParser:
        options = command(action)
        options.add_argument("--input", required=True, help="folder of the dump files")
        if can_refuse:
            options.add_argument(
                "--strict",
                action="store_true",
                help="refuse a snapshot that has an invalid row",
            )
        return options

    options = reading_command(load)
    options.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    options.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.INCREMENTAL
    )
    options.add_argument(
        "--force",
        action="store_true",
        help="also merge into tables that hold this or a later date",
    )
    reading_command(sync)
    reading_command(watch, can_refuse=False).add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH
    )

    publishing = command(publish)
    adopting = reading_command(adopt, can_refuse=False)
    for options in (publishing, adopting):
        options.add_argument("--url", required=True, help="JDBC address")
        options.add_argument(
            "--properties",
            type=Path,
            help="JSON file of connection properties, such as the password",
        )
    publishing.add_argument(
        "--recreate", action="store_true", help="drop the database's tables first"
    )
    adopting.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    command(migrate)
    command(compact)
    command(ledger).add_argument("--rows", type=int, default=20)

    command(jobs, on_store=False)
    options = command(run, on_store=False)
    options.add_argument("job", choices=discover_jobs(), metavar="job")
    options.add_argument("--data", required=True, help="folder of the archived tables")
    options.add_argument(
        "--output",
        help="folder for the tables that the job keeps (default: scratch space)",
    )
    options.add_argument(
        "--source",
        help="folder that a stream job watches (default: replay the archive)",
    )
    options.add_argument(
        "--chunk-rows", type=int, help="lines per chunk, for the jobs that cut chunks"
    )
    options.add_argument(
        "--result",
        help="new folder for the job's rows as Parquet (default: print some)",
    )
    options.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snapsync").setLevel(logging.INFO)
    args.action(args)


if __name__ == "__main__":
    main()
