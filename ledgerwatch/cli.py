"""The command line: one command per scheduled job, for cron or any orchestrator to call."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import credentials
from ledgerwatch.functions.crypto import Cipher, SenderCipher
from ledgerwatch.ingest.files import DATES_PER_POLL, FileLoader, poll_drop_folder
from ledgerwatch.ingest.notices import NoticeSync
from ledgerwatch.ingest.release import ReleasedFeeds
from ledgerwatch.ingest.rotation import rotate_key
from ledgerwatch.ingest.sealing import SealedFeeds
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import DateRange
from ledgerwatch.plans import deliveries, jobs
from ledgerwatch.plans.catalog import (
    EVENING_LISTS,
    MODELS,
    MORNING_LISTS,
    ip_payee_blacklist,
)
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.exports import export_query
from ledgerwatch.plans.model import Keep, Model, get_upstream_feeds
from ledgerwatch.session import create_session
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.exports import export_csv_folder
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.database import read_jdbc_batches
from ledgerwatch.sources.landing import scan_landing_folder
from ledgerwatch.sources.layouts import build_delivery_specs
from ledgerwatch.sources.records import read_records
from ledgerwatch.storage import Location, materialize
from ledgerwatch.streaming.arrivals import LandingStream
from ledgerwatch.streaming.ledgers import NetLedgerStream, PassThroughStream
from ledgerwatch.streaming.pairs import CashoutPairStream
from ledgerwatch.streaming.screening import BlacklistScreen
from ledgerwatch.streaming.settling import StableBatchStream
from ledgerwatch.streaming.suppression import ALERT_SCHEMAS, SuppressionStream
from ledgerwatch.streaming.triggers import (
    FILES_PER_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    read_feed_stream,
)

Command = Callable[[Desk, argparse.Namespace], DataFrame | None]


def _create_file_loader(desk: Desk) -> FileLoader:
    return FileLoader(desk.warehouse, desk.cipher, desk.settings.deliveries)


def _screen(desk: Desk) -> BlacklistScreen:
    return BlacklistScreen(
        desk.warehouse, desk.table(ip_payee_blacklist).read(), desk.cipher
    )


# The feeds that each streaming job reads, and how to set it up for a desk.
_STREAMS = {
    "landing": (
        ["landing_files"],
        lambda desk: LandingStream(_create_file_loader(desk)),
    ),
    "notices": (["alert_notices"], lambda desk: StableBatchStream(desk.warehouse)),
    "net-ledger": (
        ["ledger"],
        lambda desk: NetLedgerStream(desk.warehouse, desk.cipher),
    ),
    "pass-through": (
        ["ledger", "early_ledger"],
        lambda desk: PassThroughStream(desk.warehouse, desk.cipher),
    ),
    "pairs": (
        ["early_ledger"],
        lambda desk: CashoutPairStream(desk.warehouse, desk.cipher),
    ),
    "screen": (["channel_log"], _screen),
    "suppression": (
        list(ALERT_SCHEMAS),
        lambda desk: SuppressionStream(desk.warehouse, desk.cipher),
    ),
}


def load_desk_from_config(
    spark: SparkSession, config_file: Path, *, keyless: bool = False
) -> Desk:
    """The desk that a JSON file describes with ``feeds``, ``warehouse`` and the fields of ``Settings``.

    A ``keyless`` desk reads neither the key nor ``feeds``, but only what has been sealed into the warehouse.
    """
    config = json.loads(config_file.read_text(encoding="utf-8"))
    parameters = config.get("parameters", {})
    if unknown := sorted(set(parameters) - set(MODELS)):
        raise ValueError(f"{config_file} has parameters for unknown models: {unknown}")
    settings = Settings(
        history_start=date.fromisoformat(config["history_start"]),
        watchlist_start=date.fromisoformat(config["watchlist_start"]),
        parameters=parameters,
        next_day_exports=config.get("next_day_exports", ()),
        deliveries=build_delivery_specs(config.get("deliveries", {})),
        ledger_buckets=config.get("ledger_buckets"),
    )
    warehouse = Warehouse(spark, config["warehouse"])
    if keyless:
        return Desk(SealedFeeds.of(warehouse), warehouse, settings)
    cipher = Cipher(spark, *credentials.get_storage_keys())
    return Desk(
        ReleasedFeeds(spark, config["feeds"], warehouse, cipher),
        warehouse,
        settings,
        cipher,
    )


def _get_date_range(args: argparse.Namespace) -> DateRange:
    return DateRange(args.date, args.until or args.date)


def _stored_model(name: str) -> Model:
    if name not in MODELS or MODELS[name].keep is Keep.NOT_STORED:
        raise argparse.ArgumentTypeError(f"no such list: {name}")
    return MODELS[name]


def _get_poll_inputs(
    desk: Desk, args: argparse.Namespace
) -> tuple[DataFrame, datetime]:
    files = (
        scan_landing_folder(desk.spark, args.drop_folder)
        if args.drop_folder
        else desk.feeds["landing_files"]
    )
    return files, args.poll_time or _get_current_time(desk.spark)


def _get_current_time(spark: SparkSession) -> datetime:
    return spark.sql("SELECT localtimestamp()").first()[0]


def poll(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Tell which feeds and dates have batches that became ready since the last poll."""
    files, poll_time = _get_poll_inputs(desk, args)
    batches = poll_drop_folder(
        files, desk.warehouse, poll_time, desk.settings.deliveries
    )
    return batches.filter("is_new").groupBy("feed", "batch_date").count()


def load(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Load the complete batches of some dates from the drop folder, and release them to the models."""
    outcomes = deliveries.run_load(
        desk, *_get_poll_inputs(desk, args), _get_date_range(args), args.feed or ()
    )
    lines = {
        name: f"sum({name})"
        for name in ("rows_read", "rows_rejected", "rows_dropped", "rows_loaded")
    }
    keys = ["feed", "batch_date", "outcome", "failure", "missing_pieces"]
    return aggregate_by_key(outcomes, keys, sites="count(*)", **lines)


def process(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Take the oldest new batches in the drop folder through loading, netting and the rules to the exports."""
    lists = deliveries.run_deliveries(
        desk, *_get_poll_inputs(desk, args), args.max_dates
    )
    dates = {model.name: rows.select("table_date") for model, rows in lists.items()}
    return (
        union_with_source(dates, "list_name").groupBy("list_name", "table_date").count()
    )


def check_layout(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Count the lines of plain files, of any size, that a feed's layout would accept and reject."""
    layouts = {delivery.feed: delivery.layout for delivery in desk.settings.deliveries}
    good, rejected = read_records(desk.spark, args.file, layouts[args.feed])
    return (
        good.selectExpr("'accepted' AS reason")
        .union(rejected.select("reason"))
        .groupBy("reason")
        .count()
    )


def sync_notices(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Copy some dates' alert notices from the sender's table, under our own key."""
    if args.jdbc:
        source = read_jdbc_batches(
            desk.spark,
            credentials.get_notice_database_url(),
            args.jdbc,
            "notify_date",
            _get_date_range(args),
        )
    else:
        source = desk.feeds["alert_notices"]
    sync = NoticeSync(
        desk.warehouse,
        SenderCipher(desk.spark, credentials.get_notice_sender_key()),
        desk.cipher,
    )
    sync.run(source, _get_date_range(args))
    return sync.table.read(_get_date_range(args)).groupBy("table_date").count()


def seal(desk: Desk, args: argparse.Namespace) -> None:
    """Encrypt the new and changed batches of all feeds into the warehouse, for jobs that run --keyless."""
    desk.seal(get_upstream_feeds(MODELS.values()))


def report(desk: Desk, args: argparse.Namespace) -> None:
    """Decrypt and export the finished lists of some dates that have not been exported yet."""
    jobs.run_report(
        desk, _get_date_range(args), EVENING_LISTS if args.evening else MORNING_LISTS
    )


def repair(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Correct all stored lists after late or changed batches of any feed. The single corrections go to exports."""
    corrections = jobs.repair_lists(desk)
    export_csv_folder(
        corrections,
        (desk.warehouse.exports / "corrections").new_folder(str(date.today())),
    )
    totals = {name: f"sum({name})" for name in ("rows_removed", "rows_added")}
    return aggregate_by_key(corrections, ["list_name", "table_date"], **totals)


def monthly(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Merge the masters into the customer and account histories, up to a month or the newest batch."""
    return jobs.run_monthly(desk, args.month)


def evening(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Run and export the evening rules."""
    return (
        jobs.run_evening(desk, _get_date_range(args))
        .groupBy("list_name", "table_date")
        .count()
    )


def morning(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Run and export the morning's lists, resuming where an earlier attempt stopped."""
    return jobs.run_morning(
        desk,
        args.date,
        args.model,
        rerun=args.rerun,
        await_batch=not args.without_batch,
    )


def catch_up(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Redo and export again whatever late or changed batches affect in a range, and report dates still blocked."""
    return jobs.catch_up(desk, _get_date_range(args), args.model or jobs.CATCH_UP_ROUTE)


def take_over(desk: Desk, args: argparse.Namespace) -> None:
    """Continue device or IP registries, published elsewhere as Parquet on the day before, with a run date's step."""
    jobs.bootstrap_registries(
        desk, [desk.spark.read.parquet(path) for path in args.registry], args.date
    )


def rotate(desk: Desk, args: argparse.Namespace) -> None:
    """Move all stored identifiers from LEDGERWATCH_KEY to LEDGERWATCH_NEXT_KEY."""
    rotate_key(
        desk.warehouse,
        Cipher(
            desk.spark,
            credentials.get_next_storage_key(),
            retired=credentials.get_storage_key(),
        ),
    )


def backfill(desk: Desk, args: argparse.Namespace) -> DataFrame:
    """Fill in the unfinished dates of a range, by default for the route to the pass-through alerts."""
    models = args.model or jobs.BACKFILL_ROUTE
    jobs.backfill(desk, _get_date_range(args), models)
    return jobs.count_stored_rows(desk, models, _get_date_range(args))


def export(desk: Desk, args: argparse.Namespace) -> None:
    """Export a query on warehouse tables for each day or month of a range."""
    tables = {
        name.replace("/", "_"): desk.warehouse.existing_table(name).read()
        for name in args.table
    }
    query = args.sql_file.read_text(encoding="utf-8")
    export_query(
        query,
        tables,
        _get_date_range(args),
        args.period,
        args.decrypt,
        desk.cipher,
        desk.warehouse.exports / args.name,
    )


def retention(desk: Desk, args: argparse.Namespace) -> None:
    """Expire the old months of some warehouse tables, and print the folders that can now be purged."""
    for name in args.table:
        for folder in desk.warehouse.existing_table(name).apply_retention(
            args.date, args.years
        ):
            print(folder.path)


def stream(desk: Desk, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files under <inbox>/<feed>, from where it last stopped."""
    feeds, job_for = _STREAMS[args.job]
    job = job_for(desk)
    inbox = Location(desk.spark, args.inbox)
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else AVAILABLE_NOW_TRIGGER
    )
    # A job with a clock takes its whole backlog in one trigger, so that no tick overtakes a row.
    clock = getattr(job, "clock", None)
    streams = [
        read_feed_stream(
            inbox, feed, None if clock else args.max_files, ALERT_SCHEMAS.get(feed)
        )
        for feed in feeds
    ]
    query = None
    while query is None or query.isActive:
        if clock:
            clock.tick(_get_current_time(desk.spark))
        query = query or job.start(*streams, trigger=trigger)
        query.awaitTermination(args.every)


# The commands that only model, and so can do without the key.
_MODEL_COMMANDS = (monthly, evening, morning, backfill, catch_up, repair)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerwatch", description="Account-fraud analytics on Spark."
    )
    parser.add_argument(
        "--config",
        type=Path,
        required=True,
        help="JSON file with the folders and start dates",
    )
    parser.add_argument(
        "--keyless",
        action="store_true",
        help="model on the sealed feeds; leave exports to report",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *, dated: bool = True, ranged: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if dated:
            sub.add_argument(
                "date",
                type=date.fromisoformat,
                help="the run or batch date, as 2026-02-20",
            )
        if ranged:
            sub.add_argument(
                "--until", type=date.fromisoformat, help="the last date, for a range"
            )
        return sub

    sub = command(check_layout, dated=False)
    sub.add_argument("feed")
    sub.add_argument("file", nargs="+")

    polling = command(poll, dated=False)
    loading = command(load, ranged=True)
    processing = command(process, dated=False)
    loading.add_argument("--feed", action="append")
    processing.add_argument(
        "--max-dates",
        type=int,
        default=DATES_PER_POLL,
        help="per feed; the others wait",
    )
    for sub in (polling, loading, processing):
        sub.add_argument(
            "--drop-folder",
            help="read <site>/<feed>/<file> here instead of the landing_files table",
        )
        sub.add_argument(
            "--poll-time",
            type=datetime.fromisoformat,
            help="the time of the poll; now by default",
        )

    sub = command(sync_notices, ranged=True)
    sub.add_argument(
        "--jdbc",
        metavar="TABLE",
        help="read this database table instead of the alert_notices feed",
    )

    sub = command(monthly, dated=False)
    sub.add_argument(
        "--month", type=lambda text: date.fromisoformat(f"{text}-01"), help="as 2026-02"
    )

    command(evening, ranged=True)

    sub = command(morning)
    sub.add_argument(
        "--model",
        action="append",
        type=_stored_model,
        help="only this list, and what it needs",
    )
    sub.add_argument(
        "--rerun",
        action="store_true",
        help="compute the date again even if it is finished",
    )
    sub.add_argument(
        "--without-batch",
        action="store_true",
        help="run although the date's ledger batch is missing",
    )

    for sub in (command(backfill, ranged=True), command(catch_up, ranged=True)):
        sub.add_argument("--model", action="append", type=_stored_model)

    command(take_over).add_argument(
        "--registry", action="append", required=True, metavar="PATH"
    )
    command(report, ranged=True).add_argument(
        "--evening", action="store_true", help="the evening's lists instead"
    )
    for run in (seal, repair, rotate):
        command(run, dated=False)

    sub = command(export, ranged=True)
    sub.add_argument("--name", required=True, help="the export's folder")
    sub.add_argument(
        "--sql-file",
        type=Path,
        required=True,
        help="a query on {table} from :start to before :end",
    )
    sub.add_argument(
        "--table",
        action="append",
        required=True,
        help="a table it reads; feeds/ledger is {feeds_ledger}",
    )
    sub.add_argument("--period", choices=["daily", "monthly"], default="daily")
    sub.add_argument("--decrypt", action="append", default=[], metavar="COLUMN")

    sub = command(retention)
    sub.add_argument("--table", action="append", required=True)
    sub.add_argument("--years", type=int, default=2)

    sub = command(stream, dated=False)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("--inbox", required=True)
    sub.add_argument(
        "--max-files",
        type=int,
        default=FILES_PER_TRIGGER,
        help="per trigger; the others follow",
    )
    sub.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default it stops once caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.keyless and args.run not in _MODEL_COMMANDS:
        parser.error(f"{args.run.__name__} needs the key")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)
    desk = load_desk_from_config(create_session(), args.config, keyless=args.keyless)
    if (summary := args.run(desk, args)) is not None:
        # A summary has a row per list or feed and date, so all of it can be both stored and shown.
        summary = materialize(summary, "summary").orderBy(*summary.columns)
        export_csv_folder(
            summary,
            desk.warehouse.reports.new_folder(f"{date.today()}-{args.run.__name__}"),
        )
        summary.show(summary.count(), truncate=False)
