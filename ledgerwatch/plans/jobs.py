"""Scheduled jobs. Each is safe to restart after a failure and to rerun after a data correction."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.text import null_if_blank
from ledgerwatch.ingest.release import released_tables
from ledgerwatch.links.registries import members_of
from ledgerwatch.operators.aggregates import aggregate_by_key
from ledgerwatch.operators.sets import union_with_source
from ledgerwatch.periods import DateRange, DateSet, Days, add_days
from ledgerwatch.plans import catalog
from ledgerwatch.plans.corrections import corrections, row_digests
from ledgerwatch.plans.desk import Desk
from ledgerwatch.plans.exports import export_changes
from ledgerwatch.plans.model import Model, get_upstream_feeds
from ledgerwatch.prepare.histories import ACCOUNTS, CUSTOMERS, Dimension, History
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.batches import Batches
from ledgerwatch.sources.layouts import DeliverySpec
from ledgerwatch.storage import ZSTD_OPTIONS, materialize

log = logging.getLogger(__name__)

BACKFILL_ROUTE = (
    catalog.net_ledger,
    catalog.early_net_ledger,
    catalog.pass_through_early,
    catalog.pass_through,
)
EVENING_ROUTE = (catalog.early_net_ledger, *catalog.EVENING_LISTS)
CATCH_UP_ROUTE = (
    *BACKFILL_ROUTE,
    catalog.daily_balances,
    catalog.midnight_cashout_early,
    catalog.midnight_cashout,
    catalog.micro_reversals,
    catalog.virtual_account_burst,
    catalog.virtual_account_drain,
)
REGISTRIES = {
    "device_id": (catalog.risky_device_members, catalog.risky_device_registry),
    "ip": (catalog.risky_ip_members, catalog.risky_ip_registry),
}


class MissingBatchError(RuntimeError):
    """Raised when the morning job starts before the full ledger batch for its run date has arrived."""


def _union_with_list_name(outputs: dict[Model, DataFrame], *columns: str) -> DataFrame:
    return union_with_source(
        {model.name: df.select(*columns) for model, df in outputs.items()}, "list_name"
    )


def _build_list_date_grid(
    pipeline: Desk, models: Iterable[Model], days: DateRange
) -> DataFrame:
    list_name = F.explode(F.lit([model.name for model in models])).alias("list_name")
    table_date = F.expr(f"DATE'{days.first}' + int(id) AS table_date")
    return pipeline.spark.range(len(days), numPartitions=1).select(
        list_name, table_date
    )


def find_missing_columns(
    models: Iterable[Model], deliveries: Iterable[DeliverySpec]
) -> dict[str, list[str]]:
    """Map rule names to required columns missing from delivered ledger files. These rules match nothing in those files."""
    layouts = [
        delivery.layout.names for delivery in deliveries if delivery.target == "ledger"
    ]
    missing = {
        model: [
            name
            for name in model.tests
            if any(name not in layout for layout in layouts)
        ]
        for model in models
    }
    return {model.name: columns for model, columns in missing.items() if columns}


def _find_blocked_dates(
    models: Sequence[Model], batches: Mapping[str, Batches], days: DateRange
) -> dict[Model, DateSet]:
    """Map each morning model that depends on the full ledger to the dates with no ledger batch."""
    dependent_models = [
        model
        for model in models
        if model not in EVENING_ROUTE and "ledger" in get_upstream_feeds([model])
    ]
    return dict.fromkeys(
        dependent_models,
        DateSet(set(days).difference(batch.day for batch in batches.get("ledger", ()))),
    )


def run_morning(
    pipeline: Desk,
    run_date: date,
    models: Sequence[Model] | None = None,
    *,
    rerun: bool = False,
    await_batch: bool = True,
) -> DataFrame:
    """Store and export the morning lists, or only ``models`` if given. Return each list's row count.

    Missing upstream results are backfilled first, so a missed day or a missing evening batch does not block
    the run. A missing full batch for the run date does, unless ``await_batch`` is false; the lists are then
    recomputed by the first run after the batch arrives.
    """
    run_range = DateRange.day(run_date)
    if models is None:
        models = [
            model
            for model in catalog.MORNING_LISTS
            if run_date in pipeline.lifetime(model)
        ]
    batches = pipeline.notice_changes(get_upstream_feeds(models))
    blocked = (
        _find_blocked_dates(
            models, batches, DateRange(pipeline.settings.history_start, run_date)
        )
        if await_batch
        else {}
    )
    if any(run_date in dates for dates in blocked.values()):
        raise MissingBatchError(f"The ledger has no batch of {run_date} yet.")
    if any(
        table.dates(run_range)
        for table in released_tables(pipeline.warehouse, "ledger")
    ):
        for name, columns in find_missing_columns(
            models, pipeline.settings.deliveries
        ).items():
            log.warning(
                "%s is blind to the delivered postings of %s, which lack %s.",
                name,
                run_date,
                columns,
            )
    pipeline.store(dict.fromkeys(models, run_range), batches, blocked, rerun=rerun)
    export_changes(pipeline, models, run_range)
    outputs = {
        model: pipeline.table(model).read(model.listed_on(run_range))
        for model in models
    }
    counts_df = aggregate_by_key(
        _union_with_list_name(outputs), ["list_name"], row_count=F.count("*")
    )
    return (
        _build_list_date_grid(pipeline, models, run_range)
        .join(counts_df, "list_name", "left")
        .fillna(0)
    )


def run_evening(pipeline: Desk, days: DateRange) -> DataFrame:
    """Net the evening batches, then store and export the evening lists. Return their alerts.

    The dates are always recomputed, because the morning job processed them before their auxiliary feeds were complete.
    """
    outputs = pipeline.run(EVENING_ROUTE, days, rerun=True)
    export_changes(pipeline, EVENING_ROUTE, days)
    return _union_with_list_name(
        {model: outputs[model] for model in catalog.EVENING_LISTS},
        "table_date",
        "act_no",
        "remark",
    )


def catch_up(
    pipeline: Desk, days: DateRange, models: Sequence[Model] = CATCH_UP_ROUTE
) -> DataFrame:
    """Update stored lists and their exports to match a full refresh from the current feeds.

    Only dates that a new, changed or removed batch can affect are recomputed. A date without its full batch
    is ``blocked``: it stores no morning list and stays unfinished. Return each list's row counts per date.
    """
    batches = pipeline.notice_changes(get_upstream_feeds(models), afresh=True)
    blocked = _find_blocked_dates(
        models, batches, DateRange(pipeline.settings.history_start, days.last)
    )
    for model, dates in blocked.items():
        for day in dates & pipeline.table(model).progress.finished():
            pipeline.reopen(model, DateRange.day(day))
    missing_dates = next(iter(blocked.values()), DateSet())
    if missing_dates:
        log.warning("The ledger has no batch of %s.", missing_dates)
    pipeline.store(dict.fromkeys(models, days), batches, blocked, afresh=True)
    export_changes(pipeline, models, days)
    is_blocked = F.col("list_name").isin(
        [model.name for model in blocked]
    ) & missing_dates.holds("table_date")
    return count_stored_rows(pipeline, models, days).withColumn("blocked", is_blocked)


def repair_lists(
    pipeline: Desk, targets: Mapping[Model, Days] | None = None
) -> DataFrame:
    """Update lists to match a full refresh from the current feeds, re-export them, and return the corrections.

    ``targets`` maps each list to its dates, and defaults to all morning and evening lists for every date ever stored.
    Only dates that a feed change can affect are read or written. Unlike the daily jobs, this also deletes
    entries from the blacklist and postings from the investigators' histories.
    """
    if targets is None:
        stored_models = [
            model
            for model in (*catalog.EVENING_LISTS, *catalog.MORNING_LISTS)
            if pipeline.table(model).exists()
        ]
        targets = {
            model: pipeline.table(model).progress.ever_finished()
            for model in stored_models
        }
    if not targets or not all(pipeline.table(model).exists() for model in targets):
        raise ValueError("Only lists that have been stored can be repaired.")
    batches = pipeline.notice_changes(get_upstream_feeds(targets), afresh=True)
    stale_dates = {
        model: pipeline.table(model).progress.unfinished(days)
        for model, days in targets.items()
    }
    before_df = materialize(
        row_digests(pipeline, stale_dates), "before_repair", **ZSTD_OPTIONS
    )
    pipeline.store(targets, batches, afresh=True)
    run_concurrently(
        pipeline.spark,
        [
            partial(export_changes, pipeline, [model], days)
            for model, days in targets.items()
        ],
    )
    return corrections(pipeline, before_df, row_digests(pipeline, stale_dates))


def run_report(
    pipeline: Desk, days: DateRange, models: Sequence[Model] = catalog.MORNING_LISTS
) -> None:
    """Export the finished or now-empty dates that a keyless pipeline left pending, without running any models."""

    def export_model(model: Model) -> None:
        table = pipeline.table(model)
        finished = table.progress.finished()
        stored = table.progress.ever_finished().intersection(days)
        export_changes(
            pipeline,
            [model],
            DateSet(
                day for day in stored if day in finished or not table.has_rows(day)
            ),
        )

    run_concurrently(pipeline.spark, [partial(export_model, model) for model in models])


def backfill(
    pipeline: Desk,
    days: DateRange,
    models: Sequence[Model] = BACKFILL_ROUTE,
    days_per_step: int = 92,
) -> None:
    """Backfill the unfinished dates in a range. Each step is checkpointed, so an interruption loses at most one step."""
    for step_start in list(days)[::days_per_step]:
        pipeline.run(
            models,
            DateRange(step_start, add_days(step_start, days_per_step - 1)) & days,
        )


def bootstrap_registries(
    pipeline: Desk, snapshots: Sequence[DataFrame], run_date: date
) -> list[DataFrame]:
    """Seed device or IP registries from the previous day's published snapshots, then store and return ``run_date``.

    Members are parsed from the ``accounts`` text only. The pipeline's watchlists must start on ``run_date``,
    so that later jobs continue from the seeded state and never try to recompute it.
    """
    if run_date != pipeline.settings.watchlist_start:
        raise ValueError(
            f"To take over registries on {run_date}, make that the desk's watchlist_start."
        )
    previous_day = DateRange.day(run_date).shift(-1)
    registries = []
    for snapshot_df in snapshots:
        (entity_column,) = REGISTRIES.keys() & snapshot_df.columns
        members_model, registry_model = REGISTRIES[entity_column]
        if pipeline.table(members_model).progress.finished():
            raise ValueError(f"This desk already keeps {registry_model.name}.")
        members_df = members_of(
            snapshot_df.withColumn("table_date", F.lit(previous_day.first)),
            entity_column,
        )
        pipeline.table(members_model).write_batch(
            members_df, previous_day, pipeline.cipher and pipeline.cipher.protect
        )
        registries.append(registry_model)
    return list(pipeline.publish(registries, DateRange.day(run_date)).values())


def count_stored_rows(
    pipeline: Desk, models: Sequence[Model], days: DateRange
) -> DataFrame:
    """Count the stored rows and distinct accounts per list and date, including empty dates."""
    keys = ["list_name", "table_date"]
    stored_dfs = {model: pipeline.table(model).read(days) for model in models}
    null_account = F.lit(None).cast("string")
    account_dfs = {
        model: df if "act_no" in df.columns else df.withColumn("act_no", null_account)
        for model, df in stored_dfs.items()
    }
    df = _union_with_list_name(account_dfs, "table_date", "act_no")
    counts_df = aggregate_by_key(
        df,
        keys,
        row_count=F.count("*"),
        account_count=F.count_distinct(null_if_blank("act_no")),
    )
    return (
        _build_list_date_grid(pipeline, models, days)
        .join(counts_df, keys, "left")
        .fillna(0)
    )


def run_monthly(pipeline: Desk, month: date | None = None) -> DataFrame:
    """Merge each master feed's batches one at a time, up to ``month`` or the latest. Return the changes from each merge."""

    def merge_pending_batches(dimension: Dimension) -> DataFrame:
        history = History(pipeline.warehouse, dimension)
        master = dimension.master_of(pipeline.inputs[dimension.feed])
        end_date = date.max if month is None else DateRange.month(month).last
        last_merged = max(history.merged_months(), default=date.min)
        for batch_date in [
            day for day in master.batch_dates if last_merged < day <= end_date
        ] or [end_date]:
            history.merge(master, batch_date)
        return history.changes()

    dimensions = (CUSTOMERS, ACCOUNTS)
    pipeline.seal(dimension.feed for dimension in dimensions)
    changes = run_concurrently(
        pipeline.spark,
        [partial(merge_pending_batches, dimension) for dimension in dimensions],
    )
    return union_with_source(
        {dimension.feed: df for dimension, df in zip(dimensions, changes)}, "master"
    )
