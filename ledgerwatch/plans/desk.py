"""Run models for a set of dates, along with any upstream dependencies that are missing or stale."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from functools import cache, partial
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.crypto import (
    Cipher,
    require_common_key,
    get_encrypted_columns,
    mark_identifiers_encrypted,
)
from ledgerwatch.ingest.sealing import SealedFeeds, sync_encrypted_feeds
from ledgerwatch.operators.aggregates import collect_distinct_dates
from ledgerwatch.operators.filters import filter_by_dates
from ledgerwatch.operators.sets import union_all
from ledgerwatch.periods import ALL_DAYS, NO_DAYS, DateRange, DateSet, Days, add_days
from ledgerwatch.plans.catalog import MODELS
from ledgerwatch.plans.changes import find_affected_dates, select_input_batches
from ledgerwatch.plans.model import (
    EventDateRange,
    Keep,
    Model,
    InputRangeFn,
    get_upstream_feeds,
    so_far,
    build_upstream_graph,
)
from ledgerwatch.session import run_concurrently
from ledgerwatch.settings import Settings
from ledgerwatch.sinks.reveal import decrypt_identifiers
from ledgerwatch.sinks.tables import Table, can_write_without_shuffle
from ledgerwatch.sinks.warehouse import Warehouse
from ledgerwatch.sources.batches import Batches, BatchCheckpoint
from ledgerwatch.sources.feeds import Feeds
from ledgerwatch.storage import (
    ZSTD_OPTIONS,
    materialize,
    prompt_shuffle_cleanup,
    scratch_scope,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Desk:
    """A fraud detection pipeline: its input feeds, output warehouse and settings.

    With a ``cipher``, it first writes encrypted copies of its feeds to the warehouse, runs all models on the
    ciphertext, and decrypts only the final rows on read. A pipeline on ``SealedFeeds`` can run models without
    a cipher, but needs one to export them.
    """

    feeds: Feeds
    warehouse: Warehouse
    settings: Settings
    cipher: Cipher | None = None

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    @property
    def inputs(self) -> Feeds:
        """The feeds that models read: the encrypted copies if there is a cipher, otherwise ``feeds``."""
        return SealedFeeds.of(self.warehouse) if self.cipher else self.feeds

    @property
    def is_keyless(self) -> bool:
        return self.cipher is None and isinstance(self.feeds, SealedFeeds)

    def run(
        self, models: Sequence[Model], days: Days, *, rerun: bool = False
    ) -> dict[Model, DataFrame]:
        """Store the models and their upstream dependencies for ``days``, and return the models' stored rows.

        Finished dates are skipped unless one of their input batches has changed, so calling this again after a
        failure resumes the run. With ``rerun``, the given models are recomputed for ``days``; their upstream
        dependencies are not.
        """
        self.store(
            dict.fromkeys(models, days),
            self.notice_changes(get_upstream_feeds(models)),
            rerun=rerun,
        )
        return {model: self.read(model, model.listed_on(days)) for model in models}

    def store(
        self,
        targets: Mapping[Model, Days],
        batches: Mapping[str, Batches],
        blocked_dates: Mapping[Model, DateSet] | None = None,
        *,
        rerun: bool = False,
        afresh: bool = False,
    ) -> None:
        """Store models like ``run``, but with per-model dates and the ``batches`` from an earlier ``notice_changes``.

        A model's ``blocked_dates`` store no rows and stay unfinished. Insert-only tables keep their existing rows
        unless ``afresh`` is set, which rebuilds their unfinished dates from scratch.
        """
        if unstored_names := [
            model.name for model in targets if model.keep is Keep.NOT_STORED
        ]:
            raise ValueError(
                f"{unstored_names} are never stored, and can only be previewed."
            )
        for model in targets if rerun else ():
            self.reopen(model, targets[model])
        with scratch_scope(self.spark):
            _PipelineRun(
                self,
                targets,
                build_upstream_graph(targets),
                batches,
                blocked_dates or {},
                afresh,
            ).build()

    def publish(self, models: Sequence[Model], days: Days) -> dict[Model, DataFrame]:
        """Store only these models and any rolling state they need. Other dependencies are computed from the feeds."""
        return _PipelineRun(
            self,
            dict.fromkeys(models, days),
            models,
            self.seal(get_upstream_feeds(models)),
        ).results()

    def preview(self, models: Sequence[Model], days: Days) -> dict[Model, DataFrame]:
        """Compute models from the feeds, storing only the rolling state they may need."""
        return _PipelineRun(
            self, dict.fromkeys(models, days), [], self.seal(get_upstream_feeds(models))
        ).results()

    def seal(self, feeds: Iterable[str]) -> Mapping[str, Batches]:
        """Sync the encrypted copies of the given feeds and return their batches, if this pipeline makes such copies."""
        return (
            sync_encrypted_feeds(self.feeds, feeds, self.warehouse, self.cipher)
            if self.inputs != self.feeds
            else {}
        )

    def notice_changes(
        self, feeds: Sequence[str], *, afresh: bool = False
    ) -> Mapping[str, Batches]:
        """Invalidate the dates that new, changed or removed batches of ``feeds`` can affect. Return the current batches.

        With ``afresh``, also invalidate whatever depends on stale rows that insert-only tables kept through earlier changes.
        The batches are checkpointed only after invalidation, so a failure in between loses no change.
        """
        listing_tasks = [
            partial(self.inputs.batches, name, self.warehouse.manifests)
            for name in feeds
        ]
        current = self.seal(feeds) or dict(
            zip(feeds, run_concurrently(self.spark, listing_tasks))
        )
        checkpoints = {
            name: BatchCheckpoint(self.warehouse.root / f"_batches/{name}.json")
            for name in feeds
        }
        previous = {name: checkpoint.read() for name, checkpoint in checkpoints.items()}
        if afresh or previous != current:
            self._reopen_affected(previous, current, afresh)
        for name in feeds:
            if previous[name] != current[name]:
                checkpoints[name].write(current[name])
        return current

    def _reopen_affected(
        self,
        previous: Mapping[str, Batches],
        current: Mapping[str, Batches],
        afresh: bool,
    ) -> None:
        stored_models = [
            MODELS[name]
            for name in self.warehouse.root.visible_names()
            if name in MODELS
        ]
        finished = {
            model: self.table(model).progress.finished() for model in stored_models
        }
        if not (dates := set().union(*finished.values())):
            return
        dates.update(DateRange(self.settings.history_start, max(dates)))
        for feed in current.keys() & {model.batches_of for model in MODELS.values()}:
            dates.update(batch.day for batch in previous[feed] | current[feed])
        insert_only_models = [
            model for model in stored_models if model.keep is Keep.INSERT_ABSENT
        ]
        stale = {
            model: self.table(model).outdated.finished() & finished[model]
            for model in insert_only_models
            if afresh
        }
        affected = find_affected_dates(
            MODELS.values(), previous, current, stale, dates, self.settings
        )
        for model in insert_only_models:
            self.table(model).outdated.finish(affected[model] & finished[model])
        for model in stored_models:
            self._forget(model, affected[model])

    def reopen(self, model: Model, days: Days) -> None:
        """Invalidate dates so they are recomputed when next needed. For rolling state, include dependent later dates."""
        if days and model.previous:
            days = DateRange(days.span.first, model.felt_until(days.span.last))
        self._forget(model, days)

    def _forget(self, model: Model, days: Days) -> None:
        if days:
            self.table(model).exported.reopen(days)
            self.table(model).progress.reopen(days)

    def table(self, model: Model) -> Table:
        if model.batches_of and self.settings.ledger_buckets:
            return self.warehouse.clustered(model.name, self.settings.ledger_buckets)
        return self.warehouse.table(model.name)

    def read(self, model: Model, days: Days) -> DataFrame:
        """Return a model's stored rows for the given dates."""
        return self.shown(self.table(model).read(days))

    def shown(self, df: DataFrame) -> DataFrame:
        """Decrypt result rows for output. A keyless pipeline returns them still encrypted."""
        if self.cipher:
            return decrypt_identifiers(df, self.cipher)
        if get_encrypted_columns(df) and not self.is_keyless:
            raise ValueError(
                "These rows are stored encrypted, and this desk has no cipher."
            )
        return df

    def lifetime(self, model: Model) -> DateRange:
        """Return the date range for which a model is defined."""
        if model.batches_of:
            return ALL_DAYS
        return DateRange(
            (
                self.settings.watchlist_start
                if model.watchlist
                else self.settings.history_start
            ),
            date.max,
        )


@dataclass
class _PipelineRun:
    """A single pipeline run. Walks the DAG upstream to find each model's missing dates, then builds in dependency order.

    Building never uses the cipher: outputs are encrypted under the key shared by all inputs, or are plaintext
    if the inputs are.
    """

    desk: Desk
    targets: Mapping[Model, Days]
    stored: Collection[Model]
    batches: Mapping[str, Batches]
    blocked: Mapping[Model, DateSet] = field(default_factory=dict)
    afresh: bool = False

    def __post_init__(self) -> None:
        self.wanted: dict[Model, DateRange] = defaultdict(
            lambda: NO_DAYS, dict.fromkeys(self.targets, NO_DAYS)
        )
        self.readers: Counter[Model] = Counter(self.targets.keys())
        self.steps: dict[Model, list[Days]] = {}
        self.frames: dict[Model, Future[DataFrame | None]] = {}
        self.feed = cache(self.desk.inputs.__getitem__)

        graph = build_upstream_graph(self.targets)
        tables = {
            model.name: self.desk.table(model)
            for model in graph
            if self._is_stored(model)
        }
        feed_keys = {
            name: self.desk.inputs.key(name) for name in get_upstream_feeds(graph)
        }
        self.key = require_common_key(
            feed_keys
            | {name: table.key() for name, table in tables.items() if table.exists()}
        )

        for model, days in self.targets.items():
            if days and not days.span & (lifetime := self.desk.lifetime(model)):
                raise ValueError(
                    f"{model.name} starts on {lifetime.first} and has nothing for {days}."
                )
        for model in reversed(list(TopologicalSorter(graph).static_order())):
            if model in self.wanted:
                self._plan(model)

    def build(self) -> None:
        """Build the models concurrently. Each waits only for its own inputs, so a failure stops only downstream models."""
        with prompt_shuffle_cleanup(self.desk.spark), ThreadPoolExecutor(
            len(self.steps) or 1
        ) as pool:
            for model in reversed(self.steps):
                self.frames[model] = pool.submit(
                    inheritable_thread_target(self.desk.spark)(self._provide), model
                )
        for future in self.frames.values():
            future.result()

    def results(self) -> dict[Model, DataFrame]:
        self.build()
        outputs = {
            model: self._parts(model, model.listed_on(days))
            for model, days in self.targets.items()
        }
        return {
            model: self.desk.shown(
                mark_identifiers_encrypted(union_all(parts), self.key)
            )
            for model, parts in outputs.items()
        }

    def _is_stored(self, model: Model) -> bool:
        return model.keep is not Keep.NOT_STORED and (
            model in self.stored or model.previous is not None
        )

    def _arguments(self, model: Model) -> dict[str, object]:
        return self.desk.settings.arguments(model.name, model.build)

    def _needed(
        self, consumer: Model, source: Model, input_range: InputRangeFn, days: DateRange
    ) -> Days:
        """Return the input dates needed for ``days``. For an event date range, only batches containing those events."""
        if (
            not isinstance(input_range, EventDateRange)
            or source.batches_of not in self.batches
        ):
            return input_range(days)
        input_batches = select_input_batches(
            self.batches[source.batches_of],
            input_range,
            days,
            self._arguments(consumer),
        )
        return DateSet(batch.day for batch in input_batches)

    def _plan(self, model: Model) -> None:
        if self._is_stored(model):
            days = self._unfinished(model)
        else:
            days = (
                self.wanted[model] | self.targets.get(model, NO_DAYS).span
            ) & self.desk.lifetime(model)
        if days:
            self.steps[model] = (
                list(map(DateRange.day, sorted(days)))
                if model.per_day or model.leaps
                else [days]
            )
        else:
            self.steps[model] = (
                []
                if self._is_stored(model) and self.desk.table(model).exists()
                else [NO_DAYS]
            )
        for step in self.steps[model]:
            for source, input_range in model.upstream():
                self.wanted[source] |= self._needed(
                    model, source, input_range, self._built_for(model, step)
                ).span
                self.readers[source] += 1

    def _built_for(self, model: Model, step: Days) -> DateRange:
        """Return the date range to build for a step.

        Non-contiguous dates are computed in one pass. An empty step builds the model's first day to get its schema.
        """
        if model.leaps and step:
            state_dates = (
                self.desk.table(model).progress.finished().union(*self.steps[model])
            )
            return DateRange(
                add_days(
                    max(
                        (day for day in state_dates if day < step.last),
                        default=date.min,
                    ),
                    1,
                ),
                step.last,
            )
        return step.span or DateRange.day(
            max(self.desk.lifetime(model).first, self.desk.settings.history_start)
        )

    def _unfinished(self, model: Model) -> DateSet:
        """Return the dates that still need to be built.

        Rolling state needs every date since its start. A netted feed needs only dates that have or had a batch.
        """
        table = self.desk.table(model)
        lifetime = self.desk.lifetime(model)
        requested = self.wanted[model] & lifetime
        if feed := model.batches_of:
            if feed in self.batches:
                batch_dates = [batch.day for batch in self.batches[feed]]
            else:
                batch_dates = collect_distinct_dates(
                    filter_by_dates(self.feed(feed), requested)
                )
            requested = [
                day for day in {*batch_dates, *table.dates()} if day in requested
            ]
        dates = {
            *requested,
            *(day for day in self.targets.get(model, ()) if day in lifetime),
        }
        if model.previous and dates and not model.leaps:
            dates = DateRange(lifetime.first, max(dates))
        blocked_dates = self.blocked.get(model, DateSet())
        skippable = blocked_dates.difference(
            day for day in table.dates(blocked_dates) if table.has_rows(day)
        )
        return DateSet(
            day
            for span in table.progress.unfinished(dates).ranges()
            if not skippable >= set(span)
            for day in span
        )

    def _provide(self, model: Model) -> DataFrame | None:
        if not self._is_stored(model):
            df = union_all(self._build(model, step) for step in self.steps[model])
            # A net ledger is as wide as its feed, so materializing it pays off only with several consumers.
            should_materialize = self.readers[model] > (3 if model.batches_of else 1)
            return (
                materialize(df, model.name, **ZSTD_OPTIONS)
                if should_materialize
                else df
            )
        for step in self.steps[model]:
            self._write(model, self._build(model, step), step)
            log.info("Stored %s for %s", model.name, step)
        return None

    def _build(self, model: Model, step: Days) -> DataFrame:
        days = self._built_for(model, step)
        kwargs = self._arguments(model)
        table = self.desk.table(model)
        first_input, *other_inputs = (
            (
                self._parts(source, self._needed(model, source, input_range, days))
                if isinstance(source, Model)
                else [self.feed(source)]
            )
            for source, input_range in model.reads()
        )
        if model.previous and table.exists():
            readable_range = (
                so_far(DateRange.day(days.first).shift(-1)) if self.afresh else ALL_DAYS
            )
            kwargs["previous"] = table.read(model.previous(days) & readable_range)
        args = [*map(union_all, other_inputs), days.first if model.per_day else days]
        parts = first_input if model.splits else [union_all(first_input)]
        df = union_all(model.build(part, *args, **kwargs) for part in parts)
        return (
            df.withColumn("table_date", F.lit(days.last))
            if model.per_day or model.leaps
            else df
        )

    def _parts(self, model: Model, days: Days) -> list[DataFrame]:
        df = self.frames[model].result()
        if df is None:
            return self.desk.table(model).parts(days)
        return [filter_by_dates(df, days) if "table_date" in df.columns else df]

    def _write(self, model: Model, df: DataFrame, days: Days) -> None:
        """Write a model's rows. Invalidated dates are overwritten, not upserted, since corrected input may remove rows."""
        table = self.desk.table(model)
        unblocked_dates = DateSet(set(days) - self.blocked.get(model, set()))
        df = mark_identifiers_encrypted(filter_by_dates(df, unblocked_dates), self.key)
        by_date = (
            can_write_without_shuffle(self.feed(model.batches_of), unblocked_dates)
            if model.batches_of
            else model.by_date
        )
        if model.keep is Keep.INSERT_ABSENT and not self.afresh:
            table.insert_absent(df, days, model.keys)
        elif model.keep is Keep.UPSERT and not table.progress.ever_reopened(days.span):
            table.upsert(df, days, model.keys, by_date=by_date)
        else:
            table.write_batch(df, days, by_date=by_date)
            table.outdated.reopen(unblocked_dates)
        table.progress.finish(unblocked_dates)
