"""Deployment settings: start dates and overrides for rule thresholds."""

from __future__ import annotations

import dataclasses
import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from ledgerwatch.sources.layouts import DeliverySpec, build_delivery_specs


@dataclass(frozen=True)
class Settings:
    """Deployment configuration other than storage paths.

    Attributes:
        history_start: The first run date. Balances, the blacklist and suppression state start empty on this date.
        watchlist_start: The first run date of the device and IP registries.
        parameters: Keyword argument overrides for each model's function, such as ``bands``, keyed by model name.
        next_day_exports: The outputs whose CSV files are named after the day following their run date.
        deliveries: The file layout and cleaning rules for each feed.
        ledger_buckets: If set, the net ledgers are bucketed by account into this many files per day.
    """

    history_start: date
    watchlist_start: date
    parameters: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    next_day_exports: Collection[str] = ()
    deliveries: Sequence[DeliverySpec] = build_delivery_specs({})
    ledger_buckets: int | None = None

    def arguments(self, model_name: str, model_fn: Callable) -> dict[str, Any]:
        """Return a model's configured kwargs. A mapping can override individual fields of a dataclass default."""
        defaults = {
            name: parameter.default
            for name, parameter in inspect.signature(model_fn).parameters.items()
        }
        kwargs = dict(self.parameters.get(model_name, {}))
        for name, value in kwargs.items():
            if defaults.get(name, inspect.Parameter.empty) is inspect.Parameter.empty:
                raise ValueError(f"{model_name} has no parameter {name}.")
            if dataclasses.is_dataclass(defaults[name]) and isinstance(value, Mapping):
                kwargs[name] = dataclasses.replace(defaults[name], **value)
        return kwargs
