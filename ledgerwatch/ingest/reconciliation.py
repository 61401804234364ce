"""Row counts observed during writes, so that a load can be reconciled without reading its output back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ReconciliationError(RuntimeError):
    """A load wrote more or fewer rows than it read."""


class WriteCounters:
    """Named row counters on DataFrames about to be written. Each must be attached in the final stage of its write.

    In that stage Spark counts each task once, regardless of retries.
    """

    def __init__(self) -> None:
        self._observed: list[tuple[str, Observation]] = []

    def counting(
        self, df: DataFrame, name: str, condition: Column | None = None
    ) -> DataFrame:
        self._observed.append((name, observation := Observation()))
        return df.observe(
            observation,
            (F.count("*") if condition is None else F.count_if(condition)).alias(
                "rows"
            ),
        )

    def __getitem__(self, name: str) -> int:
        """Return the sum of the counters with this name. All of their writes must have completed."""
        return sum(
            observation.get["rows"]
            for counter_name, observation in self._observed
            if counter_name == name
        )

    def require(self, expected: int, *names: str) -> None:
        if sum(counts := [self[name] for name in names]) != expected:
            written = " and ".join(
                f"{count} {name}" for count, name in zip(counts, names)
            )
            raise ReconciliationError(
                f"{expected} rows were to be written, but there were {written}."
            )
