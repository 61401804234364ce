"""Storage layout of a deployment."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from ledgerwatch.sinks.clustered import BucketedLedger
from ledgerwatch.sinks.tables import METADATA_FILE, ArchiveTable, Table
from ledgerwatch.storage import Location, create_scratch_folder


class Warehouse:
    """The root folder for a deployment's tables, streaming checkpoints and exports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.exports = self.root / "exports"
        self.checkpoints = self.root / "checkpoints"
        self.reports = self.root / "reports"
        self.manifests = self.root / "_manifests"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def table(self, name: str, partition_by: Sequence[str] = ("table_date",)) -> Table:
        return Table(self.root / name, partition_by)

    def clustered(self, name: str, buckets: int) -> Table:
        return BucketedLedger(self.root / name, buckets)

    def existing_table(self, name: str) -> Table:
        """Open an existing table using the layout recorded in its metadata."""
        metadata_file = self.root / name / METADATA_FILE
        if not metadata_file.exists():
            raise ValueError(f"There is no table {name} in {self.root.path}.")
        metadata = json.loads(metadata_file.read_text())
        if metadata.get("buckets"):
            return self.clustered(name, metadata["buckets"])
        return _get_table_class(name)(self.root / name, metadata["partition_by"])

    def by_site(
        self, name: str, partition_by: Sequence[str] = ("table_date",)
    ) -> Table:
        """Return a table with one batch per site in each partition. A table already partitioned by site stays so."""
        table = _get_table_class(name)(
            self.root / name, partition_by, batch_by=["site"]
        )
        if (
            table.exists()
            and "site" in (stored_table := self.existing_table(name)).partition_by
        ):
            return stored_table
        return table

    def table_names(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield the names of all stored tables."""
        for child in (self.root / prefix).visible_names():
            folder = self.root / (name := prefix + child)
            if "." not in child and folder not in (
                self.exports,
                self.checkpoints,
                self.reports,
            ):
                yield from (
                    [name]
                    if (folder / METADATA_FILE).exists()
                    else self.table_names(f"{name}/")
                )

    def archive(
        self, name: str, partition_by: Sequence[str] = ("table_date",)
    ) -> Table:
        return ArchiveTable(self.root / "archive" / name, partition_by)


def _get_table_class(name: str) -> type[Table]:
    return ArchiveTable if name.startswith("archive/") else Table
