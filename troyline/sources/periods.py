"""Incremental writes to long-history tables where only recent partitions change.

Tables are partitioned by period (calendar year). Each version stores only the partitions it replaces or appends
to, and its metadata references the remaining partition folders from earlier versions. Those folders must not be
expired while the latest version's metadata references them.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.domain import MIN_HISTORY_DATE
from troyline.sources.store import StoredTable, Version
from troyline.sources.tables import empty


def to_period(date_col: Column | str) -> Column:
    """Return a date's year. The few dates in years before ``MIN_HISTORY_DATE`` share one period."""
    return F.greatest(F.year(date_col), F.lit(MIN_HISTORY_DATE.year - 1))


def collect_periods(rows: DataFrame, period: Column | str) -> set[int]:
    """Collect the distinct periods in ``rows`` to the driver. Periods are years, so the result is small."""
    return {year for (year,) in rows.select(period).distinct().collect()}


@dataclass(frozen=True)
class Snapshot:
    """A table's state at one version, as a list of partition folders relative to the table path."""

    table: StoredTable
    folders: Sequence[str]

    @classmethod
    def of(cls, table: StoredTable, version: Version | None) -> "Snapshot":
        """Load the snapshot at ``version``, or an empty snapshot if it is None."""
        return cls(table, table.read_note(version) if version else [])

    def read(self) -> DataFrame:
        """Read the snapshot's rows."""
        spark = self.table.spark
        paths = [f"{self.table.path}/{folder}" for folder in self.folders]
        return (
            spark.read.schema(self.table.schema).parquet(*paths)
            if paths
            else empty(spark, self.table.schema)
        )

    def only(self, periods: Collection[int]) -> "Snapshot":
        """Return a snapshot pruned to the partitions in ``periods``."""
        return Snapshot(
            self.table,
            [folder for folder in self.folders if _period(folder) in periods],
        )

    def without(self, other: "Snapshot") -> "Snapshot":
        """Return a snapshot excluding the partition folders in ``other``."""
        return Snapshot(
            self.table,
            [folder for folder in self.folders if folder not in other.folders],
        )

    def write_next(
        self, folder: str, rows: DataFrame, period: Column, order: Sequence[str]
    ) -> "Snapshot":
        """Write a version to ``folder`` that appends ``rows`` to this snapshot, and return only the new partitions."""
        sorted_rows = rows.withColumn("period", period).sortWithinPartitions(
            "period", *order
        )
        sorted_rows.write.partitionBy("period").parquet(f"{folder}/rows")
        new_folders = [
            f"{folder.rpartition('/')[2]}/rows/{name}"
            for name in self.table.subfolders(f"{folder}/rows")
        ]
        self.table.write_note(folder, [*self.folders, *new_folders])
        return Snapshot(self.table, new_folders)


def _period(folder: str) -> int:
    return int(folder.rpartition("=")[2])
