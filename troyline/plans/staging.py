"""Incrementally refresh a stored table of daily series, so that cost scales with the batch rather than the history.

The table is partitioned by period. Each write includes a small ``calendar`` index: one row per series, period and
64-day block, with a date bitmap and the last value. Resume dates, affected partitions and run status are all derived
from this index, so a refresh reads and rewrites only the affected partitions. Each refreshed series also gets a
marker row with a null period, so that it isn't seeded again if a refresh rule left it with no rows.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import OBSERVATION_KEYS, SERIES_KEYS
from troyline.functions.daysets import DateBitmapBlocks
from troyline.plans.refresh import RefreshRule, get_delivered_series, may_change
from troyline.plans.requests import held_days, with_fetch_span
from troyline.runtime import repartition_by_size, cached
from troyline.sources.history import deduplicate_by_date
from troyline.sources.periods import Snapshot, to_period
from troyline.sources.store import StoredTable, Version
from troyline.sources.tables import empty

_BLOCK_STATS_SCHEMA = (
    "series_id bigint, period int, block int, days bigint, "
    "first_date date, last_date date, last_value double, has_null boolean"
)

# Maximum number of (series, period) pairs to broadcast, which amounts to a few megabytes.
_MAX_SELECTED = 2**18


@dataclass(frozen=True)
class StagedSeries:
    """The series in ``table`` as of ``version``, with ``value`` naming the main value column.

    A ``listed`` series missing from the table is initialized from ``seed``. Unlisted series remain in storage.
    """

    table: StoredTable
    version: Version | None
    value: str
    listed: DataFrame
    seed: DataFrame

    @cached_property
    def snapshot(self) -> Snapshot:
        """The table snapshot at this version."""
        return Snapshot.of(self.table, self.version)

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar index of the stored rows."""
        spark = self.table.spark
        if self.version is None:
            return empty(spark, _BLOCK_STATS_SCHEMA)
        return spark.read.schema(_BLOCK_STATS_SCHEMA).parquet(
            f"{self.version.folder}/calendar"
        )

    @cached_property
    def seeded_lines(self) -> DataFrame:
        """The seed rows to include in the next write."""
        return self._of_seeded(self.seed)

    def listed_rows(self) -> DataFrame:
        """Return the stored rows of listed series. The calendar usually shows no others, which avoids a join."""
        if (
            self.calendar.select(SERIES_KEYS)
            .distinct()
            .join(self.listed, "series_id", "left_anti")
            .isEmpty()
        ):
            return self.snapshot.read()
        return repartition_by_size(self.snapshot.read(), "series_id").join(
            self.listed.select(SERIES_KEYS).distinct(), "series_id"
        )

    def held_days(self) -> DataFrame:
        """Return the date bitmaps of the stored and seeded series."""
        stored = self.calendar.groupBy("series_id", "block").agg(
            F.bit_or("days").alias("days")
        )
        return stored.union(self._of_seeded(held_days(self.seed)))

    def refresh(
        self,
        rule: RefreshRule,
        responses: DataFrame,
        date_bitmaps: DataFrame,
        as_of: date,
        label: str,
    ) -> Version:
        """Merge ``responses`` into a new table version, deriving resume dates from ``date_bitmaps``."""

        def write_version(folder: str) -> None:
            with cached(
                with_fetch_span(get_delivered_series(responses), date_bitmaps, as_of)
            ) as spans:
                self._write(folder, rule, responses, spans)

        return self.table.write_with(write_version, label)

    def _write(
        self, folder: str, rule: RefreshRule, responses: DataFrame, spans: DataFrame
    ) -> None:
        periods, rows_to_merge, rows_to_copy = self._divided(spans)
        existing = rows_to_merge.unionByName(
            deduplicate_by_date(self.seeded_lines), allowMissingColumns=True
        )
        merged = rule.merge(existing, rule.batch(responses, spans), spans)
        rows = merged.unionByName(rows_to_copy, allowMissingColumns=True)
        affected_snapshot = self.snapshot.only(periods)
        written = self.snapshot.without(affected_snapshot).write_next(
            folder, rows, to_period("obs_date"), OBSERVATION_KEYS
        )
        unchanged_stats = self.calendar.filter(
            F.col("period").isNotNull() & ~F.col("period").isin(periods)
        )
        block_stats = self._calendar_of(written.read()).union(unchanged_stats)
        refresh_markers = (
            self.calendar.filter("period IS NULL")
            .select(SERIES_KEYS)
            .union(spans.select(SERIES_KEYS))
            .distinct()
        )
        block_stats.unionByName(
            refresh_markers, allowMissingColumns=True
        ).write.parquet(f"{folder}/calendar")

    @cached_property
    def _seeded(self) -> DataFrame | None:
        """The listed series missing from the table, or None if a version exists and the seed has none of them."""
        missing_series = self.listed.join(
            self.calendar.select(SERIES_KEYS).distinct(), "series_id", "left_anti"
        )
        if (
            self.version
            and self.seed.select(SERIES_KEYS)
            .distinct()
            .join(missing_series, "series_id", "left_semi")
            .isEmpty()
        ):
            return None
        return missing_series

    def _of_seeded(self, rows: DataFrame) -> DataFrame:
        return (
            rows.limit(0)
            if self._seeded is None
            else rows.join(self._seeded, "series_id", "left_semi")
        )

    def _divided(self, spans: DataFrame) -> tuple[set[int], DataFrame, DataFrame]:
        """Return the periods to rewrite, their rows to merge, and their rows to copy without a shuffle.

        Periods with only a few affected series are split on read using a broadcast join.
        """
        if self.version is None:
            return set(), self.snapshot.read(), self.snapshot.read()
        block_stats = self.calendar.filter("period IS NOT NULL").join(
            spans, "series_id"
        )
        join_keys = ["series_id", "period"]
        affected_keys = (
            block_stats.filter(may_change(F.col("last_date"), F.col("has_null")))
            .select(*join_keys)
            .distinct()
        )
        series_counts = dict(affected_keys.groupBy("period").count().collect())
        sparse_threshold = min(
            _MAX_SELECTED / max(len(series_counts), 1),
            max(series_counts.values(), default=0) / 2,
        )
        sparse_periods = {
            period
            for period, count in series_counts.items()
            if count <= sparse_threshold
        }
        dense_rows = self.snapshot.only(series_counts.keys() - sparse_periods).read()
        sparse_rows = self.snapshot.only(sparse_periods).read()
        if not sparse_periods:
            return set(series_counts), dense_rows, sparse_rows
        sparse_keys = F.broadcast(
            affected_keys.filter(F.col("period").isin(sparse_periods))
        )
        join_sparse_keys = partial(
            sparse_rows.withColumn("period", to_period("obs_date")).join,
            sparse_keys,
            join_keys,
        )
        rows_to_merge, rows_to_copy = [
            join_sparse_keys(how).drop("period") for how in ("left_semi", "left_anti")
        ]
        return set(series_counts), dense_rows.unionByName(rows_to_merge), rows_to_copy

    def _calendar_of(self, rows: DataFrame) -> DataFrame:
        bitmap = DateBitmapBlocks()
        group_keys = [
            "series_id",
            to_period("obs_date").alias("period"),
            bitmap.number("obs_date").alias("block"),
        ]
        return rows.groupBy(*group_keys).agg(
            bitmap.collect_mask("obs_date").alias("days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.max_by(self.value, "obs_date").alias("last_value"),
            F.bool_or(F.isnull(self.value)).alias("has_null"),
        )
