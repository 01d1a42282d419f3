"""Run streaming queries and write their micro-batches exactly once."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.operators.dedupe import keep_last
from troyline.runtime import (
    repartition_by_size,
    session_setting,
    get_target_parallelism,
)
from troyline.sources.periods import Snapshot, to_period, collect_periods
from troyline.sources.store import Store, Version


def process_micro_batches(
    stream: DataFrame,
    store: Store,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass each available micro-batch to ``handler``, checkpointing under the storage root.

    After a restart, the last batch may be replayed with the same batch ID.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    # Streaming shuffle partitions are never coalesced, and each keeps its own state store files.
    with session_setting(
        store.spark, "spark.sql.shuffle.partitions", get_target_parallelism(store.spark)
    ):
        query = writer.start(checkpointLocation=f"{store.root}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


class UpsertTable:
    """A merge-on-read table with one row per key, where each micro-batch appends only its own rows.

    Reads keep each key's last row by ``order``, by default the one from the latest batch. To keep reads fast, the
    log is compacted into ``<name>_merged`` every ``merge_every`` batches. If the key includes ``obs_date``,
    compaction rewrites only the affected periods. Writes are idempotent: a replayed batch is ignored.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = ("batch_no",),
        merge_every: int = 16,
    ) -> None:
        self.name = name
        self._log = store.table(name, f"{schema}, batch_no bigint")
        self._merged = store.table(f"{name}_merged", self._log.schema)
        self._period = to_period("obs_date") if "obs_date" in keys else F.lit(0)
        self._keys = list(keys)
        self._order = order
        self._merge_every = merge_every

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, which must have one row per key, and return its rows as stored."""
        snapshot, pending_batches = self._parts()
        if len(pending_batches) >= self._merge_every:
            self._merge(snapshot, pending_batches)
        version = self._log.append(
            rows.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
            f"batch-{batch_id}",
        )
        return self._log.read_versions([version]).drop("batch_no")

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self._log.latest(f"batch-{batch_id}") is not None

    def insert_new(self, rows: DataFrame, batch_id: int) -> None:
        """Insert only rows whose key is not in the table yet, so that each key is written once."""
        self.upsert(
            rows.join(self._in_range_of(rows, self._keys[0]), self._keys, "left_anti"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = self.all_versions()
        series_keys = [key for key in self._keys if key != "obs_date"]
        if series_keys and series_keys != self._keys and len(self._log.versions()) > 1:
            # Each day has only a few versions, and shuffle data compresses far better when partitioned by series.
            versions = repartition_by_size(versions, *series_keys)
        return self._current(versions)

    def read_matching(self, batch_df: DataFrame, *columns: str) -> DataFrame:
        """Return the latest rows that match ``batch_df`` on ``columns``, which must be constant for each key.

        Only matching rows are deduplicated. A range filter on the first column skips files from other days or runs.
        """
        in_range = self._in_range_of(batch_df, columns[0])
        return self._current(
            in_range.join(
                batch_df.select(*columns).distinct(), list(columns), "left_semi"
            )
        )

    def all_versions(self) -> DataFrame:
        """Return current rows and up to ``merge_every`` older versions each, with ``batch_no``. Does not shuffle."""
        snapshot, pending_batches = self._parts()
        return snapshot.read().union(self._log.read_versions(pending_batches))

    def _in_range_of(self, rows: DataFrame, column: str) -> DataFrame:
        return self.all_versions().filter(
            F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return (
            keep_last(rows, self._keys, self._order)
            if len(self._log.versions()) > 1
            else rows
        ).drop("batch_no")

    def _parts(self) -> tuple[Snapshot, list[Version]]:
        """Return the compacted snapshot and later batches. A compaction's label is the last log version it covers."""
        compaction = self._merged.latest()
        pending_batches = [
            version
            for version in self._log.versions()
            if not compaction or version.number > int(compaction.label)
        ]
        return Snapshot.of(self._merged, compaction), pending_batches

    def _merge(self, snapshot: Snapshot, pending_batches: Sequence[Version]) -> None:
        updates = self._log.read_versions(pending_batches)
        affected = snapshot.only(collect_periods(updates, self._period))
        rows = keep_last(affected.read().union(updates), self._keys, self._order)
        write = partial(
            snapshot.without(affected).write_next,
            rows=rows,
            period=self._period,
            order=self._keys,
        )
        self._merged.write_with(write, str(pending_batches[-1].number))
