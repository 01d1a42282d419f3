"""Incrementally update the forward-filled daily series from a stream of typed deliveries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import OBSERVATION_KEYS, SERIES_KEYS
from troyline.operators.calendars import expand_to_daily
from troyline.operators.dedupe import keep_last
from troyline.operators.windows import forward_fill
from troyline.plans.deliveries import DELIVERY_SCHEMA, RECENCY, dated
from troyline.runtime import cached, run_concurrently
from troyline.sources.history import VALUES_SCHEMA
from troyline.sources.store import Store
from troyline.streaming.sinks import UpsertTable, process_micro_batches

# Writes outside the stream only add days, and use negative batch IDs so that any micro-batch can overwrite their rows.
_SEED_BATCH_ID = -1


def run_incremental_refresh(
    store: Store, deliveries: DataFrame, seed: DataFrame, as_of: date
) -> DataFrame:
    """Maintain one row per series and day, from the series' first date through its last, capped at ``as_of``.

    The table is initialized from the forward-filled ``seed``. The latest delivery for a date overwrites its value,
    even with null, and ``is_filled`` flags forward-filled values. A batch recomputes each affected series only from
    its earliest affected date. Future-dated values are deferred until a run's ``as_of`` reaches them.
    """
    deliveries_table = UpsertTable(
        store, "delivered_values", DELIVERY_SCHEMA, OBSERVATION_KEYS, RECENCY
    )
    daily_table = UpsertTable(
        store, "daily_values", f"{VALUES_SCHEMA}, is_filled boolean", OBSERVATION_KEYS
    )
    last_dates_table = UpsertTable(
        store,
        "last_days",
        "series_id bigint, last_stored date",
        SERIES_KEYS,
        ["last_stored"],
    )

    def upsert_daily_values(rows: DataFrame, batch_id: int) -> None:
        upserted = daily_table.upsert(_forward_fill_days(rows, as_of), batch_id)
        last_dates_table.upsert(
            upserted.groupBy("series_id").agg(F.max("obs_date").alias("last_stored")),
            batch_id,
        )

    def recompute_series(updates: DataFrame, batch_id: int) -> None:
        with cached(_find_anchor_days(updates, last_dates_table.read())) as anchors:
            upsert_daily_values(
                get_days_to_recompute(
                    daily_table.all_versions(), deliveries_table.all_versions(), anchors
                ),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        recompute_series(
            deliveries_table.upsert(
                keep_last(batch_df, OBSERVATION_KEYS, RECENCY), batch_id
            ),
            batch_id,
        )

    if last_dates_table.holds(_SEED_BATCH_ID) and deliveries_table.holds(
        _SEED_BATCH_ID
    ):
        recompute_series(
            _get_pending_points(
                deliveries_table.all_versions(), last_dates_table.read()
            ),
            _SEED_BATCH_ID - as_of.toordinal(),
        )
    else:
        # Store future-dated seed rows as deliveries with null recency columns, so any real delivery supersedes them.
        null_recency = {
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
            "obs_id": F.lit(None).cast("bigint"),
        }
        run_concurrently(
            store.spark,
            partial(
                upsert_daily_values,
                seed.withColumn("is_filled", F.lit(False)),
                _SEED_BATCH_ID,
            ),
            partial(
                deliveries_table.upsert,
                seed.filter(F.col("obs_date") > as_of).withColumns(null_recency),
                _SEED_BATCH_ID,
            ),
        )
    process_micro_batches(dated(deliveries), store, process_batch)
    return daily_table.read()


def _get_pending_points(deliveries: DataFrame, last_dates: DataFrame) -> DataFrame:
    """Return the keys of deliveries dated after their series' last stored date, or whose series has none."""
    joined = deliveries.join(last_dates, "series_id", "left")
    return joined.filter("last_stored IS NULL OR obs_date > last_stored").select(
        *OBSERVATION_KEYS
    )


def _find_anchor_days(updates: DataFrame, last_dates: DataFrame) -> DataFrame:
    """Return each series' anchor: the last stored date unaffected by ``updates``."""
    last_unaffected = updates.groupBy("series_id").agg(
        F.date_sub(F.min("obs_date"), 1).alias("last_untouched")
    )
    anchor = F.least("last_untouched", "last_stored")
    return last_unaffected.join(last_dates, "series_id", "left").select(
        "series_id", anchor.alias("anchor")
    )


def get_days_to_recompute(
    daily_values: DataFrame, deliveries: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return the forward-fill input: each anchor row unchanged, then later observed values overridden by deliveries.

    A filter on the earliest anchor is pushed down to the scans, so they skip older periods and batches.
    """
    min_anchor = anchors.agg(F.unix_date(F.min("anchor"))).first()[0]
    is_anchor = F.col("obs_date") == F.col("anchor")
    overrides = deliveries.withColumns(
        {"is_filled": F.lit(False), "is_delivery": F.lit(True)}
    )
    versions = (
        overrides.unionByName(
            daily_values.withColumn("is_delivery", F.lit(False)),
            allowMissingColumns=True,
        )
        .filter(F.col("obs_date") >= F.date_from_unix_date(F.lit(min_anchor)))
        .join(anchors, "series_id")
        .filter(
            (F.col("obs_date") > F.col("anchor")) | (is_anchor & ~F.col("is_delivery"))
        )
        # Each day has only a few versions, so deduplication and forward fill can share one shuffle by series.
        .repartition("series_id")
    )
    latest = keep_last(
        versions, OBSERVATION_KEYS, ["is_delivery", *RECENCY, "batch_no"]
    )
    value = F.when(is_anchor | ~F.col("is_filled"), F.col("obs_value"))
    return latest.select(*OBSERVATION_KEYS, value.alias("obs_value"), "is_filled")


def _forward_fill_days(rows: DataFrame, as_of: date) -> DataFrame:
    is_observed = F.col("obs_value").isNotNull() & ~F.col("is_filled")
    tagged = rows.withColumn("own_date", F.when(is_observed, F.col("obs_date")))
    daily_values = expand_to_daily(
        forward_fill(tagged, SERIES_KEYS, ["obs_value"]),
        SERIES_KEYS,
        as_of,
        extend_last=False,
    )
    is_filled = F.col("obs_value").isNotNull() & ~F.col("own_date").eqNullSafe(
        F.col("obs_date")
    )
    return daily_values.select(
        *OBSERVATION_KEYS, "obs_value", is_filled.alias("is_filled")
    )
