"""Maintain one summary row per series from a stream of typed deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troyline.domain import EMA_SPAN, OBSERVATION_KEYS, SERIES_KEYS
from troyline.functions.dates import month_start
from troyline.operators.dedupe import keep_last
from troyline.plans.deliveries import DELIVERY_SCHEMA, RECENCY, valued
from troyline.sources.store import Store
from troyline.streaming.sinks import UpsertTable, process_micro_batches

# Aggregates a date range of a series. weighted_sum weights the value at last_date - i by (1 - decay) * decay ** i.
_SEGMENT_SCHEMA = (
    "series_id bigint, first_date date, last_date date, last_value double, weighted_sum double, "
    "min_range double, max_range double"
)


def run_current_values(
    store: Store, deliveries: DataFrame, manifest: DataFrame, as_of: date
) -> DataFrame:
    """Maintain each series' latest value up to ``as_of``, flagged as stale when older than the series' lookback.

    The state is one delivery per series, so it is kept in a streaming aggregation. Future-dated deliveries are
    keyed separately by date and take effect once a run's ``as_of`` reaches that date.
    """
    keys = ["series_id", "waits_until"]
    order = ["obs_date", *RECENCY]
    current_table = UpsertTable(
        store, "current_values", f"{DELIVERY_SCHEMA}, waits_until date", keys
    )
    is_effective = F.col("obs_date") <= as_of
    latest = keep_last(
        valued(deliveries).withColumn(
            "waits_until", F.when(~is_effective, F.col("obs_date"))
        ),
        keys,
        order,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if current_table.holds(batch_id):
            # The state store only advances when the batch is evaluated, so force evaluation of a replayed batch.
            batch_df.write.format("noop").mode("append").save()
        current_table.upsert(batch_df, batch_id)

    process_micro_batches(latest, store, process_batch, mode="update")
    return (
        keep_last(current_table.read().filter(is_effective), SERIES_KEYS, order)
        .join(manifest, "series_id", "left")
        .withColumn("age_days", F.datediff(F.lit(as_of), "obs_date"))
        .withColumn("is_stale", F.col("age_days") > F.col("lookback_rows"))
        .select(*OBSERVATION_KEYS, "obs_value", "fetched_at", "age_days", "is_stale")
    )


def run_averages_and_ranges(
    store: Store, deliveries: DataFrame, span: int = EMA_SPAN
) -> DataFrame:
    """Maintain each series' exponential moving average over its forward-filled days, and its current min and max.

    A revision can retract a min or max, so running aggregates are not used. Each batch recomputes the affected
    months from their values, then rolls up the monthly aggregates for each affected series.
    """
    decay = (span - 1) / (span + 1)
    month_keys = ["month_start", "series_id"]
    values_table = UpsertTable(
        store,
        "values",
        f"{DELIVERY_SCHEMA}, month_start date",
        OBSERVATION_KEYS,
        RECENCY,
    )
    monthly_table = UpsertTable(
        store, "months", f"{_SEGMENT_SCHEMA}, month_start date", month_keys
    )
    summary_table = UpsertTable(store, "summaries", _SEGMENT_SCHEMA, SERIES_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = keep_last(batch_df, OBSERVATION_KEYS, RECENCY).withColumn(
            "month_start", month_start("obs_date")
        )
        daily_segments = _build_daily_segments(
            values_table.read_matching(
                values_table.upsert(latest, batch_id), *month_keys
            ),
            decay,
        )
        updated = monthly_table.upsert(
            _merge_segments(daily_segments, month_keys, decay), batch_id
        )
        summary_table.upsert(
            _merge_segments(
                monthly_table.read_matching(updated, "series_id"), SERIES_KEYS, decay
            ),
            batch_id,
        )

    process_micro_batches(valued(deliveries), store, process_batch)
    ema = F.col("weighted_sum") / (
        1 - F.pow(decay, F.datediff("last_date", "first_date") + 1)
    )
    columns = [
        "series_id",
        "first_date",
        "last_date",
        ema.alias(f"ema_{span}"),
        "min_range",
        "max_range",
    ]
    return summary_table.read().select(*columns)


def _build_daily_segments(values: DataFrame, decay: float) -> DataFrame:
    obs_date = F.col("obs_date")
    value = F.col("obs_value")
    return values.withColumns(
        {
            "first_date": obs_date,
            "last_date": obs_date,
            "last_value": value,
            "weighted_sum": (1 - decay) * value,
            "min_range": value,
            "max_range": value,
        }
    )


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], decay: float
) -> DataFrame:
    """Merge each group's segments into one, forward-filling gaps with the preceding segment's last value.

    The weights of the gap days form a geometric series, so those rows are never materialized.
    """
    group_end = F.max("last_date").over(Window.partitionBy(*keys))
    next_start = F.lead("first_date").over(
        Window.partitionBy(*keys).orderBy("first_date")
    )
    segment_weight = F.pow(decay, F.datediff(group_end, "last_date"))
    gap_weight = F.coalesce(
        F.pow(decay, F.datediff(group_end, next_start) + 1) - segment_weight, F.lit(0.0)
    )
    return (
        segments.withColumn(
            "share",
            segment_weight * F.col("weighted_sum") + gap_weight * F.col("last_value"),
        )
        .groupBy(*keys)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max_by("last_value", "last_date").alias("last_value"),
            F.sum("share").alias("weighted_sum"),
            F.min("min_range").alias("min_range"),
            F.max("max_range").alias("max_range"),
        )
    )
