"""Rules for refreshing each kind of stored series from validated responses.

A series without a usable response passes through unchanged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.domain import (
    BAR_COLUMNS,
    BARS,
    MIN_HISTORY_DATE,
    INDICATOR,
    OBSERVATIONS,
    OBSERVATION_KEYS,
    SERIES_KEYS,
    TARGET,
)
from troyline.operators.calendars import join_calendar
from troyline.operators.dedupe import keep_last
from troyline.operators.merge import upsert_cells
from troyline.operators.windows import forward_fill
from troyline.sources.payloads import (
    RECENCY_COLUMNS,
    is_usable,
    get_latest_entries,
    parse_entries,
)


class RefreshRule(NamedTuple):
    """``batch`` builds daily rows from responses and per-series date spans; ``merge`` merges them into stored rows.

    ``merge`` also takes the output of ``get_delivered_series``. Stored columns absent from the batch are kept by date.
    """

    batch: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def get_delivered_series(responses: DataFrame) -> DataFrame:
    """Return the series that have a usable response, with their settings and ``first_entry`` date."""
    series = responses.filter(is_usable()).groupBy(
        "series_id", "kind", "lookback_rows", "drop_leading_nulls"
    )
    return series.agg(F.min(F.get("entries", 0)["obs_date"]).alias("first_entry"))


def may_change(last_date: Column, has_null: Column) -> Column:
    """Return whether a refresh may change a stored date range. Requires the delivered series' span and settings."""
    needs_cleanup = (F.col("kind") == BARS) & (
        (last_date < MIN_HISTORY_DATE) | (F.col("drop_leading_nulls") & has_null)
    )
    return (
        (last_date >= F.least("first_entry", "start_date"))
        | needs_cleanup
        | (F.col("kind") == INDICATOR)
    )


def _build_bar_batch(responses: DataFrame, spans: DataFrame) -> DataFrame:
    """Build daily bars. The spread is computed first, then forward-filled like any other column."""
    return _forward_fill_daily(
        get_latest_entries(responses, *BAR_COLUMNS), spans, BAR_COLUMNS
    )


def _merge_bars(stored: DataFrame, batch: DataFrame, series: DataFrame) -> DataFrame:
    """Upsert bars. The ``MIN_HISTORY_DATE`` cutoff is applied last so an earlier bar can fill the first days after it."""
    drop_leading_nulls = F.col("drop_leading_nulls")
    should_drop = (F.col("obs_date") < MIN_HISTORY_DATE) | (
        drop_leading_nulls & F.col("open_price").isNull()
    )
    return (
        upsert_cells(stored, batch, SERIES_KEYS)
        .join(series.select("series_id", drop_leading_nulls), "series_id", "left")
        .filter(drop_leading_nulls.isNull() | ~should_drop)
        .drop("drop_leading_nulls")
    )


def _build_value_batch(responses: DataFrame, spans: DataFrame) -> DataFrame:
    """Build daily rows for any mix of observation and target series.

    Observations before ``MIN_HISTORY_DATE`` are dropped prior to forward-filling. A target series keeps its full
    history, but has no rows before its first price.
    """
    is_target = F.col("kind") == TARGET
    entries = get_latest_entries(responses, "kind", "obs_value").filter(
        is_target | (F.col("obs_date") >= MIN_HISTORY_DATE)
    )
    batch = _forward_fill_daily(
        entries, spans, ["obs_value"], keys=["series_id", "kind"]
    )
    return batch.filter(~is_target | F.col("obs_value").isNotNull()).drop("kind")


def _merge_values(stored: DataFrame, batch: DataFrame, series: DataFrame) -> DataFrame:
    """Upsert values. Nulls never overwrite stored values, because a fetch may start on a non-trading day."""
    return upsert_cells(stored, batch, SERIES_KEYS)


def _build_indicator_batch(responses: DataFrame, spans: DataFrame) -> DataFrame:
    """Build daily rows from each indicator's latest usable response, forward-filled from ``MIN_HISTORY_DATE`` on."""
    usable = responses.filter(is_usable()).select(
        "series_id", *RECENCY_COLUMNS, "kind", "entries"
    )
    entries = parse_entries(keep_last(usable, ["series_id"], RECENCY_COLUMNS)).filter(
        F.col("obs_date") >= MIN_HISTORY_DATE
    )
    return _forward_fill_daily(entries, spans, ["obs_value"])


def _overwrite_series(
    stored: DataFrame, batch: DataFrame, series: DataFrame
) -> DataFrame:
    if extra_columns := [name for name in stored.columns if name not in batch.columns]:
        batch = batch.join(
            stored.select(*OBSERVATION_KEYS, *extra_columns), OBSERVATION_KEYS, "left"
        )
    return stored.join(series, "series_id", "left_anti").unionByName(batch)


REFRESH_RULES = {
    BARS: RefreshRule(_build_bar_batch, _merge_bars),
    TARGET: RefreshRule(_build_value_batch, _merge_values),
    OBSERVATIONS: RefreshRule(_build_value_batch, _merge_values),
    INDICATOR: RefreshRule(_build_indicator_batch, _overwrite_series),
}


def _forward_fill_daily(
    entries: DataFrame,
    spans: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    daily_rows = join_calendar(entries.select(*keys, "obs_date", *columns), spans, keys)
    return forward_fill(daily_rows, keys, columns)
