"""Resample sparse time series to a daily calendar. Input has one row per key and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.functions.dates import date_range
from troyline.operators.windows import date_window
from troyline.runtime import repartition_for_parallelism


def join_calendar(
    rows: DataFrame, date_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a null-valued row for each missing day in a series' date range. Rows outside the range are kept.

    ``date_ranges`` has one row per series, with ``start_date`` and ``end_date``. The full outer join is implemented
    as a union, so its single shuffle partitions by series and can be reused by downstream windows.
    """
    calendar = date_ranges.select(
        *keys,
        F.explode(date_range(F.col("start_date"), F.col("end_date"))).alias("obs_date")
    )
    agg_exprs = [
        F.max(name).alias(name) for name in rows.columns if name not in calendar.columns
    ]
    return (
        repartition_for_parallelism(
            rows.unionByName(calendar, allowMissingColumns=True), *keys
        )
        .groupBy(*calendar.columns)
        .agg(*agg_exprs)
    )


def expand_to_daily(
    rows: DataFrame,
    keys: Sequence[str],
    end: date,
    start: date | None = None,
    extend_last: bool = True,
) -> DataFrame:
    """Repeat each row for every day until the series' next row, between ``start`` and ``end``.

    Equivalent to a backward as-of join with the calendar, but needs no join. The last row extends through ``end``,
    or covers only its own date if ``extend_last`` is false. A row dated before ``start`` still covers later days.
    """
    next_date = F.lead("obs_date").over(date_window(keys))
    valid_to = F.coalesce(
        F.date_sub(next_date, 1), F.lit(end) if extend_last else F.col("obs_date")
    )
    valid_from = (
        F.col("obs_date") if start is None else F.greatest("obs_date", F.lit(start))
    )
    return (
        rows.withColumn("_until", F.least(valid_to, F.lit(end)))
        .withColumn("obs_date", F.explode(date_range(valid_from, F.col("_until"))))
        .drop("_until")
    )
