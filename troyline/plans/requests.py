"""Plan the fetch request for each series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troyline.domain import BARS, MIN_HISTORY_DATE, INDICATOR, OBSERVATIONS, TARGET
from troyline.functions.daysets import DateBitmapBlocks
from troyline.operators.windows import cumulative_frame


def held_days(history: DataFrame) -> DataFrame:
    """Return each series' stored dates as one ``days`` bitmap per ``block``."""
    bitmap = DateBitmapBlocks()
    blocks = history.groupBy("series_id", bitmap.number("obs_date").alias("block"))
    return blocks.agg(bitmap.collect_mask("obs_date").alias("days"))


def with_fetch_span(
    series: DataFrame, date_bitmaps: DataFrame, as_of: date
) -> DataFrame:
    """Add the refresh range, ``start_date`` through ``end_date``, to manifest rows using ``held_days`` bitmaps.

    Providers revise recent values, so a refresh starts at ``resume_date``, the ``lookback_rows``-th most recent
    stored date. Indicators and series without a resume date start at ``MIN_HISTORY_DATE``.
    """
    bitmap = DateBitmapBlocks()
    newest_first = Window.partitionBy("series_id").orderBy(F.desc("block"))
    covers_lookback = F.col("lookback_rows").between(1, F.col("dates_from_here"))
    # The resume date is in the latest block whose cumulative date count covers the lookback.
    resume_block = F.when(covers_lookback, F.col("block"))
    position = F.max_by(
        F.col("dates_from_here") - F.col("lookback_rows"), resume_block
    ).cast("int")
    offset = F.get(bitmap.offsets_in(F.max_by("days", resume_block)), position)
    start_date = F.coalesce(
        F.when(F.col("kind") != INDICATOR, F.col("resume_date")),
        F.lit(MIN_HISTORY_DATE),
    )
    return (
        date_bitmaps.withColumn(
            "dates_from_here",
            F.sum(F.bit_count("days")).over(cumulative_frame(newest_first)),
        )
        .join(series, "series_id", "right")
        .groupBy(*series.columns)
        .agg(
            F.coalesce(F.max("dates_from_here"), F.lit(0)).alias("stored_dates"),
            bitmap.date_at(F.max(resume_block), offset).alias("resume_date"),
        )
        .withColumns({"start_date": start_date, "end_date": F.lit(as_of)})
    )


def plan_requests(series: DataFrame, date_bitmaps: DataFrame, as_of: date) -> DataFrame:
    """Build one request per series, using the narrowest ``fetch_mode`` its provider allows."""
    kind = F.col("kind")
    mode = (
        F.when(kind == OBSERVATIONS, "range")
        .when(~kind.isin(BARS, TARGET), "all")
        .when(F.col("resume_date").isNotNull(), "compact")
        .otherwise("full")
    )
    return with_fetch_span(series, date_bitmaps, as_of).select(
        "series_id",
        "provider",
        "symbol",
        "stored_dates",
        "start_date",
        "end_date",
        mode.alias("fetch_mode"),
    )
