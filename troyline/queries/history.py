"""Data quality checks and running statistics for the stored daily series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.domain import TARGET
from troyline.operators.windows import with_ewma
from troyline.plans import history_reports
from troyline.queries.inputs import STAGED_THROUGH, read, get_store, load_history
from troyline.sources.history import deduplicate_by_date


def mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate dates in the staged values, the rows kept by deduplication, and conflicting duplicates."""
    return history_reports.duplicate_flags(read(spark, folder, "staged_values"))


def audit_history(
    spark: SparkSession, folder: str, as_of: date = STAGED_THROUGH
) -> DataFrame:
    """Report each series' duplicate rows, missing dates, null values and days behind ``as_of``."""
    return history_reports.audit_completeness(
        read(spark, folder, "series_manifest"), load_history(spark, folder), as_of
    )


def audit_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete or inconsistent bars per series, such as those with an open above the high."""
    return history_reports.count_bar_violations(load_history(spark, folder).bars)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps within the stored value series as date ranges to backfill."""
    return history_reports.find_gaps(load_history(spark, folder).values)


def consolidate_staging(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Union the deduplicated price and value series into one table, tagged by origin, and save it."""
    df = history_reports.consolidate_history(
        load_history(spark, folder), read(spark, folder, "series_manifest")
    )
    return get_store(spark, root, "consolidation").save("consolidated", df)


def forward_fill_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill nulls in the stored bars with each column's last non-null value."""
    return history_reports.fill_bar_nulls(load_history(spark, folder).bars)


def latest_weekday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's latest weekday bars, limited to the holdout size."""
    return history_reports.get_latest_weekday_bars(load_history(spark, folder).bars)


def ewma_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Add the per-series 30-day exponentially weighted moving average (EWMA) to each stored value."""
    return with_ewma(
        load_history(spark, folder).values,
        ["series_id"],
        {"ema_30": "obs_value"},
        span=30,
    )


def prior_range(spark: SparkSession, folder: str) -> DataFrame:
    """Add the range of all prior values to each stored value and flag rows where a model would extrapolate."""
    return history_reports.flag_out_of_range(load_history(spark, folder).values)


def ema_span_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest five EWMA spans as forecasts of each target's next weekday price."""
    targets = read(spark, folder, "series_manifest").filter(F.col("kind") == TARGET)
    target_values = load_history(spark, folder).value_lines.join(
        targets, "series_id", "left_semi"
    )
    return history_reports.compute_ewma_span_errors(deduplicate_by_date(target_values))
