"""Data quality checks, repairs and summaries for stored series.

``lines`` are raw staged rows and may contain duplicate dates. All other inputs have one row per series and date.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.domain import (
    BAR_COLUMNS,
    BARS,
    MIN_HISTORY_DATE,
    HOLDOUT_ROWS,
    OBSERVATION_KEYS,
    SERIES_KEYS,
)
from troyline.functions.dates import is_weekend
from troyline.functions.metrics import is_out_of_range
from troyline.operators.dedupe import is_below_line_threshold
from troyline.operators.skew import with_group_aggregates
from troyline.operators.windows import (
    date_window,
    forward_fill,
    get_latest_rows,
    with_lag,
    with_prior_range,
)
from troyline.runtime import repartition_by_size, repartition_for_parallelism
from troyline.sources.history import History

# Tolerance for rounding error in a stored spread, relative to the price.
_SPREAD_TOLERANCE = 1e-9


def duplicate_flags(lines: DataFrame) -> DataFrame:
    """Flag whether each line has a duplicate date, is kept by deduplication, and has conflicting duplicates.

    Each series is sorted in a single task. To avoid skew, very long ones are instead aggregated by date and joined back.
    """
    value = F.col("obs_value")

    def build_duplicate_stats(per_date: Callable[[Column], Column]) -> list[Column]:
        row_count = per_date(F.count("*"))
        non_null_count = per_date(F.count(value))
        has_conflict = (non_null_count > 0) & (
            (non_null_count < row_count)
            | (per_date(F.min(value)) != per_date(F.max(value)))
        )
        stats = {
            "copies": row_count,
            "last_line": per_date(F.max("line_no")),
            "disagree": has_conflict,
        }
        is_duplicate_key = (
            (row_count > 1)
            & F.col("series_id").isNotNull()
            & F.col("obs_date").isNotNull()
        )
        return [
            F.when(is_duplicate_key, stat).alias(name) for name, stat in stats.items()
        ]

    skewed_ids = (
        lines.filter(~is_below_line_threshold())
        .select(F.col("series_id").alias("long_id"))
        .distinct()
    )
    is_skewed = F.col("series_id") == F.col("long_id")
    regular_lines = repartition_by_size(
        lines.filter(is_below_line_threshold() | F.isnull("series_id")), *SERIES_KEYS
    ).join(skewed_ids, is_skewed, "anti")
    regular_with_stats = regular_lines.select(
        "*",
        *build_duplicate_stats(
            lambda agg: agg.over(Window.partitionBy(*OBSERVATION_KEYS))
        ),
    )
    skewed_lines = lines.join(skewed_ids, is_skewed, "semi")
    is_duplicate = F.col("copies").isNotNull()
    skewed_with_stats = with_group_aggregates(
        skewed_lines,
        OBSERVATION_KEYS,
        build_duplicate_stats(lambda agg: agg),
        is_duplicate,
        "line_no",
        "left",
    )
    return regular_with_stats.unionByName(skewed_with_stats).select(
        "series_id",
        "line_no",
        "obs_date",
        value,
        is_duplicate.alias("is_duplicate"),
        (F.coalesce("last_line", "line_no") == F.col("line_no")).alias("is_kept"),
        F.coalesce("disagree", F.lit(False)).alias("is_conflict"),
    )


def audit_completeness(manifest: DataFrame, history: History, as_of: date) -> DataFrame:
    """Report duplicate rows, missing days, null values and days behind ``as_of`` for each manifest series."""
    first_date = F.min("obs_date")
    last_date = F.max("obs_date")
    counts = (
        history.lines()
        .groupBy("source", *OBSERVATION_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.max_by("obs_value", "line_no").alias("obs_value"),
        )
        .groupBy("source", "series_id")
        .agg(
            F.sum("lines").alias("stored_rows"),
            (F.sum("lines") - F.count("*")).alias("surplus_rows"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            (F.datediff(last_date, first_date) + 1 - F.count("*")).alias(
                "missing_days"
            ),
            F.count_if(F.col("obs_value").isNull()).alias("null_dates"),
        )
    )
    violation_columns = ["surplus_rows", "missing_days", "null_dates"]
    is_valid = (F.greatest(*violation_columns) == 0) & (F.col("days_behind") <= 0)
    return (
        manifest.select(
            "series_id",
            F.when(F.col("kind") == BARS, "bars").otherwise("values").alias("source"),
        )
        .join(counts, ["source", "series_id"], "left")
        .fillna(0, ["stored_rows", *violation_columns])
        .withColumn("days_behind", F.datediff(F.lit(as_of), "last_date"))
        .withColumn("is_sound", F.coalesce(is_valid, F.lit(False)))
        .drop("source")
    )


def find_gaps(values: DataFrame) -> DataFrame:
    """Find date gaps between consecutive non-null values. ``null_days`` counts the null-valued rows in each gap."""
    non_null_rows = values.withColumn(
        "position", F.row_number().over(date_window(SERIES_KEYS))
    ).filter("obs_value IS NOT NULL")
    lag_columns = {
        "date_before": "obs_date",
        "value_before": "obs_value",
        "position_before": "position",
    }
    return (
        with_lag(non_null_rows, SERIES_KEYS, lag_columns)
        .select(
            "series_id",
            F.date_add("date_before", 1).alias("gap_start"),
            F.date_sub("obs_date", 1).alias("gap_end"),
            (F.datediff("obs_date", "date_before") - 1).alias("gap_days"),
            (F.col("position") - F.col("position_before") - 1)
            .cast("bigint")
            .alias("null_days"),
            "value_before",
            F.col("obs_value").alias("value_after"),
        )
        .filter(F.col("gap_days") > 0)
    )


def consolidate_history(history: History, manifest: DataFrame) -> DataFrame:
    """Union bars and values from ``MIN_HISTORY_DATE`` on, tagged by ``origin``. Drop rows whose values are all null."""
    value_columns = ["obs_value", *BAR_COLUMNS]
    bars = history.bars.withColumn("origin", F.lit("bars"))
    values = history.values.withColumn("origin", F.lit("values"))
    return (
        bars.unionByName(values, allowMissingColumns=True)
        .filter(
            (F.col("obs_date") >= MIN_HISTORY_DATE)
            & F.coalesce(*value_columns).isNotNull()
        )
        .join(manifest, "series_id", "left")
        .select("origin", *OBSERVATION_KEYS, "series_name", "kind", *value_columns)
    )


def fill_bar_nulls(bars: DataFrame) -> DataFrame:
    """Forward-fill nulls in each bar column and record the number filled per row in ``filled_cells``."""
    non_null_count: Column = sum(
        F.col(name).isNotNull().cast("int") for name in BAR_COLUMNS
    )
    filled = forward_fill(
        bars.withColumn("own_cells", non_null_count), SERIES_KEYS, BAR_COLUMNS
    )
    return filled.withColumn("filled_cells", non_null_count - F.col("own_cells")).drop(
        "own_cells"
    )


def count_bar_violations(bars: DataFrame) -> DataFrame:
    """Count the bars failing each null or consistency check per series, and report the latest violation date.

    Columns are forward-filled independently, so a filled bar may mix values from different days.
    """
    high = F.col("high_price")
    low = F.col("low_price")
    violations = {
        "incomplete": F.greatest(*[F.isnull(name) for name in BAR_COLUMNS]),
        "high_below_low": high < low,
        "open_outside_range": ~F.col("open_price").between(low, high),
        "close_outside_range": ~F.col("close_price").between(low, high),
        "spread_differs": F.abs(high - low - F.col("high_low"))
        > _SPREAD_TOLERANCE * F.abs(high),
        "negative_volume": F.col("volume") < 0,
    }
    return bars.groupBy("series_id").agg(
        F.count("*").alias("bars"),
        *[
            F.count_if(condition).alias(violation)
            for violation, condition in violations.items()
        ],
        F.max(F.when(F.greatest(*violations.values()), F.col("obs_date"))).alias(
            "last_fault_date"
        ),
    )


def get_latest_weekday_bars(bars: DataFrame, count: int = HOLDOUT_ROWS) -> DataFrame:
    """Return the latest ``count`` weekday bars with a non-null opening price for each series."""
    weekday_bars = bars.filter(
        ~is_weekend("obs_date") & F.col("open_price").isNotNull()
    )
    return get_latest_rows(weekday_bars, SERIES_KEYS, count).select(
        *OBSERVATION_KEYS, "row_no", *BAR_COLUMNS
    )


def flag_out_of_range(values: DataFrame) -> DataFrame:
    """Add the previous value and the range of all prior values, and flag values not strictly inside that range."""
    with_range = with_prior_range(
        with_lag(values, SERIES_KEYS, {"previous_value": "obs_value"}),
        SERIES_KEYS,
        "obs_value",
    )
    return with_range.withColumn(
        "outside_range",
        is_out_of_range(F.col("obs_value"), F.col("min_range"), F.col("max_range")),
    )


def compute_ewma_span_errors(
    values: DataFrame, spans: Sequence[int] = (5, 10, 30, 60, 120)
) -> DataFrame:
    """Compute the RMSE of the EWMA as a one-step-ahead forecast of weekday values, per series and span.

    The EWMA matches ``with_ewma``. Only totals are needed here, so each series is sorted once into an array and
    aggregated per span, instead of duplicating its rows for every span and applying window functions.
    """
    decay = (F.col("span") - 1) / (F.col("span") + 1)

    def update_state(state: Column, observation: Column) -> Column:
        residual = observation["obs_value"] - state["mean"]
        weight = state["weight"] * decay
        error = F.when(~observation["is_weekend"], residual)
        return F.struct(
            F.coalesce(
                state["mean"] + residual / (weight + 1),
                state["mean"],
                observation["obs_value"],
            ).alias("mean"),
            (weight + observation["obs_value"].isNotNull().cast("int")).alias("weight"),
            (state["squares"] + F.coalesce(error * error, F.lit(0.0))).alias("squares"),
            (state["scored_rows"] + error.isNotNull().cast("int")).alias("scored_rows"),
        )

    initial_state = F.expr(
        "struct(double(NULL) AS mean, 0D AS weight, 0D AS squares, 0L AS scored_rows)"
    )
    observations = F.collect_list(
        F.struct("obs_date", is_weekend("obs_date").alias("is_weekend"), "obs_value")
    )
    return (
        repartition_for_parallelism(values, "series_id")
        .groupBy("series_id")
        .agg(F.sort_array(observations).alias("days"))
        .withColumn("span", F.explode(F.lit(list(spans))))
        .select(
            "series_id",
            "span",
            F.inline(F.array(F.aggregate("days", initial_state, update_state))),
        )
        .filter(F.col("scored_rows") > 0)
        .select(
            "series_id",
            "span",
            "scored_rows",
            F.sqrt(F.col("squares") / F.col("scored_rows")).alias("rmse"),
        )
    )
