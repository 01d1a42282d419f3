"""Window operations on time series. Input has one row per key and date."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from troyline.domain import EMA_SPAN

# Factor by which EWMA weights decay across one block.
_DECAY_PER_BLOCK = 1e-100


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def forward_fill(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each column with its last non-null value, regardless of age. Leading nulls are preserved."""
    frame = cumulative_frame(date_window(keys))
    return rows.withColumns(
        {name: F.last(name, ignorenulls=True).over(frame) for name in columns}
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add columns lagged by one row. ``columns`` maps each output name to its source, which it may overwrite."""
    window = date_window(keys)
    return rows.withColumns(
        {name: F.lag(source).over(window) for name, source in columns.items()}
    )


def with_prior_range(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``min_range`` and ``max_range``, the minimum and maximum of ``value_col`` over strictly earlier dates."""
    frame = preceding_frame(date_window(keys))
    return rows.withColumns(
        {
            "min_range": F.min(value_col).over(frame),
            "max_range": F.max(value_col).over(frame),
        }
    )


def get_latest_rows(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series, with a zero-based ``row_no`` in ascending date order."""
    series_window = Window.partitionBy(*keys)
    return (
        rows.withColumn(
            "_from_end", F.row_number().over(series_window.orderBy(F.desc("obs_date")))
        )
        .filter(F.col("_from_end") <= count)
        .withColumn("row_no", F.count("*").over(series_window) - F.col("_from_end"))
        .drop("_from_end")
    )


def with_ewma(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    span: float = EMA_SPAN,
) -> DataFrame:
    """Add exponentially weighted moving averages. ``columns`` maps each output name to its source column.

    The value ``i`` rows back has weight ``((span - 1) / (span + 1)) ** i``, and the weights of non-null values are
    normalized to sum to one. A null row decays the weights but leaves the average unchanged.

    The average is a ratio of two cumulative sums whose weights would overflow on a long series. The sums therefore
    restart in blocks, each carrying over the previous block's totals; older values have weights below 1e-100.
    """
    if span < 1:
        raise ValueError(f"span must be at least 1, not {span}")
    decay = (span - 1) / (span + 1)
    block_size = math.ceil(math.log(_DECAY_PER_BLOCK, decay)) if decay else 1
    position = F.col("_position")
    remaining_rows = block_size - 1 - position % block_size
    block_cols = {
        "_block": F.floor(position / block_size),
        "_ends_block": remaining_rows == 0,
        "_weight": (1.0 - decay) * F.pow(decay, remaining_rows),
        "_block_decay": F.lit(decay**block_size),
    }
    weighted = rows.withColumn(
        "_position", F.row_number().over(date_window(keys)) - 1
    ).withColumns(block_cols)

    # All three frames are ordered by block and date, so they share a single sort.
    block_frame = cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy("obs_date")
    )
    series_window = Window.partitionBy(*keys).orderBy("_block", "obs_date")
    prior_frame = preceding_frame(series_window)
    series_frame = cumulative_frame(series_window)

    sums = {}
    for i, source in enumerate(columns.values()):
        sums[f"_total_{i}"] = F.expr(f"sum(coalesce(`{source}` * _weight, 0))").over(
            block_frame
        )
        sums[f"_weight_{i}"] = F.expr(f"sum(if(`{source}` IS NULL, 0, _weight))").over(
            block_frame
        )
    prev_block_sums = {
        f"_old{name}": F.expr(f"last(if(_ends_block, {name}, NULL), true)").over(
            prior_frame
        )
        for name in sums
    }
    means = {
        name: F.expr(
            f"last(if(`{source}` IS NULL, NULL, (_total_{i} + coalesce(_old_total_{i} * _block_decay, 0))"
            f" / (_weight_{i} + coalesce(_old_weight_{i} * _block_decay, 0))), true)"
        ).over(series_frame)
        for i, (name, source) in enumerate(columns.items())
    }
    averaged = (
        weighted.withColumns(sums).withColumns(prev_block_sums).withColumns(means)
    )
    return averaged.drop("_position", *block_cols, *sums, *prev_block_sums)
