"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.runtime import repartition_by_size

# Number of lines per key that a single task may sort, equivalent to 179 years of daily data.
_LINE_NO_THRESHOLD = 2**16


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the entire last row by ``order`` for each key, preserving nulls.

    Rows that tie on ``order`` must be exact duplicates. Uses an aggregation rather than a window, so each task
    shuffles at most one row for a hot key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Flat buffers allow hash aggregation; a struct forces sort-based aggregation.
        deduplicated = grouped.agg(
            *[F.max_by(name, order[0]).alias(name) for name in (*order, *value_cols)]
        )
    else:
        deduplicated = grouped.agg(
            F.max(F.struct(*order, *value_cols)).alias("_last")
        ).select(*keys, "_last.*")
    return deduplicated.select(*rows.columns)


def is_below_line_threshold() -> Column:
    """Check that ``line_no`` is within the threshold. It is unique within a key, which bounds the matches per key."""
    return F.col("line_no").isNotNull() & F.col("line_no").between(
        0, _LINE_NO_THRESHOLD
    )


def deduplicate_lines(lines: DataFrame, key: str) -> DataFrame:
    """Deduplicate a file-ordered table by key and date, keeping the row with the highest ``line_no``.

    Duplicate dates are rare, so pre-aggregating all lines would buffer a task's entire input for little gain.
    Only lines outside the threshold are pre-aggregated. The output is partitioned by key and sorted by date.
    """
    deduplicated_overflow = keep_last(
        lines.filter(~is_below_line_threshold()), [key, "obs_date"], ["line_no"]
    )
    window = Window.partitionBy(key).orderBy("obs_date", "line_no")
    # A null line_no sorts first within its date, so it never supersedes another line.
    next_date = F.lead("obs_date").over(window)
    next_line_no = F.lead("line_no").over(window)
    return (
        repartition_by_size(
            lines.filter(is_below_line_threshold()).union(deduplicated_overflow), key
        )
        .withColumn(
            "_is_replaced",
            next_line_no.isNotNull() & next_date.eqNullSafe(F.col("obs_date")),
        )
        .filter(~F.col("_is_replaced"))
        .drop("line_no", "_is_replaced")
    )
