"""Error metrics and the range check used by the extrapolation guard."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(error: Column, where: Column | None = None) -> Column:
    """Aggregate non-null errors into their root mean square, optionally only over rows matching ``where``."""
    squared_error = error * error
    return F.sqrt(
        F.avg(squared_error if where is None else F.when(where, squared_error))
    )


def is_out_of_range(value: Column, low: Column, high: Column) -> Column:
    """Return true unless ``low < value < high``. Boundary values and nulls count as out of range."""
    return ~F.coalesce((value > low) & (value < high), F.lit(False))
