"""Load and deduplicate the stored daily series that jobs take as input."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.domain import BAR_COLUMNS, OBSERVATION_KEYS
from troyline.operators.dedupe import deduplicate_lines
from troyline.sources.tables import double_columns_ddl, empty

BARS_SCHEMA = f"series_id bigint, obs_date date, {double_columns_ddl(*BAR_COLUMNS)}"
VALUES_SCHEMA = "series_id bigint, obs_date date, obs_value double"


@dataclass(frozen=True)
class History:
    """Price bars and scalar values. Tables with ``line_no`` may have duplicate dates; the highest ``line_no`` wins."""

    bar_lines: DataFrame
    value_lines: DataFrame

    @classmethod
    def load(cls, read_table: Callable[[str], DataFrame]) -> "History":
        """Load the staging tables. ``read_table`` determines whether a missing table is empty or an error."""
        return cls(read_table("staged_bars"), read_table("staged_values"))

    @classmethod
    def empty(cls, spark: SparkSession) -> "History":
        """Return an empty history for the first run."""
        return cls(empty(spark, BARS_SCHEMA), empty(spark, VALUES_SCHEMA))

    @cached_property
    def bars(self) -> DataFrame:
        """Price bars, deduplicated by series and date."""
        return deduplicate_by_date(self.bar_lines)

    @cached_property
    def values(self) -> DataFrame:
        """Scalar values, deduplicated by series and date."""
        return deduplicate_by_date(self.value_lines)

    def lines(self) -> DataFrame:
        """Union the lines of both tables, tagged by ``source``. Bars use their opening price as ``obs_value``."""
        return to_history_lines(self.bar_lines, "bars", "open_price").union(
            to_history_lines(self.value_lines, "values", "obs_value")
        )


def to_history_lines(rows: DataFrame, source: str, value_col: str) -> DataFrame:
    """Project ``rows`` to the ``History.lines`` schema, using ``value_col`` as ``obs_value``."""
    line_no = F.col("line_no") if "line_no" in rows.columns else F.lit(0).cast("bigint")
    return rows.select(
        F.lit(source).alias("source"),
        *OBSERVATION_KEYS,
        line_no.alias("line_no"),
        F.col(value_col).alias("obs_value"),
    )


def deduplicate_by_date(rows: DataFrame) -> DataFrame:
    """Keep the last line per series and date. Input without ``line_no`` is assumed to be unique already."""
    return deduplicate_lines(rows, "series_id") if "line_no" in rows.columns else rows
