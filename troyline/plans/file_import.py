"""Import series history from CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import BAR_COLUMNS, BARS
from troyline.operators.dedupe import keep_last
from troyline.runtime import cached, run_concurrently
from troyline.sources.csv_scan import (
    get_invalid_lines,
    to_long_format,
    split_lines,
    to_staging_rows,
)
from troyline.sources.history import History
from troyline.sources.store import Store


def run_scan(store: Store, files: DataFrame) -> DataFrame:
    """Save and return the values in ``files`` in long format. Append invalid lines to ``line_quarantine``."""
    with cached(files):
        lines = split_lines(files)
        values, _ = run_concurrently(
            store.spark,
            partial(store.save, "file_values", to_long_format(lines)),
            partial(store.table("line_quarantine").append, get_invalid_lines(lines)),
        )
    return values


def build_history_from_files(values: DataFrame, manifest: DataFrame) -> History:
    """Build a ``History`` from the output of ``run_scan``, matching files to manifest series by name.

    If several files share a name, keep the row with the highest ``file_id`` for each date.
    """
    staging_rows = to_staging_rows(values).select(
        "series_name", "obs_date", "file_id", "obs_value", *BAR_COLUMNS
    )
    deduplicated = keep_last(
        staging_rows, ["series_name", "obs_date"], ["file_id"]
    ).join(manifest, "series_name")
    lines = deduplicated.withColumn("line_no", F.unix_date("obs_date").cast("bigint"))
    is_bars = F.col("kind") == BARS
    return History(
        lines.filter(is_bars).select("series_id", "line_no", "obs_date", *BAR_COLUMNS),
        lines.filter(~is_bars).select("series_id", "line_no", "obs_date", "obs_value"),
    )
