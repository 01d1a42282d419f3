"""Queries that scan, import and export series as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from troyline.plans.file_import import run_scan
from troyline.queries.inputs import (
    MAIN_STORE_AREA,
    load_current_history,
    read,
    get_store,
)
from troyline.sources.csv_export import export_bars, export_values
from troyline.sources.csv_scan import (
    infer_column_catalog,
    write_files,
    to_long_format,
    read_listed_files,
    split_lines,
    to_staging_rows,
)


def scan_staged_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the staged CSV files to a directory, then scan their values into one long-format table."""
    store = get_store(spark, root, "files")
    files = read(spark, folder, "staged_files")
    return run_scan(
        store, read_listed_files(files, write_files(files, store.table("laid_out")))
    )


def crawl_file_schemas(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build and save a catalog of each file column's inferred type and whether a model dataset would include it."""
    catalog = infer_column_catalog(split_lines(read(spark, folder, "staged_files")))
    return get_store(spark, root, "files").save("column_catalog", catalog)


def import_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Map the staged CSV files to the staging schema, regardless of source column names and order."""
    return to_staging_rows(
        to_long_format(split_lines(read(spark, folder, "staged_files")))
    )


def export_staged_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export each price series to its own sorted CSV with a header and return the exported rows."""
    bars = load_current_history(get_store(spark, root, MAIN_STORE_AREA), folder).bars
    return export_bars(
        bars,
        read(spark, folder, "series_manifest"),
        get_store(spark, root, "files").table("export"),
    )


def export_value_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export each rate, observation and target series to its own sorted CSV with a header and return the rows."""
    values = load_current_history(
        get_store(spark, root, MAIN_STORE_AREA), folder
    ).values
    table = get_store(spark, root, "files").table("value_export")
    return export_values(values, read(spark, folder, "series_manifest"), table)
