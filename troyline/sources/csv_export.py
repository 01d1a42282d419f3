"""Export each series to its own CSV file with a header, for tools that process one series at a time.

Each series is written to ``series_id=<id>/name=<sanitized name>/``. The first column is ``date``, and rows are
sorted by date in ascending order.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.domain import BAR_COLUMNS, INDICATOR, OBSERVATIONS, TARGET
from troyline.operators.windows import date_window
from troyline.runtime import repartition_by_size
from troyline.sources.csv_scan import BAR_SUFFIXES, read_files
from troyline.sources.store import StoredTable

# Suffix appended to the series name in the value column's header, by series kind.
_VALUE_SUFFIXES = {INDICATOR: "_%", TARGET: " open", OBSERVATIONS: ""}

_PARTITION_COLUMNS = ["series_id", "name"]
_MAX_FOLDER_NAME_LENGTH = 200
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A header ends at the first line break outside quotes.
_HEADER_PATTERN = r'\A(?:[^"\n]++|"[^"]*+")*+'


def export_bars(bars: DataFrame, manifest: DataFrame, table: StoredTable) -> DataFrame:
    """Replace ``table`` with CSVs of the manifest series' bars, using ``<name> <field>`` headers, and read them back."""
    headers = {
        column: F.concat("series_name", F.lit(f" {suffix}"))
        for column, suffix in BAR_SUFFIXES.items()
    }
    series_name = F.regexp_replace("header.volume", rf" {BAR_SUFFIXES['volume']}\z", "")
    return _read_exported_csv(
        table.spark,
        _write(bars, manifest, headers, table),
        BAR_COLUMNS,
        series_name=series_name,
    )


def export_values(
    values: DataFrame, manifest: DataFrame, table: StoredTable
) -> DataFrame:
    """Replace ``table`` with CSVs of the manifest's rates, observations and targets, and read them back."""
    suffix = F.coalesce(
        *[F.when(F.col("kind") == kind, text) for kind, text in _VALUE_SUFFIXES.items()]
    )
    folder = _write(
        values,
        manifest.filter(suffix.isNotNull()),
        {"obs_value": F.concat("series_name", suffix)},
        table,
    )
    return _read_exported_csv(
        table.spark,
        folder,
        ["obs_value"],
        column_name=F.coalesce("header.obs_value", F.lit("")),
    )


def _write(
    rows: DataFrame,
    manifest: DataFrame,
    headers: Mapping[str, Column],
    table: StoredTable,
) -> str:
    folder_name = F.substring(
        F.regexp_replace("series_name", r"[^\w.-]", "_"), 1, _MAX_FOLDER_NAME_LENGTH
    )
    header = F.struct(
        F.lit("date").alias("obs_date"),
        *[text.alias(column) for column, text in headers.items()],
    )
    series_headers = manifest.select(
        "series_id", folder_name.alias("name"), header.alias("header")
    )
    cells = [
        F.col(column).cast("string").alias(column) for column in ("obs_date", *headers)
    ]
    rows = repartition_by_size(rows, "series_id")

    def write_csv(folder: str) -> None:
        if mounted_path := table.mounted_path(folder):
            _write_to_mounted_fs(
                _build_csv_contents(rows, series_headers, cells), mounted_path
            )
        else:
            writer = _build_csv_lines(rows, series_headers, cells).write.partitionBy(
                *_PARTITION_COLUMNS
            )
            writer.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(folder)

    return table.write_with(write_csv).folder


def _build_csv_lines(
    rows: DataFrame, series_headers: DataFrame, cells: Sequence[Column]
) -> DataFrame:
    """Prepend each series' header as a data row, because Spark would write the same header to every file."""
    line = F.struct(*cells)
    with_header = F.when(F.col("row_no") == 1, F.array("header", line)).otherwise(
        F.array(line)
    )
    return (
        rows.join(series_headers, "series_id")
        .withColumn("row_no", F.row_number().over(date_window(["series_id"])))
        .select(
            *_PARTITION_COLUMNS,
            "row_no",
            F.posexplode(with_header).alias("position", "cells"),
        )
        .sortWithinPartitions(*_PARTITION_COLUMNS, "row_no", "position")
        .select(*_PARTITION_COLUMNS, "cells.*")
    )


def _build_csv_contents(
    rows: DataFrame, series_headers: DataFrame, cells: Sequence[Column]
) -> DataFrame:
    """Build the full CSV text for each series, without the trailing newline."""
    line = F.array_join(F.array(*cells), ",", "")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("obs_date", line.alias("line")))
    )
    return (
        rows.groupBy("series_id")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("lines"))
        .join(series_headers, "series_id")
        .select(
            *_PARTITION_COLUMNS,
            F.concat_ws("\n", F.to_csv("header", _CSV_OPTIONS), "lines").alias("text"),
        )
    )


def _write_to_mounted_fs(contents: DataFrame, folder: str) -> None:
    """Write files directly from each task. Without its native library, Hadoop spawns four processes per file."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_id, name, text in zip(*batch.columns):
                partition_dir = Path(
                    folder,
                    f"series_id={series_id}",
                    f"name={name.as_py() or _HIVE_DEFAULT_PARTITION}",
                )
                partition_dir.mkdir(parents=True, exist_ok=True)
                # Readers skip the hidden temp file, so failed or retried tasks expose no partial or duplicate output.
                temp_path = partition_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(f"{text}\n".encode())
                temp_path.replace(partition_dir / "series.csv")
            yield batch.select(["series_id"])

    contents.mapInArrow(write_files, contents.select("series_id").schema).write.format(
        "noop"
    ).mode("append").save()


def _read_exported_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], **header_exprs: Column
) -> DataFrame:
    """Return one row per series and data line, with a zero-based ``row_no``, ``header_exprs`` and the parsed cells.

    Files have only one line per day, so each is read whole, which allows numbering lines without a shuffle. Data
    lines contain only dates and numbers, so they need no quote handling.
    """
    cell_names = ["date_text", *columns]
    header = F.from_csv(
        "header_text", ", ".join(f"{name} string" for name in cell_names), _CSV_OPTIONS
    )
    series_id = F.regexp_extract(
        "file_path", r"/series_id=(-?\d+)/[^/]+/[^/]+$", 1
    ).cast("bigint")
    lines = F.array_remove(
        F.split(F.substr("csv_text", F.length("header_text") + 1), "\n"), ""
    )
    date_text, *value_cells = [
        F.nullif(F.get("cells", i), F.lit("")) for i in range(len(cell_names))
    ]
    return (
        read_files(spark, folder)
        .withColumn("header_text", F.regexp_extract("csv_text", _HEADER_PATTERN, 0))
        .withColumn("header", header)
        .withColumns({"series_id": series_id, **header_exprs})
        .select("series_id", *header_exprs, F.posexplode(lines).alias("row_no", "line"))
        .withColumn("cells", F.split("line", ","))
        .withColumns(
            {name: cell.cast("double") for name, cell in zip(columns, value_cells)}
        )
        .select(
            "series_id",
            F.col("row_no").cast("bigint"),
            *header_exprs,
            date_text.alias("date_text"),
            *columns,
        )
    )
