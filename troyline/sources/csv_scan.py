"""Read series stored as one CSV file each, with a header row.

Every file has its own columns, which rules out Spark's CSV reader and its single schema per scan. Files have only
one line per day, so each is read whole; ``files`` below has ``file_id``, ``file_path`` and ``csv_text``.
Lines are split on every comma, without quote handling or trimming.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.domain import BAR_COLUMNS
from troyline.functions.parsing import is_integer, parse_date, parse_number
from troyline.operators.dedupe import keep_last
from troyline.runtime import batched_listing, repartition_for_parallelism
from troyline.sources.store import StoredTable

# Header suffix for each bar column. Headers have the form "<series name> <suffix>".
BAR_SUFFIXES = dict(
    zip(BAR_COLUMNS, ("open", "high", "low", "close", "volume", "high-low"))
)

# Columns whose name matches this pattern are excluded from model datasets.
EXCLUDED_COLUMNS_PATTERN = "high|low|close|volume"

_TYPES_NARROW_TO_WIDE = ["empty", "bigint", "double", "string"]


def read_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read whole files recursively from ``paths``, using each file's path as its ID. Fail if a path doesn't exist."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    with batched_listing(spark):
        contents = spark.read.text(
            list(paths), wholetext=True, recursiveFileLookup=True
        )
    return contents.select(
        path.alias("file_id"), path.alias("file_path"), F.col("value").alias("csv_text")
    )


def write_files(files: DataFrame, table: StoredTable) -> str:
    """Write one file per row and return the output folder. Partition by ``file_id``, as paths may not be unique."""
    contents = repartition_for_parallelism(files, "file_id").select(
        "file_id", "csv_text"
    )
    return table.write_with(
        lambda folder: contents.write.partitionBy("file_id").text(
            folder, lineSep="\r\n"
        )
    ).folder


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read ``write_files`` output for each ``file_id`` and ``file_path`` in ``listing``. Fail on a missing file."""
    contents = read_files(listing.sparkSession, folder).select(
        F.regexp_extract("file_path", r"/file_id=(-?\d+)/[^/]+$", 1)
        .try_cast("bigint")
        .alias("file_id"),
        "csv_text",
    )
    missing_file_error = F.raise_error(
        F.concat(F.lit("listed file is missing: "), "file_path")
    )
    return (
        listing.select("file_id", "file_path")
        # Distribute file contents across tasks instead of broadcasting them, even when there are few files.
        .hint("shuffle_hash")
        .join(contents, "file_id", "left")
        .withColumn("csv_text", F.coalesce("csv_text", missing_file_error))
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line, or per empty file, with the file's ``header`` cells and the line's ``role``.

    If the first header cell isn't ``date``, every line has the role ``unreadable_file``. Otherwise the role is
    ``header``, ``sound`` (valid), ``wrong_cell_count`` or ``bad_date``.
    """
    cells = F.split("line", ",")
    role = (
        F.when(~F.get("header", 0).eqNullSafe("date"), "unreadable_file")
        .when(F.col("line_no") == 0, "header")
        .when(F.size(cells) != F.size("header"), "wrong_cell_count")
        .when(F.col("obs_date").isNull(), "bad_date")
        .otherwise("sound")
    )
    return (
        files.withColumn("lines", F.array_remove(F.split("csv_text", r"\r?\n"), ""))
        .withColumn("header", F.split(F.get("lines", 0), ","))
        .select(
            "file_id",
            "file_path",
            "header",
            F.posexplode_outer("lines").alias("line_no", "line"),
        )
        .withColumn("obs_date", parse_date(F.substring_index("line", ",", 1)))
        .withColumn("role", role)
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason."""
    invalid_lines = lines.filter(~F.col("role").isin("header", "sound"))
    return invalid_lines.select(
        "file_id", "file_path", "line_no", "line", F.col("role").alias("reason")
    )


def to_long_format(lines: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per file, date and value column.

    The series name is the file's stem. Duplicate dates keep the last line.
    """
    valid_lines = lines.filter(F.col("role") == "sound").drop("role")
    stem = F.substring_index(F.substring_index("file_path", "/", -1), ".", 1)
    return (
        _explode_cells(
            keep_last(valid_lines, ["file_id", "obs_date"], ["line_no"]).withColumn(
                "series_name", stem
            )
        )
        .filter(F.col("column_no") > 1)
        .withColumn("obs_value", parse_number(F.col("cell")))
        .select(
            "file_id",
            "obs_date",
            "column_no",
            "series_name",
            "column_name",
            "obs_value",
        )
    )


def to_staging_rows(values: DataFrame) -> DataFrame:
    """Pivot ``to_long_format`` output to one row per file and date, with the staging tables' columns.

    Bar columns are matched by suffix, in any order. ``obs_value`` is the opening price if the file has one,
    otherwise the first value column. If several columns match the same suffix, the first is used.
    """

    def has_suffix(suffix: str) -> Column:
        return F.col("column_name").endswith(f" {suffix}")

    column_no = F.col("column_no")
    return values.groupBy("file_id", "obs_date", "series_name").agg(
        F.min_by(
            "obs_value", F.struct(~has_suffix(BAR_SUFFIXES["open_price"]), column_no)
        ).alias("obs_value"),
        *[
            F.min_by("obs_value", F.when(has_suffix(suffix), column_no)).alias(name)
            for name, suffix in BAR_SUFFIXES.items()
        ],
    )


def infer_column_catalog(
    lines: DataFrame, exclude_pattern: str = EXCLUDED_COLUMNS_PATTERN
) -> DataFrame:
    """Return one row per readable file and column, with the narrowest type that fits its cells in all valid lines."""
    cell = F.when(F.col("role") == "sound", F.col("cell"))
    type_rank = (
        F.when(cell.isNull() | (cell == ""), 0)
        .when(is_integer(cell), 1)
        .when(parse_number(cell).isNotNull(), 2)
        .otherwise(3)
    )
    dtype = F.when(F.col("column_no") == 1, "date").otherwise(
        F.get(F.lit(_TYPES_NARROW_TO_WIDE), F.max(type_rank))
    )
    return (
        _explode_cells(lines.filter(F.col("role").isin("header", "sound")))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            dtype.alias("inferred_type"),
            F.count(cell).alias("cells"),
            F.count_if(cell == "").alias("empty_cells"),
        )
        .withColumn("model_column", ~F.col("column_name").rlike(exclude_pattern))
    )


def _explode_cells(lines: DataFrame) -> DataFrame:
    cells = lines.select(
        "*", F.posexplode(F.split("line", ",")).alias("position", "cell")
    )
    return cells.withColumns(
        {"column_no": F.col("position") + 1, "column_name": F.get("header", "position")}
    )
