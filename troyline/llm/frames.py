"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troyline.runtime import new_storage_root, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<id_hash bigint, text_hash bigint>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate lineage and give Spark size statistics."""
    path = new_storage_root(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def row_key() -> Column:
    """Build a join key from ``doc_id`` and ``text``, so results join back correctly despite null or duplicate ids.

    The key has the type it would have in a stored table, because a join that needs a cast cannot reuse a shuffle.
    """
    return F.struct(F.xxhash64("doc_id"), F.xxhash64("text")).cast(ROW_KEY_TYPE)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def nest_row(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unnest_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def index_range(start: Column | int, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(stop > start, F.sequence(F.lit(start), stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def with_rank(rows: DataFrame, group_col: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by a hash of the ``order`` columns.

    To avoid processing a whole group in one task, each hash range is ranked separately and offset by the row count
    of the preceding ranges. The result is independent of the number of ranges.
    """
    order_hash = F.xxhash64(*order)
    sliced = rows.withColumn(
        "slice",
        F.shiftright(
            order_hash, 64 - get_shuffle_partitions(rows.sparkSession).bit_length()
        ),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced.groupBy(group_col, "slice")
        .count()
        .select(group_col, "slice", preceding_count.alias("rank"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(group_col, "slice").orderBy(order_hash, *order)
        )
        - 1
    )
    return (
        sliced.join(offsets, [group_col, "slice"])
        .withColumn("rank", F.col("rank") + local_rank)
        .drop("slice")
    )
