"""Joins and change detection that stay parallel on heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.runtime import get_shuffle_partitions, repartition_for_parallelism

# The salts used by a group are tracked in a single bigint bitmask.
_NUM_SALT_BUCKETS = 64


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    having: Column,
    salt_by: str,
    how: str,
) -> DataFrame:
    """Compute ``agg_exprs`` per group and join the results that satisfy ``having`` back to ``rows``.

    A window would send a whole group to one task. So would a plain join, which adaptive query execution (AQE)
    can't split while one side reuses the aggregate's partitioning. Instead, rows are salted on ``salt_by``, and each
    aggregate row is replicated only to the salts its group uses. AQE can split those partitions further.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS)))
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)),
        lambda salt: F.bit_get("_salts", salt) == 1,
    )
    aggregates = (
        salted.groupBy(*keys)
        .agg(*agg_exprs, F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"))
        .filter(having)
        .withColumn("_salt", F.explode(used_salts))
    )
    return salted.join(aggregates, [*keys, "_salt"], how).drop("_salt", "_salts")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, using salting to handle hot keys in ``left``.

    The skew is in the join's output, which adaptive query execution doesn't detect. ``left`` is salted on
    ``salt_by``, and each ``right`` row is replicated only to the salts its key uses, so rare keys don't fan out.
    """
    salted, replicated = _salted(left, right, keys, salt_by)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join_distinct(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_col: str, how: str
) -> DataFrame:
    """Like ``salted_join``, but deduplicated by key and ``id_col``. Both steps share one shuffle and use all cores."""
    salted, replicated = _salted(left, right, keys, id_col)
    joined = repartition_for_parallelism(salted, *keys, "_salt").join(
        replicated, [*keys, "_salt"], how
    )
    return joined.dropDuplicates([*keys, "_salt", id_col]).drop("_salt")


def _salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> tuple[DataFrame, DataFrame]:
    salted = left.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(left.sparkSession))),
    )
    return salted, right.join(salted.select(*keys, "_salt").distinct(), list(keys))


def detect_value_changes(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows where ``value_col`` differs from the group's previous row, adding that value as ``old_value``.

    ``order`` must be unique within a group and ``value_col`` must be non-null. Groups can be any size: range
    partitioning splits them into contiguous slices that are compared independently, and only the first row of
    each slice is brought together to detect changes across partition boundaries.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    full_slice_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_changes = (
        rows.repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {
                "old_value": F.lag(value_col).over(slice_window),
                "_closing": F.last(value_col).over(full_slice_frame),
            }
        )
        .filter(~F.col("old_value").eqNullSafe(F.col(value_col)))
    )
    regrouped_slice_id = F.when(F.col("old_value").isNull(), -1).otherwise(
        F.col("_slice")
    )
    return (
        candidate_changes.withColumn("_slice", regrouped_slice_id)
        .withColumn(
            "old_value", F.coalesce("old_value", F.lag("_closing").over(slice_window))
        )
        .filter(F.col("old_value") != F.col(value_col))
        .drop("_slice", "_closing")
    )
