"""Standardize columns within each dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_features(
    rows: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows. Unlike ``unpivot``, this preserves partitioning."""
    feature_structs = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"))
            for name in columns
        ]
    )
    return rows.select(*id_cols, F.inline(feature_structs))


def fit_moments(train: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the mean, population standard deviation and ``divisor`` per dataset and column, ignoring nulls.

    A constant column uses its exact value as the mean, avoiding floating-point error, and has a divisor of 1.
    """
    value = F.col("value")
    is_constant = F.min(value) == F.max(value)
    moments = (
        unpivot_features(train, [key], columns)
        .groupBy(key, "feature")
        .agg(
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.when(is_constant, F.min(value))
            .otherwise(F.avg(value))
            .alias("mean_value"),
            F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)).alias("std_value"),
        )
    )
    return moments.withColumn(
        "divisor", F.when(F.col("std_value") == 0, 1.0).otherwise(F.col("std_value"))
    )


def standardize(
    rows: DataFrame,
    moments: DataFrame,
    key: str,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Center and scale ``columns``, in place or under a ``prefix``. Datasets without ``moments`` are dropped."""
    moments_by_feature = F.map_from_entries(
        F.collect_list(F.struct("feature", F.struct("mean_value", "divisor")))
    )
    scaling_params = (
        moments.groupBy(key)
        .agg(moments_by_feature.alias("by_feature"))
        .select(
            key,
            F.transform(
                F.lit(list(columns)), lambda name: F.col("by_feature")[name]
            ).alias("_scales"),
        )
    )
    scaled_cols = {
        prefix
        + name: F.expr(f"(`{name}` - _scales[{i}].mean_value) / _scales[{i}].divisor")
        for i, name in enumerate(columns)
    }
    return rows.join(scaling_params, key).withColumns(scaled_cols).drop("_scales")
