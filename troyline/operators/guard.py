"""Guard predictions against extrapolation.

Tree models can't extrapolate beyond the range of their training labels. When the price is outside that range,
a fallback replaces the model's prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.functions.metrics import is_out_of_range


def with_training_range(
    rows: DataFrame, key: str, label_col: str, is_train: Column
) -> DataFrame:
    """Add ``min_range`` and ``max_range``, the dataset's minimum and maximum training label, to every row."""
    train_label = F.when(is_train, F.col(label_col))
    window = Window.partitionBy(key)
    bounds = {
        "min_range": F.min(train_label).over(window),
        "max_range": F.max(train_label).over(window),
    }
    return rows.withColumns(bounds)


def apply_range_guard(
    rows: DataFrame,
    label_col: str,
    prediction_col: str,
    fallback_col: str,
    tested: str | None = None,
) -> DataFrame:
    """Add ``outside_range``, the corrected ``estimate`` and its ``error`` to rows that have a training range.

    By default the range check uses the label itself, which suits a same-day valuation. To avoid target leakage,
    a forecast must pass the previous day's label column as ``tested``.
    """
    return (
        rows.withColumn(
            "outside_range",
            is_out_of_range(
                F.col(tested or label_col), F.col("min_range"), F.col("max_range")
            ),
        )
        .withColumn(
            "estimate",
            F.when(F.col("outside_range"), F.col(fallback_col)).otherwise(
                F.col(prediction_col)
            ),
        )
        .withColumn("error", F.col(label_col) - F.col("estimate"))
    )
