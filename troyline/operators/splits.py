"""Split datasets chronologically into expanding-window validation folds and a final holdout set."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from troyline.domain import FOLDS, HOLDOUT_ROWS
from troyline.operators.windows import date_window


def is_train() -> Column:
    """Check whether a row from ``split_holdout`` is in the training set."""
    return F.col("split") == "train"


def split_holdout(
    rows: DataFrame, key: str, holdout_rows: int = HOLDOUT_ROWS
) -> DataFrame:
    """Set ``split`` to ``test`` for each dataset's last ``holdout_rows`` dates, and to ``train`` for earlier ones.

    Also adds ``row_no``, a zero-based index in date order, and ``train_rows``, the dataset's training row count.
    """
    window = date_window([key])
    row_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = rows.withColumns(
        {
            "row_no": F.row_number().over(window).cast("bigint") - 1,
            "train_rows": F.greatest(row_count - holdout_rows, F.lit(0)),
        }
    )
    return numbered.withColumn(
        "split",
        F.when(F.col("row_no") < F.col("train_rows"), "train").otherwise("test"),
    )


def assign_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add each row's validation ``fold``. Every fold trains on the rows with a lower fold number.

    Training rows are divided into ``folds + 1`` equal blocks numbered from 0, with the remainder going to the first.
    The holdout is fold ``folds + 1``. Datasets with fewer training rows than blocks are dropped.
    """
    fold_size = F.floor(F.col("train_rows") / (folds + 1))
    remaining_folds = F.floor(
        F.try_divide(F.col("train_rows") - 1 - F.col("row_no"), fold_size)
    )
    fold = F.when(is_train(), F.greatest(folds - remaining_folds, F.lit(0))).otherwise(
        folds + 1
    )
    return rows.filter(F.col("train_rows") > folds).withColumn("fold", fold.cast("int"))


def training_window(key: str) -> WindowSpec:
    """Return the window frame of training rows for the current row's fold, as set by ``assign_folds``."""
    return (
        Window.partitionBy(key)
        .orderBy("fold")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def expand_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Explode each training row into one row per fold that uses it, with ``phase`` ``train`` or ``validation``."""
    assigned_fold = F.col("_own_fold")
    return (
        rows.filter(is_train())
        .withColumnRenamed("fold", "_own_fold")
        .withColumn(
            "fold",
            F.explode(F.sequence(F.greatest(assigned_fold, F.lit(1)), F.lit(folds))),
        )
        .withColumn(
            "phase",
            F.when(F.col("fold") == assigned_fold, "validation").otherwise("train"),
        )
        .drop("_own_fold")
    )
