"""Fallback model for prices outside the trees' training range.

A moving average lags a trending price. When the price tracks some features, its lag tracks theirs at any price
level. A ridge regression is therefore fitted per dataset to predict the price's relative deviation from its moving
average from the features' relative deviations. With little evidence, it shrinks to the plain moving average.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.models.problem import RegressionProblem
from troyline.models.vectors import to_matrix
from troyline.operators.splits import is_train
from troyline.operators.windows import with_ewma

# The ridge penalty equals this many pseudo-observations in which a feature varies as much as the price, with no
# effect. Using one penalty for all features keeps one that was nearly constant in training from dominating later.
_PRIOR_ROWS = 10.0


def with_lag_corrected_average(
    folds_df: DataFrame, problem: RegressionProblem, output_col: str
) -> DataFrame:
    """Add ``output_col``, the fallback moving average plus its estimated lag, fitted on training rows only."""
    dataset_window = Window.partitionBy(problem.key)

    def mean_magnitude(value_col: str, avg_col: str) -> Column:
        return F.avg(
            F.when(is_train(), F.expr(f"(abs(`{value_col}`) + abs(`{avg_col}`)) / 2"))
        ).over(dataset_window)

    def relative_lag(value_col: str, avg_col: str) -> Column:
        # Dividing by the current day's magnitude instead would be unstable near zero.
        return F.try_divide(
            F.expr(f"`{value_col}` - `{avg_col}`"), mean_magnitude(value_col, avg_col)
        )

    avg_cols = {
        f"_average_{i}": name
        for i, name in enumerate(problem.features)
        if name != problem.fallback
    }
    input_cols = {
        "_lags": F.array(
            *[
                F.coalesce(relative_lag(name, avg_col), F.lit(0.0))
                for avg_col, name in avg_cols.items()
            ]
        ),
        "_label_lag": F.when(is_train(), relative_lag(problem.label, problem.fallback)),
        "_label_size": F.coalesce(
            mean_magnitude(problem.label, problem.fallback), F.lit(0.0)
        ),
    }
    lags_df = (
        with_ewma(folds_df, [problem.key], avg_cols)
        .withColumns(input_cols)
        .drop(*avg_cols)
    )
    return (
        lags_df.groupBy(problem.key)
        .applyInArrow(_with_estimated_lag, lags_df.drop("_lags").schema)
        .withColumn(
            output_col,
            F.col(problem.fallback) + F.col("_label_size") * F.col("_label_lag"),
        )
        .drop(*input_cols)
    )


def _with_estimated_lag(dataset: pa.Table) -> pa.Table:
    """Replace ``_label_lag``, which is only set on training rows, with its ridge prediction for all rows."""
    dataset = dataset.sort_by("obs_date")
    lags = to_matrix(dataset["_lags"])
    label_lag = dataset["_label_lag"].to_numpy()
    has_target = ~np.isnan(label_lag)
    x, y = lags[has_target], label_lag[has_target]
    penalty = _PRIOR_ROWS * (y @ y) / max(len(y), 1)
    weights, *_ = np.linalg.lstsq(
        x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y, rcond=None
    )
    return dataset.drop_columns(["_lags", "_label_lag"]).append_column(
        "_label_lag", pa.array(lags @ weights)
    )
