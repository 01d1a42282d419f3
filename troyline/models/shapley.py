"""Per-feature attribution of model predictions.

Each contribution is the feature's exact Shapley value. The value of a feature coalition is the mean prediction over
the training rows after substituting the explained row's values for those features. Shapley values are additive over
leaves, and each leaf depends only on the few features on its decision path.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from troyline.models.problem import RegressionProblem
from troyline.models.training import map_with_model
from troyline.models.trees import LEAF, Nodes
from troyline.models.vectors import to_matrix
from troyline.operators.splits import is_train


def explain_holdout(
    examples_df: DataFrame, models_df: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Return each holdout row's key, date and ``features``, with its prediction and Shapley values.

    ``base_value`` plus the sum of ``contributions`` equals ``predicted``.
    """
    input_df = examples_df.select(
        problem.key, "obs_date", "features", is_train().alias("is_train")
    )
    schema = StructType([*input_df.drop("is_train").schema])
    schema.add("contributions", ArrayType(DoubleType())).add(
        "base_value", "double"
    ).add("predicted", "double")

    def explain(dataset: pa.Table, forest: Nodes) -> pa.Table:
        dataset = dataset.sort_by("obs_date")
        features = to_matrix(dataset["features"])
        is_background = dataset["is_train"].to_numpy()
        predictions = forest.estimate(features)
        holdout = dataset.drop_columns("is_train").filter(~is_background)
        explanation_cols = [
            pa.array(
                list(compute_shapley_values(forest, features, is_background)),
                pa.list_(pa.float64()),
            ),
            np.full(len(holdout), predictions[is_background].mean()),
            predictions[~is_background],
        ]
        return pa.table([*holdout.columns, *explanation_cols], schema.names)

    return map_with_model(input_df, models_df, problem, explain, schema)


def compute_shapley_values(
    forest: Nodes, features: np.ndarray, is_background: np.ndarray
) -> np.ndarray:
    """Return the per-feature Shapley values for each row of ``features`` outside the background set."""
    shapley_values = np.zeros((features.shape[1], (~is_background).sum()))
    all_rows = np.ones(len(features), bool)
    for leaf_value, path_masks in (
        leaf
        for root in np.unique(forest.root)
        for leaf in _iter_leaves(forest, features, root, {})
    ):
        for coalition in (
            subset
            for size in range(len(path_masks) + 1)
            for subset in combinations(path_masks, size)
        ):
            coalition_mask = np.all(
                [all_rows, *[path_masks[feature] for feature in coalition]], axis=0
            )
            complement_mask = np.all(
                [
                    all_rows,
                    *[path_masks[feature] for feature in path_masks.keys() - coalition],
                ],
                axis=0,
            )
            coalition_value = (
                leaf_value
                * complement_mask[is_background].mean()
                * coalition_mask[~is_background]
            )
            for feature in path_masks:
                is_member = feature in coalition
                inverse_weight = len(path_masks) * comb(
                    len(path_masks) - 1, len(coalition) - is_member
                )
                shapley_values[feature] += coalition_value / (
                    inverse_weight if is_member else -inverse_weight
                )
    return shapley_values.T


def _iter_leaves(
    forest: Nodes, features: np.ndarray, node: int, path_masks: Mapping[int, np.ndarray]
) -> Iterator[tuple[float, Mapping[int, np.ndarray]]]:
    """Yield each leaf value under ``node`` with, for each feature on its path, a mask of rows meeting its conditions."""
    if (feature := forest.feature[node]) == LEAF:
        yield forest.value[node], path_masks
        return
    column = features[:, feature]
    goes_right = (column > forest.threshold[node]) | (
        np.isnan(column) & forest.missing_right[node]
    )
    for side, branch_mask in enumerate((~goes_right, goes_right)):
        child_masks = {
            **path_masks,
            feature: branch_mask & path_masks.get(feature, True),
        }
        yield from _iter_leaves(
            forest, features, forest.left_child[node] + side, child_masks
        )
