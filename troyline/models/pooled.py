"""Distributed training of a single gradient-boosted tree model on all datasets.

Features are binned by quantile. For each tree level, one aggregation builds a residual histogram by node, feature
and bin, from which the splits are chosen. The histogram size is independent of the data volume. Trees are evaluated
as SQL expressions, so rows never leave the JVM.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.models.settings import BoostingSettings
from troyline.models.trees import (
    LEAF,
    SplitCandidates,
    Nodes,
    Penalties,
    sample_features,
    get_feature_sample_sizes,
    grow_trees,
)
from troyline.runtime import cached, ensure_checkpoint_dir

DEFAULT_MAX_BIN = 256

# Quantiles come from a histogram with this bucket width, which is relative for large values. Unlike a quantile
# sketch, the histogram doesn't depend on how the rows are partitioned.
_QUANTILE_CELL_WIDTH = 2.0**-10

# Residuals are rounded to this step so their sums are exact regardless of task completion order.
_QUANTIZATION_STEP = 2.0**-16

_TREES_PER_CHECKPOINT = 10


def fit_pooled(
    examples_df: DataFrame,
    id_cols: Sequence[str],
    feature_count: int,
    settings: BoostingSettings,
    max_bin: int | None = None,
) -> list[Nodes]:
    """Fit trees on the standardized ``features`` and ``label`` columns. ``id_cols`` must uniquely identify a row."""
    ensure_checkpoint_dir(examples_df.sparkSession)
    if examples_df.isEmpty():
        return []
    bin_edges = compute_bin_edges(
        examples_df, feature_count, max_bin or DEFAULT_MAX_BIN
    )
    binned_df = _bin_features(examples_df, id_cols, bin_edges).hint("rebalance")
    trees = []
    for batch in batched(range(settings.n_estimators), _TREES_PER_CHECKPOINT):
        residual = "residual"
        with cached(binned_df.checkpoint()) as binned_df:
            for tree_idx in batch:
                trees.append(
                    _fit_next_tree(
                        binned_df, residual, tree_idx, feature_count, settings
                    )
                )
                residual += (
                    f" - {_tree_to_sql(trees[-1], _bin_column_name, trees[-1].value)}"
                )
        binned_df = binned_df.withColumn("residual", F.expr(residual))
    for tree in trees:
        for node in np.flatnonzero(tree.feature != LEAF):
            tree.threshold[node] = bin_edges[tree.feature[node]][
                int(tree.threshold[node])
            ]
    return trees


def predict_pooled(trees: Sequence[Nodes], features: str) -> Column:
    """Return an expression that predicts the standardized label from the standardized ``features`` column."""
    leaf_values = [
        F.expr(
            _tree_to_sql(tree, lambda feature: f"`{features}`[{feature}]", tree.value)
        )
        for tree in trees
    ]
    return F.aggregate(
        F.array(*leaf_values).cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x
    )


def compute_bin_edges(
    examples_df: DataFrame, feature_count: int, max_bin: int
) -> list[np.ndarray]:
    """Return the upper edges of up to ``max_bin`` approximately equal-frequency bins for each feature."""
    values_df = examples_df.select(
        F.posexplode("features").alias("feature", "value")
    ).dropna()
    histogram_df = values_df.groupBy(
        "feature", F.floor(F.asinh("value") / _QUANTILE_CELL_WIDTH)
    ).agg(F.max("value"), F.count("*"))
    feature, bucket, max_values, counts = [
        column.to_numpy() for column in histogram_df.toArrow().columns
    ]
    bin_edges = []
    for idx in (
        np.flatnonzero(feature == feature_id) for feature_id in range(feature_count)
    ):
        idx = idx[np.argsort(bucket[idx])]
        if len(idx) > max_bin:
            idx = idx[
                np.unique(
                    np.cumsum(counts[idx]).searchsorted(
                        np.linspace(0, counts[idx].sum(), max_bin + 1)[1:]
                    )
                )
            ]
        bin_edges.append(max_values[idx])
    return bin_edges


def _bin_column_name(feature: int) -> str:
    return f"bin_{feature}"


def _bin_features(
    examples_df: DataFrame, id_cols: Sequence[str], bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    value_cols = {
        f"value_{feature}": F.col("features")[feature]
        for feature in range(len(bin_edges))
    }
    bin_cols = [_bin_column_name(feature) for feature in range(len(bin_edges))]
    # Bucketizer excludes a bucket's upper bound and needs at least two buckets, even for an all-null feature.
    splits = [
        [-np.inf, *(np.nextafter(edges, np.inf).tolist() or [0.0]), np.inf]
        for edges in bin_edges
    ]
    df = examples_df.select(
        "features",
        F.col("label").alias("residual"),
        F.xxhash64(*id_cols).alias("row_hash"),
    )
    df = Bucketizer(
        splitsArray=splits,
        inputCols=list(value_cols),
        outputCols=bin_cols,
        handleInvalid="keep",
    ).transform(df.withColumns(value_cols))
    return df.select(
        "residual",
        "row_hash",
        *[F.col(name).cast("int").alias(name, metadata={}) for name in bin_cols],
    )


def _fit_next_tree(
    rows: DataFrame,
    residual: str,
    tree_idx: int,
    feature_count: int,
    settings: BoostingSettings,
) -> Nodes:
    """Fit one tree on bin indices. Rows are sampled by ID hash, so a recomputed task gets the same sample."""
    sampled_df = rows.filter(
        f"pmod(xxhash64(row_hash, {tree_idx}), {2**32}) < {round(settings.subsample * 2**32)}"
    )
    sample_sizes = get_feature_sample_sizes(feature_count, [settings])
    level_masks = sample_features(
        feature_count, sample_sizes, settings.max_depth, np.random.default_rng(tree_idx)
    )
    tree = grow_trees(
        partial(_left_sides, sampled_df, residual),
        level_masks,
        Penalties.of([settings]),
    )
    return tree._replace(value=tree.value * settings.learning_rate)


def _tree_to_sql(
    tree: Nodes,
    feature_to_sql: Callable[[int], str],
    node_values: np.ndarray,
    node: int = 0,
) -> str:
    """Build a SQL expression that returns the ``node_values`` entry for the leaf a row reaches."""
    if tree.feature[node] == LEAF:
        return f"double('{node_values[node]}')"
    left, right = (
        _tree_to_sql(tree, feature_to_sql, node_values, tree.left_child[node] + side)
        for side in (0, 1)
    )
    value = feature_to_sql(tree.feature[node])
    threshold = f"double('{tree.threshold[node]}')"
    if tree.missing_right[node]:
        return f"if({value} <= {threshold}, {left}, {right})"
    return f"if({value} > {threshold}, {right}, {left})"


def _left_sides(
    rows: DataFrame, residual: str, nodes: Nodes, first_open: int, features: np.ndarray
) -> SplitCandidates:
    n_nodes = len(nodes.value) - first_open
    slot = _tree_to_sql(
        nodes, _bin_column_name, np.arange(len(nodes.value)) - first_open
    )
    histogram_df = (
        rows.selectExpr(
            f"int({slot}) AS slot",
            f"rint(({residual}) / {_QUANTIZATION_STEP}) AS steps",
            *map(_bin_column_name, features),
        )
        .selectExpr(
            "slot",
            "steps",
            f"posexplode(array({', '.join(map(_bin_column_name, features))}))",
        )
        .filter("slot >= 0")
        .groupBy("pos", "slot", "col")
        .agg(F.sum("steps"), F.count("*"))
    )
    feature, slot, bin_idx, steps, counts = [
        column.fill_null(-1).to_numpy() for column in histogram_df.toArrow().columns
    ]
    n_bins = bin_idx.max(initial=0) + 2
    histogram = np.zeros((2, len(features), n_nodes, n_bins))
    histogram[:, feature, slot, bin_idx] = steps * _QUANTIZATION_STEP, counts
    prefix_sums = histogram.cumsum(axis=3)
    is_end = (histogram[1] > 0) & (prefix_sums[1] < prefix_sums[1, ..., -2:-1])
    left_stats = [stat.reshape(len(features), -1) for stat in (*prefix_sums, is_end)]
    return SplitCandidates(
        np.full(n_nodes, n_bins),
        lambda _, column: column % n_bins,
        *left_stats,
        histogram[..., -1],
    )
