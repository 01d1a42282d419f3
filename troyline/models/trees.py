"""Grow regression trees from cumulative residual sums, with regularized leaves and learned directions for nulls.

The sums can come from a single task's sorted rows or from histograms aggregated across the cluster. The split
criterion follows Chen and Guestrin (KDD 2016) for squared error.
"""

from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from troyline.models.settings import BoostingSettings

LEAF = -1

# Small enough for intermediate arrays to fit in the CPU cache.
_TREE_BATCH_SIZE = 32

# Feature scores within this relative tolerance are tied, so summation order never decides the split.
_TIE_TOLERANCE = 1e-12

_EPSILON = 1e-20


class Nodes(NamedTuple):
    """The nodes of one or more trees. A right child follows its left sibling, and a leaf is its own left child."""

    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_right: np.ndarray
    left_child: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, start_index: int, root: np.ndarray, value: np.ndarray) -> "Nodes":
        """Create leaf nodes numbered from ``start_index``."""
        size = len(value)
        node_ids = start_index + np.arange(len(value))
        return cls(
            root,
            np.full(size, LEAF),
            np.full(size, np.inf),
            np.zeros(size, bool),
            node_ids,
            value,
        )

    @classmethod
    def roots(cls, value: np.ndarray) -> "Nodes":
        """Create one single-leaf tree per value."""
        return cls.leaves(0, np.arange(len(value)), value)

    @classmethod
    def joined(cls, *parts: "Nodes") -> "Nodes":
        """Concatenate ``parts`` without renumbering their nodes."""
        return cls(*map(np.concatenate, zip(*parts)))

    def step(self, features: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Route each row of ``features`` from its ``node`` to a child. NaN is treated as missing."""
        x = features.take(
            np.arange(0, features.size, features.shape[1]) + self.feature.take(node)
        )
        return self.child(x, node)

    def child(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the child of each ``node`` selected by the value ``x`` of its split feature."""
        goes_right = x > self.threshold.take(node, mode="wrap")
        missing_indices = np.flatnonzero(np.isnan(x))
        goes_right.put(missing_indices, self.missing_right[node.take(missing_indices)])
        return self.left_child.take(node, mode="wrap") + goes_right

    def descend(self, features: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the leaf that each row of ``features`` reaches from its ``node``."""
        while self.feature.take(node).max(initial=LEAF) != LEAF:
            node = self.step(features, node)
        return node

    def estimate(self, features: np.ndarray) -> np.ndarray:
        """Predict each row of ``features`` by summing its leaf values across all trees."""
        predictions = np.zeros(len(features))
        for roots in batched(np.unique(self.root), _TREE_BATCH_SIZE):
            leaves = self.descend(
                features, np.repeat(np.array(roots)[:, None], len(features), axis=1)
            )
            predictions = sum(self.value[leaves], predictions)
        return predictions


class Penalties(NamedTuple):
    """Regularization parameters for splits and leaves, with one entry per tree or per node."""

    min_child_weight: np.ndarray
    reg_alpha: np.ndarray
    reg_lambda: np.ndarray
    gamma: np.ndarray

    @classmethod
    def of(cls, settings: Sequence[BoostingSettings]) -> "Penalties":
        """Build from ``settings``, clipping to an epsilon to prevent division by zero and zero-gain splits."""
        penalties = cls(
            *[
                np.array([getattr(params, name) for params in settings], float)
                for name in cls._fields
            ]
        )
        return penalties._replace(
            reg_lambda=penalties.reg_lambda.clip(_EPSILON),
            gamma=penalties.gamma.clip(_EPSILON),
        )

    def take(self, index: np.ndarray) -> "Penalties":
        """Select the entries at ``index``."""
        return Penalties(*[values[index] for values in self])

    def repeat(self, counts: np.ndarray) -> "Penalties":
        """Repeat each entry the number of times given in ``counts``."""
        return Penalties(*[values.repeat(counts) for values in self])

    def leaf_value(self, residual_sum: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the optimal value for a leaf with ``rows`` residuals that add up to ``residual_sum``."""
        return (
            residual_sum
            - np.minimum(np.maximum(residual_sum, -self.reg_alpha), self.reg_alpha)
        ) / (rows + self.reg_lambda)

    def score(self, residual_sum: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized squared error from using the optimal leaf value."""
        return _score_child(residual_sum, 1 / (rows + self.reg_lambda), self.reg_alpha)

    def side_weights(
        self, rows: np.ndarray, node_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of both children's squared sums when ``rows`` go left, or 0 if either is too small."""
        right_rows = np.maximum(node_rows - rows, 0)
        valid_mask = (np.minimum(rows, right_rows) >= self.min_child_weight).astype(
            float
        )
        return valid_mask / (rows + self.reg_lambda), valid_mask / (
            right_rows + self.reg_lambda
        )


class SplitCandidates(NamedTuple):
    """Candidate splits for the open nodes: one row per feature, and ``sizes`` columns per node by ascending value.

    ``total`` and ``rows`` are the cumulative sum and count of the node's residuals, with nulls last. ``is_end`` marks
    valid split points: non-empty columns followed by a larger value. ``nulls`` holds the residual sums and counts of
    null rows by feature and node. ``value_at`` returns the feature values at the given row and column indices.
    """

    sizes: np.ndarray
    value_at: Callable[[np.ndarray, np.ndarray], np.ndarray]
    total: np.ndarray
    rows: np.ndarray
    is_end: np.ndarray
    nulls: np.ndarray


# Takes the nodes grown so far, the index of the first open node and the feature indices to consider.
SplitCandidatesFn = Callable[[Nodes, int, np.ndarray], SplitCandidates]


def get_feature_sample_sizes(
    num_features: int, settings: Sequence[BoostingSettings]
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many features each entry of ``settings`` samples per tree, and how many of those per level."""
    tree_fraction, level_fraction = np.array(
        [[params.colsample_bytree, params.colsample_bylevel] for params in settings]
    ).T
    per_tree = np.maximum(num_features * tree_fraction, 1).astype(int)
    return per_tree, np.maximum(per_tree * level_fraction, 1).astype(int)


def sample_features(
    num_features: int,
    sample_sizes: tuple[np.ndarray, np.ndarray],
    depth: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Return one mask per level, marking which features (rows) each tree (column) may split on."""
    per_tree, per_level = sample_sizes
    is_excluded = rng.permutation(num_features)[:, None] >= per_tree
    sort_keys = rng.random((depth, num_features, 1)) + is_excluded
    return list(
        sort_keys.argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")
        < per_level
    )


def grow_trees(
    get_candidates: SplitCandidatesFn,
    level_masks: Sequence[np.ndarray],
    penalties: Penalties,
) -> Nodes:
    """Grow one tree per entry of ``penalties``, level by level. The roots come first in the result.

    Ties go to the earlier feature, then the lower threshold. Leaf values are not yet scaled by the learning rate.
    """
    nodes = Nodes.roots(np.zeros(len(penalties.gamma)))
    first_open = 0
    for allowed in level_masks:
        features = np.flatnonzero(allowed.any(axis=1))
        candidates = get_candidates(nodes, first_open, features)
        if not len(non_empty := np.flatnonzero(candidates.sizes)):
            break
        candidates = candidates._replace(
            sizes=candidates.sizes[non_empty], nulls=candidates.nulls[:, :, non_empty]
        )
        tree_ids = nodes.root[first_open + non_empty]
        node_penalties = penalties.take(tree_ids)
        split = _best_splits(candidates, allowed[features][:, tree_ids], node_penalties)
        values = node_penalties.leaf_value(
            *np.array([split.whole, split.left, split.whole - split.left]).swapaxes(
                0, 1
            )
        )
        nodes.value[first_open + non_empty] = values[0]
        if not len(accepted := np.flatnonzero(split.gain >= node_penalties.gamma)):
            break
        parents = first_open + non_empty[accepted]
        first_open = len(nodes.value)
        nodes.feature[parents] = features[split.feature[accepted]]
        nodes.threshold[parents] = split.threshold[accepted]
        nodes.missing_right[parents] = split.missing_right[accepted]
        nodes.left_child[parents] = first_open + 2 * np.arange(len(accepted))
        nodes = Nodes.joined(
            nodes,
            Nodes.leaves(
                first_open,
                nodes.root[parents].repeat(2),
                values[1:, accepted].T.ravel(),
            ),
        )
    return nodes


class _BestSplits(NamedTuple):
    """The best split per open node. ``whole`` (parent) and ``left`` (child) each hold a residual sum and row count."""

    gain: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_right: np.ndarray
    whole: np.ndarray
    left: np.ndarray


def _best_splits(
    sides: SplitCandidates, allowed: np.ndarray, penalties: Penalties
) -> _BestSplits:
    sizes = sides.sizes
    left_sums = sides.total
    num_columns = sides.total.shape[1]
    node_indices = np.arange(len(sizes))
    ends = sizes.cumsum()
    starts = ends - sizes
    node_stats = np.array([left_sums.take(ends - 1), sides.rows.take(ends - 1)])
    weights = penalties.repeat(sizes).side_weights(
        sides.rows, node_stats[1].repeat(sizes)
    )
    scores = _score_splits(
        left_sums, weights, node_stats[0], penalties.reg_alpha, sizes
    )
    scores *= sides.is_end

    # Nulls go right by default, and left only if the node has nulls and that scores better.
    nulls_left = np.zeros(scores.size, bool)
    if (has_nulls := (sides.nulls[1] > 0) & allowed).any():
        flat_indices, nulls_left_scores = _find_best_splits_nulls_left(
            sides, has_nulls, node_stats, penalties
        )
        is_better = nulls_left_scores > scores.take(flat_indices)
        scores.put(flat_indices[is_better], nulls_left_scores[is_better])
        nulls_left[flat_indices] = is_better

    best_scores = np.maximum.reduceat(scores, starts, axis=1) * allowed
    feature = (best_scores >= best_scores.max(axis=0) * (1 - _TIE_TOLERANCE)).argmax(
        axis=0
    )
    best_scores = best_scores[feature, node_indices]
    null_stats = sides.nulls[:, feature, node_indices]
    [max_indices] = (
        ~(
            scores.take((feature * num_columns).repeat(sizes) + np.arange(num_columns))
            < best_scores.repeat(sizes)
        )
    ).nonzero()
    column = max_indices[max_indices.searchsorted(starts)]
    best_indices = feature * num_columns + column
    left_stats = (
        np.array(
            [
                left_sums.take(best_indices),
                sides.rows.take(best_indices % sides.rows.size),
            ]
        )
        + null_stats * nulls_left[best_indices]
    )
    # If a node saw no nulls in training, nulls go to the larger child at prediction time.
    missing_right = np.where(
        null_stats[1], ~nulls_left[best_indices], 2 * left_stats[1] < node_stats[1]
    )
    return _BestSplits(
        best_scores - penalties.score(*node_stats),
        feature,
        sides.value_at(feature, column),
        missing_right,
        node_stats,
        left_stats,
    )


def _find_best_splits_nulls_left(
    sides: SplitCandidates,
    has_nulls: np.ndarray,
    whole: np.ndarray,
    penalties: Penalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices and scores of the best splits that send nulls left, per feature and node with nulls."""
    feature, node = has_nulls.nonzero()
    sizes, (null_sums, null_rows) = sides.sizes[node], sides.nulls[:, feature, node]
    ends = sizes.cumsum()
    positions = np.arange(ends[-1])
    column_offsets = sides.sizes.cumsum()[node] - ends
    flat_indices = (column_offsets + feature * sides.total.shape[1]).repeat(sizes)
    flat_indices += positions
    left_rows = np.broadcast_to(sides.rows, sides.total.shape).take(
        flat_indices
    ) + null_rows.repeat(sizes)
    weights = (
        penalties.take(node)
        .repeat(sizes)
        .side_weights(left_rows, whole[1, node].repeat(sizes))
    )
    left_sums = sides.total.take(flat_indices, mode="wrap")
    left_sums += null_sums.repeat(sizes)
    scores = _score_splits(
        left_sums, weights, whole[0, node], penalties.reg_alpha[node], sizes
    )
    scores *= sides.is_end.take(flat_indices, mode="wrap")
    [max_indices] = (
        scores == np.maximum.reduceat(scores, ends - sizes).repeat(sizes)
    ).nonzero()
    return flat_indices[max_indices], scores[max_indices]


def _score_splits(
    left_sums: np.ndarray,
    weights: Sequence[np.ndarray],
    node_sums: np.ndarray,
    reg_alpha: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Sum the left and right child scores of each candidate split. ``sizes`` is the number of columns per node."""
    l1 = reg_alpha.repeat(sizes) if reg_alpha.any() else None
    scores = node_sums.repeat(sizes) - left_sums
    _score_child(scores, weights[1], l1, out=scores)
    scores += _score_child(left_sums, weights[0], l1)
    return scores


def _score_child(
    residual_sum: np.ndarray,
    weight: np.ndarray,
    l1: np.ndarray | None,
    out: np.ndarray | None = None,
) -> np.ndarray:
    if l1 is not None:
        residual_sum = out = np.abs(residual_sum, out=out)
        np.maximum(residual_sum, l1, out=residual_sum)
        residual_sum -= l1
    scores = np.square(residual_sum, out=out)
    scores *= weight
    return scores
