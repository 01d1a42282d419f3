"""Batched gradient boosting of several small models within a single task."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from troyline.models.settings import BoostingSettings
from troyline.models.shortlist import SplitScanStats, promising_columns, concat_ranges
from troyline.models.trees import (
    SplitCandidates,
    Nodes,
    Penalties,
    sample_features,
    get_feature_sample_sizes,
    grow_trees,
)

# Up to this many groups, filtering once per group is faster than sorting.
_SMALL_GROUP_COUNT = 8

# Dropping these low bits makes residual sums fit in 32 bits, which is enough precision to prune nearly all splits.
_DROPPED_BITS = 31

# Conservative upper bound on the float32 rounding error of such a sum.
_ROUNDING = 2**11


class FitSpec(NamedTuple):
    """Data and settings for one model. Rows are in date order, and the first ``train_rows`` are the training set."""

    features: np.ndarray
    labels: np.ndarray
    train_rows: int
    settings: BoostingSettings

    @property
    def pace(self) -> tuple[int, int]:
        """The number of trees and their maximum depth."""
        return self.settings.n_estimators, self.settings.max_depth


class Booster:
    """Trains a batch of models with the same tree count and depth to amortize the cost of array operations.

    Each model is independent of its holdout rows and of the other models in the batch.
    """

    def __init__(self, specs: Sequence[FitSpec], max_bin: int | None = None) -> None:
        """Use every training value as a split candidate, or ``max_bin`` quantiles per feature if given."""
        sizes = self._sizes = np.array([len(spec.labels) for spec in specs])
        settings = [spec.settings for spec in specs]
        self._depth = settings[0].max_depth
        self._trees_grown = 0
        self._quotas = get_feature_sample_sizes(specs[0].features.shape[1], settings)
        self._penalties = Penalties.of(settings)
        self._rates = np.array([config.learning_rate for config in settings])
        self._means = np.array(
            [spec.labels[: spec.train_rows].mean() for spec in specs]
        )

        # One entry per model and row.
        self._model = np.repeat(np.arange(len(specs)), sizes)
        self._position = np.concatenate([np.arange(size) for size in sizes])
        self._held_out = self._position >= np.repeat(
            [spec.train_rows for spec in specs], sizes
        )
        self._chance = np.where(
            self._held_out,
            0,
            np.repeat([config.subsample for config in settings], sizes),
        )
        self._side = 2 * self._model + self._held_out
        self._labels = np.concatenate([spec.labels for spec in specs])
        self._estimates = self._means[self._model]
        self._row = np.arange(len(self._model))
        self._columns = np.vstack(
            [
                _bin_features(spec, max_bin) if max_bin else spec.features
                for spec in specs
            ]
        ).T.copy()
        subset_sizes = np.bincount(self._side, minlength=2 * len(specs))
        self._side_rows = np.where(subset_sizes, subset_sizes, np.nan)

        # One row per feature: each model's training rows in ascending value order, presorted once for all trees.
        self._starts = np.cumsum(sizes) - sizes
        spans = zip(self._starts, [spec.train_rows for spec in specs])
        self._order = np.hstack(
            [
                start + self._columns[:, start : start + size].argsort()
                for start, size in spans
            ]
        )
        values = np.take_along_axis(self._columns, self._order, axis=1)
        # Replace the values with dense ranks in a compact dtype. Nulls get rank 0.
        is_new = np.pad(
            values[:, :-1] < values[:, 1:], [(0, 0), (1, 0)], constant_values=True
        )
        self._ranks = np.where(
            np.isnan(values),
            0,
            is_new.cumsum(axis=1, dtype=np.min_scalar_type(is_new.shape[1])),
        )
        self._nulls = (np.isnan(self._columns) & ~self._held_out).nonzero()

    def add_tree(self) -> Nodes:
        """Add one tree to every model. Each tree's root index is its model's index."""
        self._trees_grown += 1
        rng = np.random.default_rng(self._trees_grown)
        level_masks = sample_features(
            len(self._columns), self._quotas, self._depth, rng
        )
        is_sampled = rng.random(self._sizes.max()).take(self._position) < self._chance
        residuals, node_ids = self._labels - self._estimates, self._model
        [excluded_rows] = (~is_sampled).nonzero()
        residuals[excluded_rows] = 0
        # Quantize residuals to fixed point so their sums are exact regardless of earlier terms in a cumulative sum.
        scales = np.ldexp(
            1.0,
            np.maximum(
                np.frexp(np.add.reduceat(np.abs(residuals), self._starts))[1], -900
            )
            - 61,
        )
        quantized = np.rint(residuals / scales.repeat(self._sizes)).astype(np.int64)

        def find_candidates(
            nodes: Nodes, first_open: int, features: np.ndarray
        ) -> SplitCandidates:
            nonlocal node_ids
            if first_open:
                node_ids = self._step(nodes, node_ids)
            tree_ids = nodes.root[first_open:]
            slot_by_node = np.arange(-first_open, len(tree_ids))
            slot_by_node[:first_open] = len(tree_ids)
            slots = slot_by_node.take(node_ids, mode="clip")
            slots[excluded_rows] = len(tree_ids)
            return self._left_sides(
                slots, quantized, tree_ids, scales, features, next(mask_iter)[features]
            )

        mask_iter = iter(level_masks)
        nodes = grow_trees(find_candidates, level_masks, self._penalties)
        nodes.value[:] *= self._rates[nodes.root]
        self._estimates += nodes.value.take(self._step(nodes, node_ids), mode="clip")
        return nodes

    def held_out_estimates(self) -> list[np.ndarray]:
        """Return each model's current predictions for its holdout rows."""
        sizes = np.bincount(self._model[self._held_out], minlength=len(self._means))
        return np.split(self._estimates[self._held_out], np.cumsum(sizes)[:-1])

    def rmse(self) -> np.ndarray:
        """Return each model's current training and holdout RMSE. The latter is NaN if there are no holdout rows."""
        sse = np.bincount(
            self._side, (self._labels - self._estimates) ** 2, len(self._side_rows)
        )
        return np.sqrt(sse / self._side_rows).reshape(-1, 2)

    def forests(self, trees: Sequence[Nodes]) -> list[Nodes]:
        """Split the ``add_tree`` results into one forest per model, each starting with a single mean-label leaf."""
        trees = [Nodes.roots(self._means), *trees]
        sizes = [len(tree.value) for tree in trees]
        nodes = Nodes.joined(*trees)
        offsets = np.repeat(np.cumsum(sizes) - sizes, sizes)
        forests = []
        for node_ids in np.split(
            np.argsort(nodes.root, kind="stable"),
            np.cumsum(np.bincount(nodes.root))[:-1],
        ):
            forest = Nodes(*[field[node_ids] for field in nodes])
            for pointers in (forest.root, forest.left_child):
                pointers[:] = np.searchsorted(node_ids, pointers + offsets[node_ids])
            forests.append(forest)
        return forests

    def _step(self, nodes: Nodes, node_ids: np.ndarray) -> np.ndarray:
        flat_indices = (nodes.feature.clip(0) * len(self._row)).take(
            node_ids, mode="clip"
        )
        flat_indices += self._row
        return nodes.child(self._columns.take(flat_indices, mode="clip"), node_ids)

    def _left_sides(
        self,
        slots: np.ndarray,
        quantized: np.ndarray,
        tree_ids: np.ndarray,
        scales: np.ndarray,
        feature_ids: np.ndarray,
        feature_mask: np.ndarray,
    ) -> SplitCandidates:
        """Return the pruned split candidates on ``feature_ids`` for the open nodes, which belong to ``tree_ids``.

        ``slots`` maps each row to its open node, or to one past the last node if the row is excluded.
        """
        n_nodes = len(tree_ids)
        sizes, sums = np.zeros((2, n_nodes + 1), np.int64)
        if (tree_ids[1:] > tree_ids[:-1]).all():
            # The nodes are roots, so their rows are contiguous, and excluded rows have a zero residual.
            sizes[:n_nodes], sums[:n_nodes] = [
                np.add.reduceat(x, self._starts) for x in (slots < n_nodes, quantized)
            ]
        else:
            sizes = np.bincount(slots, minlength=n_nodes + 1)
            np.add.at(sums, slots, quantized)
        l2 = np.append(self._penalties.reg_lambda[tree_ids], 1)
        means, l2_offset = (
            sums / (sizes + 2 * l2) * [np.ones(n_nodes + 1), l2]
        ).astype(np.int64)

        feature, row = self._nulls
        slot = slots[row]
        shape = (2, len(self._order), n_nodes + 1)
        flat_index = feature * (n_nodes + 1) + slot
        weights = (quantized[row] * scales[self._model[row]], None)
        null_stats = np.array(
            [
                np.bincount(flat_index, weight, shape[1] * shape[2])
                for weight in weights
            ],
            float,
        )
        null_stats = null_stats.reshape(shape)[:, feature_ids]

        # Rows are already ordered by tree, so group nodes by position within their tree: all first nodes, and so on.
        [active] = sizes[:n_nodes].nonzero()
        if not len(active):
            return SplitCandidates(sizes[:n_nodes], None, None, None, None, null_stats)
        group_ids = np.arange(len(active)) - tree_ids[active].searchsorted(
            tree_ids[active]
        )
        n_groups = int(group_ids.max()) + 1
        group_by_slot = np.full(n_nodes + 1, n_groups)
        group_by_slot[active] = group_ids
        active = active[group_ids.argsort(kind="stable")]

        # Pack each row's group ID into the low bits of its coarse, centered residual so one lookup fetches both.
        group_mask = 2 ** n_groups.bit_length() - 1
        coarse = (quantized >> _DROPPED_BITS).astype(np.int32)
        coarse &= ~group_mask
        coarse += (
            (group_by_slot - (means >> _DROPPED_BITS & ~group_mask))
            .astype(np.int32)
            .take(slots, mode="clip")
        )
        sizes = sizes[active]
        sums = sums[active]
        l2_offset = l2_offset[active]
        tree_ids = tree_ids[active]
        ends, scales = sizes.cumsum(), scales[tree_ids]

        by_node = map(
            partial(self._by_node, coarse, n_groups, group_mask, ends[-1]), feature_ids
        )
        places, *scan_results = _scan_splits(
            by_node, sizes, -l2_offset >> _DROPPED_BITS, feature_mask[:, tree_ids]
        )
        error = 4 * (group_mask + 1) * sizes + ends // 2 + _ROUNDING
        stats = SplitScanStats(
            sizes,
            scales * 2.0**_DROPPED_BITS,
            error,
            sums * scales,
            null_stats[:, :, active],
            *scan_results,
        )
        columns = promising_columns(stats, self._penalties.take(tree_ids))
        node = ends.searchsorted(columns, "right")
        is_end = stats.is_end.take(columns, axis=1)
        rows = columns + 1 - (ends - sizes)[node]

        feature, idx = np.divmod(np.flatnonzero(is_end), len(columns))
        left_sums = np.tile(sums[node], (len(feature_ids), 1))
        thresholds = np.zeros(is_end.shape)
        left_sums[feature, idx], last_row = self._exact_sums(
            quantized, feature_ids, places, feature, columns[idx], rows[idx]
        )
        thresholds[feature, idx] = self._columns[feature_ids[feature], last_row]
        has_candidate = np.zeros(null_stats.shape[1:], bool)
        has_candidate[feature, active[node[idx]]] = True

        by_slot = active[node].argsort(kind="stable")
        left_stats = [
            values.take(by_slot, axis=-1)
            for values in (left_sums * scales[node], rows.astype(float), is_end)
        ]
        counts = np.bincount(active[node], minlength=n_nodes)
        return SplitCandidates(
            counts,
            lambda feature, column: thresholds[feature, by_slot[column]],
            *left_stats,
            null_stats * has_candidate,
        )

    def _by_node(
        self,
        coarse: np.ndarray,
        n_groups: int,
        group_mask: int,
        n_rows: int,
        feature: int,
    ) -> tuple:
        """Return the positions, residuals and ranks of the ``n_rows`` active rows, sorted by node and feature value.

        The positions index into the presorted order of ``feature``, and are None if that order can be used as is.
        """
        coarse = coarse.take(self._order[feature], mode="wrap")
        ranks = self._ranks[feature]
        if n_groups == 1 and n_rows == len(coarse):
            return None, coarse, ranks
        group_ids = coarse.astype(np.min_scalar_type(group_mask))
        group_ids &= group_mask
        places = _argsort_by_key(group_ids, n_groups)[:n_rows]
        return places, coarse.take(places, mode="wrap"), ranks.take(places, mode="wrap")

    def _exact_sums(
        self,
        quantized: np.ndarray,
        feature_ids: np.ndarray,
        places: Sequence[np.ndarray | None],
        feature: np.ndarray,
        column: np.ndarray,
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact residual sum and last row of each candidate's left child, whose size is given by ``rows``.

        Candidates must be sorted by ``feature`` and ``column``. Each sum continues from the previous one for the
        same feature and node, so no element is read twice.
        """
        node = feature * len(quantized) + column - rows
        counts = rows.copy()
        counts[1:] -= rows[:-1] * (node[1:] == node[:-1])
        bounds = np.append(0, counts.cumsum())
        indices = concat_ranges(column + 1 - counts, counts)
        spans = pairwise(
            bounds[feature.searchsorted(np.arange(len(feature_ids) + 1))].tolist()
        )
        for feature_id, positions, (start, stop) in zip(feature_ids, places, spans):
            chunk = indices[start:stop]
            chunk[:] = self._order[feature_id].take(
                chunk if positions is None else positions.take(chunk), mode="wrap"
            )
        segment_sums = np.add.reduceat(quantized.take(indices), bounds[:-1])
        prefix_sums = segment_sums.cumsum()
        return (
            prefix_sums - (prefix_sums - segment_sums)[node.searchsorted(node)],
            indices[bounds[1:] - 1],
        )


def _scan_splits(
    features: Iterable[tuple],
    sizes: np.ndarray,
    start: np.ndarray,
    feature_mask: np.ndarray,
) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row positions and the ``lead``, ``reach`` and ``is_end`` fields of ``SplitScanStats``.

    ``features`` yields the ``_by_node`` result for each feature. Each node's cumulative sum begins at its ``start``.
    Processing one feature at a time keeps the arrays in the CPU cache.
    """
    last = sizes.cumsum() - 1
    first, width = last + 1 - sizes, last[-1] + 1
    centered_sums = np.empty((len(feature_mask), width), np.int32)
    is_end = np.empty((len(feature_mask), width), bool)
    extrema = np.zeros((2, width), np.int32)
    buffer = np.zeros(width + 2, np.int32)
    offsets = None
    (min_sums, max_sums), interleaved, even_width = extrema, buffer[2:], width // 2 * 2
    is_end[:, -1] = False
    places, is_unmasked = [], feature_mask.all(axis=1)
    for feature, (positions, coarse, ranks) in enumerate(features):
        prefix_sums = centered_sums[feature]
        is_boundary = is_end[feature]
        np.less(ranks[:-1], ranks[1:], out=is_boundary[:-1])
        if not is_unmasked[feature]:
            is_boundary &= feature_mask[feature].repeat(sizes)
        if offsets is None:
            # Offset each node's first element to cancel the previous node's total, so one cumsum covers all nodes.
            offsets = start.astype(np.int32)
            offsets[1:] -= (offsets + np.add.reduceat(coarse, first, dtype=np.int32))[
                :-1
            ]
        np.add.at(coarse, first, offsets)
        # Sum even and odd elements at once as the halves of an int64. The carry between them is at most 1 per pair.
        coarse[:even_width].view(np.int64).cumsum(
            out=interleaved[:even_width].view(np.int64)
        )
        np.add(interleaved, buffer[1:-1], out=prefix_sums)
        prefix_sums *= is_boundary
        np.minimum(min_sums, prefix_sums, out=min_sums)
        np.maximum(max_sums, prefix_sums, out=max_sums)
        places.append(positions)
    is_end[:, last] = False
    return places, centered_sums, extrema.T, is_end


def _argsort_by_key(keys: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the indices that stably sort the keys below ``n_groups``. Indices of other keys may follow."""
    if n_groups > _SMALL_GROUP_COUNT:
        return keys.argsort(kind="stable")
    groups = [(keys == key).nonzero()[0] for key in range(n_groups)]
    return np.concatenate(groups) if n_groups > 1 else groups[0]


def _bin_features(spec: FitSpec, max_bin: int) -> np.ndarray:
    """Return the features with each training value rounded up to one of at most ``max_bin`` quantile bin edges."""
    features = spec.features.copy()
    for column in features[: spec.train_rows].T:
        values = np.sort(column[not_null := ~np.isnan(column)])
        if len(np.unique(values)) > max_bin:
            bin_edges = values[np.arange(1, max_bin + 1) * len(values) // max_bin - 1]
            column[not_null] = bin_edges[bin_edges.searchsorted(column[not_null])]
    return features
