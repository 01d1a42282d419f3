"""Prune split candidates that can't be a node's best, so only a few need exact summation and scoring.

Let ``l`` and ``r`` be the child weights: row count plus the L2 penalty. A split's centered sum (``lead``) is the
left child's residual sum minus its weighted share of the node's ``total``. Its ``merit`` is the square root of its
score, including both penalties. Merit is convex in the centered sum, so among splits with the same left row count,
the best has the minimum or maximum centered sum. An error in that sum changes the merit by at most
``sqrt(1 / l + 1 / r)`` times the error. Pruning only splits that lose even allowing for this leaves the tree unchanged.
"""

from typing import NamedTuple

import numpy as np

from troyline.models.trees import Penalties

# Relative tolerance, well above both float32 rounding error and the gap between scores treated as tied.
_ERROR_MARGIN = 1e-5

# Larger than any centered sum in quantized units.
_EXCLUSION_SENTINEL = 2.0**36

# With an L2 penalty this large, all child weights are equal at float32 precision.
_MAX_L2 = 1e12


class SplitScanStats(NamedTuple):
    """Split statistics with one row per feature and ``sizes`` columns per node, one per sample in ascending order.

    ``lead`` holds the centered sums in the node's ``units``, accurate to within its ``error``, and is 0 between equal
    feature values. ``reach`` holds their minimum and maximum per column. ``total`` is each node's residual sum.
    ``nulls`` and ``is_end`` are as in ``SplitCandidates``.
    """

    sizes: np.ndarray
    units: np.ndarray
    error: np.ndarray
    total: np.ndarray
    nulls: np.ndarray
    lead: np.ndarray
    reach: np.ndarray
    is_end: np.ndarray


class _Cuts(NamedTuple):
    """Per-column child weights, plus the node's regularized mean residual and L1 penalty in quantized units."""

    left: np.ndarray
    right: np.ndarray
    mean: np.ndarray
    l1: np.ndarray

    def take(self, columns: np.ndarray) -> "_Cuts":
        return _Cuts(*[values.take(columns, mode="wrap") for values in self])

    def merit(self, centered_sums: np.ndarray) -> np.ndarray:
        """Return the square root of each split's score, given one or more ``centered_sums`` per column."""
        centered_sums = centered_sums.astype(np.float32)
        sides = centered_sums + self.mean * self.left, np.subtract(
            centered_sums, self.mean * self.right, out=centered_sums
        )
        for side, weight in zip(sides, (self.left, self.right)):
            np.maximum(np.abs(side, out=side), self.l1, out=side)
            side -= self.l1
            side *= side
            side /= weight
        return np.sqrt(np.add(*sides, out=centered_sums), out=centered_sums)


def promising_columns(stats: SplitScanStats, penalties: Penalties) -> np.ndarray:
    """Return the columns that may contain or tie with a node's best split, plus each node's last column.

    Clears ``stats.is_end`` in place for all pruned candidates.
    """
    sizes = stats.sizes
    l2 = np.minimum(penalties.reg_lambda, _MAX_L2)
    width = len(stats.reach)
    ends, weight = sizes.cumsum(), sizes + 2 * l2
    starts = ends - sizes
    min_rows = np.minimum(
        np.maximum(np.ceil(penalties.min_child_weight), 1), sizes
    ).astype(int)
    with np.errstate(over="ignore"):
        baseline = (penalties.score(stats.total, sizes) + penalties.gamma) * (
            penalties.reg_lambda / l2
        )
        baseline, l1 = np.fmin(
            [np.sqrt(baseline), penalties.reg_alpha] / stats.units, _EXCLUSION_SENTINEL
        )

    position = np.arange(1, width + 1, dtype=np.int32).astype(np.float32)
    penalty = _repeat_as_float32(l2, sizes)
    left = position - _repeat_as_float32(starts, sizes) + penalty
    right = _repeat_as_float32(ends, sizes) - position + penalty
    # A node's last column is not a valid split, and its right weight would be zero without an L2 penalty.
    right[ends - 1] = 1
    splits = _Cuts(
        left,
        right,
        _repeat_as_float32(stats.total / stats.units / weight, sizes),
        _repeat_as_float32(l1, sizes),
    )
    merit = np.maximum(*map(splits.merit, stats.reach.T))
    error_bound = np.sqrt(1 / left + 1 / right)
    error_bound *= _repeat_as_float32(stats.error, sizes)
    merit[concat_ranges(starts, min_rows - 1)] = merit[
        concat_ranges(ends - min_rows, min_rows)
    ] = -np.inf
    min_merit = np.maximum(
        np.maximum.reduceat(merit - error_bound, starts), baseline
    ) * (1 - _ERROR_MARGIN)
    nulls_left, min_merit = _shortlist_nulls_left_splits(
        stats, splits, error_bound, weight, min_rows, min_merit
    )

    cutoff = np.subtract(
        _repeat_as_float32(min_merit, sizes), error_bound, out=error_bound
    )
    [columns] = (merit >= cutoff).nonzero()
    feature, idx = (
        splits.take(columns).merit(stats.lead.take(columns, axis=1)) >= cutoff[columns]
    ).nonzero()
    flat_indices = np.concatenate([feature * width + columns[idx], nulls_left])
    flat_indices = flat_indices[stats.is_end.take(flat_indices)]
    stats.is_end.fill(False)
    stats.is_end.put(flat_indices, True)
    is_selected = np.zeros(width, bool)
    is_selected[flat_indices % width] = is_selected[ends - 1] = True
    return np.flatnonzero(is_selected)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each pair of ``starts`` and ``counts``."""
    indices = (starts - counts.cumsum() + counts).repeat(counts)
    indices += np.arange(len(indices))
    return indices


def _repeat_as_float32(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).repeat(counts)


def _shortlist_nulls_left_splits(
    stats: SplitScanStats,
    splits: _Cuts,
    error_bound: np.ndarray,
    weight: np.ndarray,
    min_rows: np.ndarray,
    min_merit: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of splits that may be best with nulls sent left, and ``min_merit`` updated for them.

    ``error_bound`` is the maximum merit error per column. ``weight`` is the combined weight of a node's children,
    each of which needs at least ``min_rows`` rows.
    """
    if not stats.nulls[1].any():
        return np.empty(0, int), min_merit
    sizes, (null_total, null_rows), (min_sums, max_sums) = (
        stats.sizes,
        stats.nulls,
        stats.reach.T,
    )
    ends = sizes.cumsum()
    null_centered_sums = null_total / stats.units - null_rows * (
        stats.total / stats.units / weight
    )

    # A split scores at most total**2 / (l + r) + lead**2 * (l + r) / (l * r), with lead shrunk by the L1 penalty.
    # Nulls add to a child's centered sum and row count. Prefilter columns using the largest additions of any feature.
    sum_bound = np.maximum(-min_sums, max_sums).astype(np.float32)
    sum_bound += _repeat_as_float32(
        np.abs(null_centered_sums).max(axis=0) + stats.error, sizes
    )
    sum_bound -= np.minimum(sum_bound, splits.l1)
    min_gain = _repeat_as_float32(
        np.maximum(min_merit**2 - (stats.total / stats.units) ** 2 / weight, 0)
        / weight,
        sizes,
    )
    with np.errstate(over="ignore"):
        [candidates] = (
            sum_bound**2
            >= (splits.right - _repeat_as_float32(null_rows.max(axis=0), sizes))
            * splits.left
            * min_gain
        ).nonzero()

    # With nulls sent left, the child weights equal those of the column shifted right by the null count.
    feature, node = null_rows.nonzero()
    null_counts = null_rows[feature, node].astype(int)
    first = candidates.searchsorted(
        (ends - sizes)[node] + np.maximum(min_rows[node] - null_counts - 1, 0)
    )
    counts = np.maximum(
        candidates.searchsorted((ends - min_rows)[node] - null_counts) - first, 0
    )
    columns = candidates.take(concat_ranges(first, counts))
    flat_indices = (feature * len(error_bound)).repeat(counts) + columns
    columns += null_counts.repeat(counts)
    centered_sums = stats.lead.take(flat_indices).astype(
        np.float32
    ) + _repeat_as_float32(null_centered_sums[feature, node], counts)
    merit = splits.take(columns).merit(centered_sums)
    error_bound = error_bound.take(columns)
    min_merit = min_merit.copy()
    [selected] = (
        (merit + error_bound >= _repeat_as_float32(min_merit[node], counts))
        & stats.is_end.take(flat_indices)
    ).nonzero()
    merit = merit[selected]
    error_bound = error_bound[selected]
    node = ends.searchsorted(columns[selected], "right")
    np.maximum.at(
        min_merit, node, (merit - error_bound).astype(float) * (1 - _ERROR_MARGIN)
    )
    return flat_indices[selected[merit + error_bound >= min_merit[node]]], min_merit
