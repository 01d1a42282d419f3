"""Tests comparing the local tree learner to an exhaustive split search, and the pooled learner to the local one."""

import tracemalloc
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from tests.support import create_df
from troyline.models import training
from troyline.models.boosting import Booster, FitSpec
from troyline.models.pooled import fit_pooled, predict_pooled
from troyline.models.settings import PRODUCTION_SETTINGS, BoostingSettings
from troyline.models.shapley import compute_shapley_values
from troyline.models.trees import LEAF


def sample(seed, rows=60, missing_rate=0.1):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(rows, 4)).round(1)
    labels = (
        3 * features[:, 0] + features[:, 1] * features[:, 2] + rng.normal(size=rows)
    )
    return np.where(rng.random(features.shape) < missing_rate, np.nan, features), labels


def train_booster(*fit_specs, **options):
    booster = Booster(fit_specs, **options)
    return booster, booster.forests(
        [booster.add_tree() for _ in range(fit_specs[0].settings.n_estimators)]
    )


def reference_tree_predictions(features, residuals, settings, depth):
    """Return each row's leaf value by searching every feature, threshold and missing-value direction."""

    def compute_regularized_stats(node_residuals):
        return (
            np.sign(node_residuals.sum())
            * max(abs(node_residuals.sum()) - settings.reg_alpha, 0),
            len(node_residuals) + settings.reg_lambda,
        )

    def score(node_residuals):
        total, weight = compute_regularized_stats(node_residuals)
        return total**2 / weight

    candidate_splits = [
        (column <= threshold) | (np.isnan(column) & nulls_left)
        for column in features.T
        for threshold in np.unique(column[~np.isnan(column)])[:-1]
        for nulls_left in (False, True)
    ]
    valid_splits = [
        left_mask
        for left_mask in candidate_splits
        if depth
        and min(left_mask.sum(), (~left_mask).sum()) >= settings.min_child_weight
    ]
    gains = [
        score(residuals[left_mask]) + score(residuals[~left_mask]) - score(residuals)
        for left_mask in valid_splits
    ]
    predictions = np.full(
        len(residuals), np.divide(*compute_regularized_stats(residuals))
    )
    if max(gains, default=0) > settings.gamma:
        left_mask = valid_splits[np.argmax(gains)]
        for child_mask in (left_mask, ~left_mask):
            predictions[child_mask] = reference_tree_predictions(
                features[child_mask], residuals[child_mask], settings, depth - 1
            )
    return predictions


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(max_depth=1, reg_lambda=0),
        BoostingSettings(max_depth=2),
        BoostingSettings(max_depth=3, reg_alpha=2.0, reg_lambda=5.0),
        BoostingSettings(max_depth=3, min_child_weight=12),
        BoostingSettings(max_depth=40, gamma=3.0, learning_rate=0.1),
    ],
)
def test_boosting_matches_exhaustive_split_search(settings):
    features, labels = sample(0)
    expected = np.full(len(labels), labels.mean())
    for _ in range(8):
        expected += settings.learning_rate * reference_tree_predictions(
            features, labels - expected, settings, settings.max_depth
        )
    _, [forest] = train_booster(
        FitSpec(features, labels, len(labels), replace(settings, n_estimators=8))
    )
    np.testing.assert_allclose(forest.estimate(features), expected, atol=1e-9)


def test_model_is_independent_of_other_batched_fits_and_holdout_rows():
    features, labels = sample(1, rows=50)
    _, [standalone_forest] = train_booster(
        FitSpec(features[:30], labels[:30], 30, PRODUCTION_SETTINGS)
    )
    other_spec = FitSpec(
        *sample(2, rows=900), 800, replace(PRODUCTION_SETTINGS, learning_rate=0.5)
    )
    booster, [_, batched_forest] = train_booster(
        other_spec, FitSpec(features, labels, 30, PRODUCTION_SETTINGS)
    )
    np.testing.assert_equal(tuple(batched_forest), tuple(standalone_forest))
    np.testing.assert_array_equal(
        booster.held_out_estimates()[1], standalone_forest.estimate(features[30:])
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("rows", [1, 2, 40])
def test_constant_features_are_never_split(rows):
    features = np.column_stack(
        [np.full(rows, np.nan), np.ones(rows), np.where(np.arange(rows) % 2, np.nan, 1)]
    )
    settings = replace(PRODUCTION_SETTINGS, subsample=0.3, reg_lambda=0)
    _, [forest] = train_booster(
        FitSpec(features, np.arange(rows) % 2 * 10.0, rows, settings)
    )
    assert (forest.feature == LEAF).all()
    assert np.isfinite(forest.estimate(features)).all()


def test_colsample_bytree_limits_features_per_tree():
    _, [forest] = train_booster(
        FitSpec(
            *sample(3, rows=200),
            200,
            BoostingSettings(max_depth=4, colsample_bytree=0.5, n_estimators=30)
        )
    )
    features_per_tree = [
        set(forest.feature[forest.root == root]) - {LEAF}
        for root in np.unique(forest.root)
    ]
    assert max(map(len, features_per_tree)) == 2
    assert set.union(*features_per_tree) == {0, 1, 2, 3}


def test_subsample_limits_training_rows_per_tree():
    features = np.arange(400.0)[:, None]
    labels = np.random.default_rng(4).normal(size=400)
    overfit_settings = BoostingSettings(
        max_depth=99, learning_rate=1, n_estimators=1, subsample=0.7, reg_lambda=0
    )
    _, [forest] = train_booster(FitSpec(features, labels, 400, overfit_settings))
    assert np.isclose(forest.estimate(features), labels).mean() == pytest.approx(
        0.7, abs=0.07
    )


@pytest.mark.parametrize(
    "setting",
    [{"subsample": 0}, {"subsample": 1.5}, {"max_depth": 0}, {"gamma": np.nan}],
)
def test_out_of_range_setting_is_reported_by_name(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        BoostingSettings(**setting)


def fit_predict_pooled(spark, features, labels, settings, num_partitions):
    rows = [
        (i, [None if np.isnan(x) else x for x in row], y)
        for i, (row, y) in enumerate(zip(features, labels))
    ]
    train_df = create_df(
        spark, "id int, features array<double>, label double", rows
    ).repartition(num_partitions)
    trees = fit_pooled(train_df, ["id"], features.shape[1], settings)
    return (
        train_df.select("id", predict_pooled(trees, "features"))
        .toArrow()
        .sort_by("id")[1]
        .to_numpy()
    )


def test_distributed_training_matches_local_training(spark):
    features, labels = sample(5, rows=500)
    labels -= labels.mean()
    settings = BoostingSettings(
        max_depth=3,
        n_estimators=12,
        min_child_weight=8,
        reg_alpha=1.0,
        reg_lambda=2.0,
        gamma=4.0,
    )
    _, [forest] = train_booster(FitSpec(features, labels, len(labels), settings))
    np.testing.assert_allclose(
        fit_predict_pooled(spark, features, labels, settings, 3),
        forest.estimate(features),
        atol=1e-4,
    )


def test_subsampled_pooled_training_is_independent_of_partitioning(spark):
    features, labels = sample(6, rows=3000)
    features += np.random.default_rng(6).random(features.shape)
    inputs = (spark, features, labels, replace(PRODUCTION_SETTINGS, n_estimators=3))
    np.testing.assert_array_equal(
        fit_predict_pooled(*inputs, 1), fit_predict_pooled(*inputs, 7)
    )


def test_both_learners_fit_tail_of_skewed_feature(spark):
    x = np.append(np.random.default_rng(7).lognormal(0, 0.75, 2000) - 1.3, [2.3, 8.0])
    settings = BoostingSettings(max_depth=3, n_estimators=8, learning_rate=0.7)
    _, [forest] = train_booster(FitSpec(x[:, None], x, len(x), settings))
    np.testing.assert_allclose(forest.estimate(x[-2:, None]), [2.3, 8.0], atol=0.2)
    np.testing.assert_allclose(
        fit_predict_pooled(spark, x[:, None], x, settings, 2)[-2:],
        [2.3, 8.0],
        rtol=0.15,
    )


def test_max_bin_restricts_splits_to_quantiles():
    x = np.arange(100.0)
    _, [forest] = train_booster(
        FitSpec(x[:, None], x, 100, BoostingSettings(n_estimators=5)), max_bin=4
    )
    assert set(forest.threshold[forest.feature != LEAF]) == {24, 49, 74}


def test_shapley_values_match_average_over_all_feature_permutations():
    features, labels = sample(8, rows=46)
    features[:, 3] = 1.0
    _, [forest] = train_booster(
        FitSpec(features, labels, 40, BoostingSettings(max_depth=3, n_estimators=6))
    )
    shapley_values = compute_shapley_values(forest, features, np.arange(46) < 40)
    feature_orders = list(permutations(range(4)))
    for row, actual in zip(features[40:], shapley_values):
        expected = np.zeros(4)
        for order in feature_orders:
            coalition_inputs = [
                np.where(np.isin(range(4), order[:coalition_size]), row, features[:40])
                for coalition_size in range(5)
            ]
            expected[list(order)] += np.diff(
                [forest.estimate(rows).mean() for rows in coalition_inputs]
            ) / len(feature_orders)
        np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert not shapley_values[:, 3].any()


def test_add_tree_peak_memory_is_bounded():
    rng = np.random.default_rng(9)
    features = np.where(
        rng.random((4000, 12)) < 0.01, np.nan, rng.normal(size=(4000, 12))
    )
    booster = Booster(
        [FitSpec(features, rng.normal(size=4000), 4000, BoostingSettings(max_depth=2))]
    )
    tracemalloc.start()
    try:
        booster.add_tree()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * features.nbytes


def test_fits_with_same_column_sampling_are_batched_together():
    rows = training._ROWS_PER_BATCH // 2
    fits = [
        (
            FitSpec(
                *sample(0, rows), rows, BoostingSettings(colsample_bytree=fraction)
            ),
            (),
        )
        for fraction in (0.4, 0.9, 0.4, 0.9)
    ]
    groups = [
        [fit.settings.colsample_bytree for fit in group]
        for group, _ in training._boost_in_groups(fits)
    ]
    assert groups == [[0.4, 0.4], [0.9, 0.9]]


def test_small_fits_are_vectorized_in_large_batches():
    fits = [(FitSpec(*sample(0, 200), 200, BoostingSettings()), ())] * 1500
    assert len(list(training._boost_in_groups(fits))) == 2
