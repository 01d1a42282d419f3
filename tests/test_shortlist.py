"""Test that pruning split candidates reduces work without changing the fitted trees."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_learner import train_booster, sample
from troyline.models import boosting, trees
from troyline.models.boosting import FitSpec
from troyline.models.settings import PRODUCTION_SETTINGS, BoostingSettings

PARAM_GRID = {
    "learning_rate": [0.01, 0.3, 1.0],
    "min_child_weight": [0, 1, 5, 30],
    "subsample": [0.3, 1.0],
    "colsample_bytree": [0.5, 1.0],
    "colsample_bylevel": [0.5, 1.0],
    "reg_alpha": [0.0, 0.1, 5.0],
    "reg_lambda": [0.0, 0.5, 1e6, 1e200],
    "gamma": [0.0, 0.3],
}


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("depth", [1, 3, 7])
def test_candidate_pruning_matches_exhaustive_split_search(monkeypatch, depth):
    rng, fit_specs = np.random.default_rng(depth), []
    for seed in range(150):
        features, labels = sample(
            seed, rng.choice([1, 2, 7, 60, 200]), rng.choice([0, 0.02, 0.6])
        )
        features[:, 3] = -features[:, 0]
        labels = labels.round(rng.choice([-2, 0, 9])) * rng.choice([1e-9, 1, 1e12])
        params = {name: rng.choice(values) for name, values in PARAM_GRID.items()}
        fit_specs.append(
            FitSpec(
                features,
                labels,
                len(labels),
                BoostingSettings(max_depth=depth, n_estimators=10, **params),
            )
        )
    _, forests = train_booster(*fit_specs)
    monkeypatch.setattr(
        boosting,
        "promising_columns",
        lambda candidates, penalties: np.arange(len(candidates.reach)),
    )
    np.testing.assert_equal(
        [*map(tuple, forests)], [*map(tuple, train_booster(*fit_specs)[1])]
    )


@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(max_depth=3),
        PRODUCTION_SETTINGS,
        replace(PRODUCTION_SETTINGS, min_child_weight=30),
    ],
)
def test_scores_few_split_candidates_per_node(monkeypatch, settings):
    original_best_splits = trees._best_splits
    candidate_counts = []

    def spy_best_splits(candidates, *args):
        candidate_counts.extend(candidates.sizes)
        return original_best_splits(candidates, *args)

    monkeypatch.setattr(trees, "_best_splits", spy_best_splits)
    train_booster(FitSpec(*sample(0, 2000), 2000, replace(settings, n_estimators=10)))
    assert np.mean(candidate_counts) < 10


@pytest.mark.parametrize("missing", [0, 0.1])
def test_scores_few_candidates_when_residuals_are_small_relative_to_l1_penalty(
    monkeypatch, missing
):
    original_best_splits = trees._best_splits
    candidate_counts = []

    def spy_best_splits(candidates, *args):
        candidate_counts.extend(candidates.sizes)
        return original_best_splits(candidates, *args)

    monkeypatch.setattr(trees, "_best_splits", spy_best_splits)
    features, labels = sample(0, 300, missing)
    train_booster(FitSpec(features, labels / 100, 300, PRODUCTION_SETTINGS))
    assert np.mean(candidate_counts) < 5


def test_computes_exact_sums_only_for_candidate_features(monkeypatch):
    original_best_splits = trees._best_splits
    feature_counts = []

    def spy_best_splits(candidates, *args):
        feature_counts.append(candidates.is_end.any(axis=1).sum())
        return original_best_splits(candidates, *args)

    monkeypatch.setattr(trees, "_best_splits", spy_best_splits)
    values = np.random.default_rng(0).normal(size=(2000, 13))
    train_booster(
        FitSpec(
            values[:, 1:],
            values[:, 0],
            2000,
            BoostingSettings(max_depth=1, n_estimators=10),
        )
    )
    assert np.mean(feature_counts) < 2


@pytest.mark.parametrize("winner", [0, 1])
def test_distinguishes_splits_closer_than_float32_precision(winner):
    labels = np.zeros(101)
    features = np.ones((101, 2))
    labels[:2], features[0, 0], features[1, 1] = 1, 0, 0
    labels[winner] += 1e-11
    _, [forest] = train_booster(
        FitSpec(features, labels, 101, BoostingSettings(max_depth=1, n_estimators=1))
    )
    assert forest.feature[forest.feature != trees.LEAF].tolist() == [winner]
