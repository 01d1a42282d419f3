"""Model job tests: exact comparisons where no learner is involved, and holdout accuracy checks otherwise."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, stopped_during_write, collect_sorted_rows
from troyline.domain import FEATURES
from troyline.models.boosting import Booster, FitSpec
from troyline.models.problem import PER_DATASET
from troyline.models.settings import BoostingSettings
from troyline.plans import scoring
from troyline.queries.features_sql import (
    FOLD_MEMBERSHIP,
    SEARCH_CANDIDATES,
    SPLIT_BOUNDS,
    SPLIT_ROWS,
)
from troyline.queries.inputs import load_datasets, read

DATASET_DATE_KEYS = ["dataset_id", "obs_date"]


def to_indexed_pandas(rows, keys=DATASET_DATE_KEYS):
    table = rows.toArrow() if hasattr(rows, "toArrow") else rows
    return table.to_pandas().set_index(keys, verify_integrity=True).sort_index()


def rmse_by_group(errors, group_by="dataset_id"):
    return np.sqrt((errors**2).groupby(group_by).mean())


def assert_beats_mean_baseline(predictions, rows):
    rows = rows.loc[predictions.index]
    assert np.isfinite(predictions).all()
    assert ((rows.gold_open - predictions) ** 2).sum() < (
        (rows.gold_open - rows.train_mean) ** 2
    ).sum()


def reference_fold_errors(dataset, settings):
    """Return the training, validation and baseline RMSE of each fold, fitting the folds sequentially."""
    train = dataset[dataset.split == "train"]
    features = train[list(FEATURES)].to_numpy()
    labels = train.gold_open.to_numpy()
    fold_size = len(train) // 12
    errors = []
    for cutoff in range(len(train) - 11 * fold_size, len(train), fold_size):
        booster = Booster(
            [FitSpec(features[:cutoff], labels[:cutoff], cutoff, settings)]
        )
        [forest] = booster.forests(
            [booster.add_tree() for _ in range(settings.n_estimators)]
        )
        residuals = labels - forest.estimate(features)
        residual_sets = [
            residuals[:cutoff],
            residuals[cutoff : cutoff + fold_size],
            labels[cutoff : cutoff + fold_size] - labels[:cutoff].mean(),
        ]
        errors.append([np.sqrt(np.mean(values**2)) for values in residual_sets])
    return np.array(errors)


@pytest.fixture(scope="module")
def rows(tables):
    """Return the rows of datasets with enough training data, joined to their training label statistics."""
    statement = f"""
        SELECT *, NOT (low < gold_open AND gold_open < high) AS outside FROM {SPLIT_ROWS} JOIN (
            SELECT dataset_id, avg(gold_open) AS train_mean, min(gold_open) AS low, max(gold_open) AS high
            FROM {SPLIT_ROWS} WHERE split = 'train' GROUP BY ALL HAVING count(*) >= 12) USING (dataset_id)"""
    return to_indexed_pandas(run_sql(statement, tables))


@pytest.fixture(scope="module")
def holdout(rows):
    return rows[rows.split == "test"]


def test_interrupted_refit_keeps_stored_scaler_and_models_consistent(
    spark, tables, store
):
    folds_df = PER_DATASET.folded(load_datasets(spark, tables).where("dataset_id = 7"))
    valuer = scoring.Valuer.fit(
        store, folds_df, PER_DATASET, BoostingSettings(n_estimators=1)
    )
    with stopped_during_write("models"):
        scoring.Valuer.fit(
            store,
            folds_df.withColumn("cpi", F.lit(1.0)),
            PER_DATASET,
            BoostingSettings(n_estimators=1),
        )
    assert collect_sorted_rows(
        scoring.Valuer.load(store).scaler
    ) == collect_sorted_rows(valuer.scaler)
