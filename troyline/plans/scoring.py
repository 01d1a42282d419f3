"""Train a model per dataset and score its holdout set.

``rows`` has one row per dataset and date. The jobs write these tables under their storage root:

- ``scaler``, ``training_ranges`` and ``models``: the artifacts needed to score new rows,
- ``results`` and ``holdout_rmse``: the holdout predictions and their error,
- ``backtest_estimates``, ``backtest_folds`` and ``backtest_summary``: the walk-forward validation results.
"""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.functions.metrics import rmse
from troyline.models.hybrid import with_lag_corrected_average
from troyline.models.pooled import fit_pooled, predict_pooled
from troyline.models.problem import RegressionProblem
from troyline.models.settings import PRODUCTION_SETTINGS, BoostingSettings
from troyline.models.shapley import explain_holdout
from troyline.models.training import apply_models, fit_folds, fit_models
from troyline.operators.guard import apply_range_guard, with_training_range
from troyline.operators.scaling import fit_moments, standardize
from troyline.operators.splits import is_train
from troyline.plans.features import (
    filter_complete_rows,
    lag_features,
    compute_training_moments,
)
from troyline.runtime import cached, run_concurrently
from troyline.sources.store import Store


class Valuer(NamedTuple):
    """The persisted scaler, training ranges and models for a set of datasets."""

    scaler: DataFrame
    training_ranges: DataFrame
    models: DataFrame

    @classmethod
    def fit(
        cls,
        store: Store,
        folded: DataFrame,
        problem: RegressionProblem,
        settings: BoostingSettings | DataFrame,
    ) -> "Valuer":
        """Fit all three artifacts on the training rows and save them under one version label, models last."""
        ranges = (
            folded.filter(is_train())
            .groupBy(problem.key)
            .agg(
                F.min(problem.label).alias("min_range"),
                F.max(problem.label).alias("max_range"),
                F.max("obs_date").alias("trained_through"),
            )
        )
        version_label = f"fit-{uuid.uuid4().hex}"
        scaler, ranges = store.save_all(
            version_label,
            scaler=compute_training_moments(folded, problem),
            training_ranges=ranges,
        )
        models = fit_models(problem.examples(folded, scaler), problem, settings)
        return cls(scaler, ranges, store.save("models", models, version_label))

    @classmethod
    def load(cls, store: Store) -> "Valuer | None":
        """Load the artifacts of the last completed ``fit``, if any, ignoring partial writes from interrupted fits."""
        models_version = store.table("models").latest()
        return models_version and cls(
            *[store.table(name).read(models_version.label) for name in cls._fields]
        )

    def value(self, rows: DataFrame, problem: RegressionProblem) -> DataFrame:
        """Score rows after their model's training cutoff, adding ``predicted`` and the range-guarded ``estimate``."""
        out_of_sample = rows.join(self.training_ranges, problem.key).filter(
            F.col("obs_date") > F.col("trained_through")
        )
        predictions = apply_models(
            problem.examples(out_of_sample, self.scaler), self.models, problem
        )
        return apply_range_guard(
            predictions, problem.label, "predicted", problem.fallback
        )


class ScoringResult(NamedTuple):
    """The persisted outputs of ``run_scoring``."""

    valuer: Valuer
    results: DataFrame
    holdout_rmse: DataFrame


def run_scoring(
    store: Store,
    folded: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings | DataFrame = PRODUCTION_SETTINGS,
) -> ScoringResult:
    """Fit on all standardized training rows, score the holdout with the range guard, and save its RMSE.

    The results include the date and the unscaled features. The estimate column is named after the label, as in
    ``gold_open_pred``, and ``uncorrected`` holds the raw model prediction.
    """
    valuer = Valuer.fit(store, folded, problem, settings)
    output_columns = [
        problem.key,
        "obs_date",
        *dict.fromkeys([*problem.features, problem.fallback]),
        problem.label,
    ]
    estimate = F.col("estimate").alias(f"{problem.label}_pred")
    scored = valuer.value(folded.filter(~is_train()).select(*output_columns), problem)
    results = store.save(
        "results",
        scored.select(
            *output_columns,
            "outside_range",
            estimate,
            "error",
            F.col("predicted").alias("uncorrected"),
        ),
    )
    metrics = results.groupBy(problem.key).agg(
        F.min("obs_date").alias("first_test_date"),
        F.count_if("outside_range").alias("outside_rows"),
        rmse(F.col(problem.label) - F.col("uncorrected")).alias("raw_rmse"),
        rmse(F.col("error")).alias("corrected_rmse"),
    )
    return ScoringResult(valuer, results, store.save("holdout_rmse", metrics))


class BacktestResult(NamedTuple):
    """The persisted outputs of ``run_backtest``: validation estimates by date, RMSE by fold, mean RMSE by dataset."""

    estimates: DataFrame
    folds: DataFrame
    summary: DataFrame


def run_backtest(
    store: Store,
    folded: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings | DataFrame = PRODUCTION_SETTINGS,
) -> BacktestResult:
    """Refit on each fold's training split and report training and validation RMSE with a training-mean baseline.

    Scaling is skipped because tree splits are scale-invariant.
    """
    with cached(
        fit_folds(problem.examples(folded), problem, settings, problem.validation_folds)
    ) as fitted:
        folds = fitted.select(
            problem.key,
            "fold",
            F.col("train_rows").cast("bigint"),
            F.size("held_out").cast("bigint").alias("validation_rows"),
            F.element_at("train_curve", -1).alias("train_rmse"),
            F.element_at("held_out_curve", -1).alias("validation_rmse"),
            F.element_at("held_out_curve", 1).alias("baseline_rmse"),
        )
        summary = folds.groupBy(problem.key).agg(
            F.avg("validation_rmse").alias("mean_validation_rmse")
        )
        estimates = fitted.select(problem.key, "fold", F.inline("held_out"))
        return BacktestResult(
            *store.save_all(
                backtest_estimates=estimates,
                backtest_folds=folds,
                backtest_summary=summary,
            )
        )


def run_train_and_score(
    store: Store,
    rows: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Run the production model job: cross-validate ``settings``, refit, and return the saved results."""
    with cached(problem.folded(rows)) as folded:
        scoring_result, _ = run_concurrently(
            store.spark,
            partial(run_scoring, store, folded, problem, settings),
            partial(run_backtest, store, folded, problem, settings),
        )
    return scoring_result.results


def fit_and_predict(
    folded: DataFrame,
    rows: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit a model on each dataset's training rows and add its raw prediction to ``rows`` as ``predicted``."""
    return apply_models(
        problem.examples(rows),
        fit_models(problem.examples(folded), problem, settings),
        problem,
    )


def compute_feature_contributions(
    folded: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Return the Shapley contributions to the ``fit_and_predict`` predictions, one per holdout row and ``feature``."""
    examples = problem.examples(folded)
    explained = explain_holdout(
        examples, fit_models(examples, problem, settings), problem
    )
    feature_structs = F.arrays_zip(
        F.lit(list(problem.features)), "features", "contributions"
    )
    exploded_features = F.inline(feature_structs).alias(
        "feature", "feature_value", "contribution"
    )
    return explained.select(
        problem.key, "obs_date", exploded_features, "base_value", "predicted"
    )


def compute_stump_loss_curve(
    folded: DataFrame,
    problem: RegressionProblem,
    learning_rate: float = 0.1,
    n_estimators: int = 100,
) -> DataFrame:
    """Return training and holdout RMSE per boosting round for unregularized decision stumps, starting at round 0.

    Rows with missing features are excluded.
    """
    stump_settings = BoostingSettings(
        max_depth=1,
        learning_rate=learning_rate,
        n_estimators=n_estimators,
        reg_lambda=0.0,
    )
    examples = problem.examples(filter_complete_rows(folded, problem))
    return (
        fit_folds(examples, problem, stump_settings, [problem.holdout_fold])
        .select("*", F.posexplode("train_curve").alias("round_no", "train_rmse"))
        .select(
            problem.key,
            "round_no",
            "train_rmse",
            F.get("held_out_curve", "round_no").alias("test_rmse"),
        )
    )


def predict_next_day(
    folded: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Return the holdout with an ``estimate`` whose features, range check and fallback use only the previous row."""
    lagged = lag_features(
        with_training_range(folded, problem.key, problem.label, is_train()), problem
    )
    holdout = fit_and_predict(lagged, lagged.filter(~is_train()), problem, settings)
    return apply_range_guard(
        holdout,
        problem.label,
        "predicted",
        problem.fallback,
        tested=f"previous_{problem.label}",
    )


def predict_hybrid(
    folded: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Return the holdout with an ``estimate`` from trees inside the training range and a linear model outside it."""
    rows_with_range = with_training_range(
        folded, problem.key, problem.label, is_train()
    )
    holdout = with_lag_corrected_average(
        rows_with_range, problem, "linear_estimate"
    ).filter(~is_train())
    # The linear estimate needs a moving average, so use the tree prediction where that is missing.
    fallback = F.coalesce("linear_estimate", "predicted")
    predictions = fit_and_predict(folded, holdout, problem, settings).withColumn(
        "second_estimate", fallback
    )
    return apply_range_guard(predictions, problem.label, "predicted", "second_estimate")


def run_pooled(
    store: Store,
    rows: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit one model on the training rows of all datasets, then save and return its uncorrected holdout estimates.

    Features and label are standardized per dataset, and estimates are converted back to the original units.
    """
    key = problem.key
    label = problem.label
    columns = [*problem.features, problem.label]
    with cached(problem.folded(rows)) as folded:
        moments = store.save(
            "pooled_scaler", fit_moments(folded.filter(is_train()), key, columns)
        )
        examples = problem.examples(
            standardize(
                folded.withColumn("actual", F.col(label)), moments, key, columns
            )
        )
        training = examples.filter(is_train())
        trees = fit_pooled(
            training,
            [key, "obs_date"],
            len(problem.features),
            settings,
            problem.max_bin,
        )
        estimate = predict_pooled(trees, "features") * F.col("divisor") + F.col(
            "mean_value"
        )
        holdout = examples.filter(~is_train()).join(
            moments.filter(F.col("feature") == label), key
        )
        results = holdout.select(
            key,
            "obs_date",
            F.col("actual").alias(label),
            estimate.alias(f"{label}_pred"),
        )
        return store.save("pooled_results", results)
