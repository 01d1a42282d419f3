"""Evaluate logged predictions and publish the results."""

from pyspark.sql import DataFrame, SparkSession

from troyline.plans import evaluation
from troyline.plans.publishing import run_publishing
from troyline.queries.inputs import load_datasets, load_run_predictions, read, get_store


def extrapolation_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout estimates, falling back to the moving average where the price is outside the training range."""
    columns = [
        "run_id",
        "obs_date",
        "actual",
        "min_range",
        "max_range",
        "outside_range",
        "estimate",
        "error",
    ]
    return _load_guarded_holdout(spark, folder).select(*columns)


def lagged_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the range guard using the previous row's values, avoiding look-ahead bias as a live forecast must."""
    columns = [
        "run_id",
        "obs_date",
        "actual",
        "previous_actual",
        "outside_range",
        "estimate",
        "error",
    ]
    return evaluation.apply_lagged_guard(load_run_predictions(spark, folder)).select(
        *columns
    )


def holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's holdout RMSE before and after applying the range guard."""
    return evaluation.compute_holdout_errors(_load_guarded_holdout(spark, folder))


def monthly_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate price, estimate, bias, RMSE and fallback usage by run and month for a dashboard."""
    return evaluation.compute_monthly_errors(_load_guarded_holdout(spark, folder))


def largest_mispricings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten holdout days with the largest absolute error in each run."""
    return evaluation.get_largest_errors(_load_guarded_holdout(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the relative error per month, across all runs."""
    return evaluation.compute_relative_error_quantiles(
        load_run_predictions(spark, folder)
    )


def publish_tables(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the datasets and corrected results as CSV tables and return an inventory of them, queried via SQL."""
    return run_publishing(
        get_store(spark, root, "publishing"),
        load_datasets(spark, folder),
        _load_guarded_holdout(spark, folder),
    )


def fold_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE for each search candidate and fold."""
    return evaluation.compute_fold_scores(
        read(spark, folder, "fold_predictions").distinct()
    )


def mean_fold_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's mean, pooled and worst-fold RMSE."""
    return evaluation.compute_candidate_scores(fold_rmse(spark, folder)).drop(
        "scored_rows", "last_date"
    )


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Select each search's best candidate by mean fold RMSE, excluding candidates that failed on any fold."""
    return evaluation.select_best_candidates(fold_rmse(spark, folder))


def _load_guarded_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.apply_holdout_guard(load_run_predictions(spark, folder))
