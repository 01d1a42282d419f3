"""Feature engineering queries: train/test splits, cross-validation folds, scaling and baselines."""

from pyspark.sql import DataFrame, SparkSession

from troyline.domain import FEATURES, LABEL
from troyline.models.problem import PER_DATASET
from troyline.models.search import expand_grids
from troyline.operators.splits import expand_folds
from troyline.plans import features
from troyline.queries.inputs import load_datasets, read, get_store


def holdout_split(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the feature vector, label and split of each complete row. Write incomplete rows to a separate table."""
    return features.run_vectorize(
        get_store(spark, root, "features"),
        _load_holdout_split(spark, folder),
        PER_DATASET,
    )


def feature_moments(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Fit and save the scaler: each feature's training mean and population standard deviation per dataset."""
    moments = features.compute_training_moments(
        _load_holdout_split(spark, folder), PER_DATASET
    )
    return get_store(spark, root, "features").save("scaler", moments)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize training and test rows using statistics from the training rows only."""
    return features.standardize_features(
        _load_holdout_split(spark, folder), PER_DATASET
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between the training and holdout sets."""
    return features.compute_feature_drift(
        _load_holdout_split(spark, folder), PER_DATASET
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each feature over all training rows, for use as candidate split points."""
    return features.compute_pooled_bin_edges(
        _load_holdout_split(spark, folder), PER_DATASET
    )


def lagged_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each label with the previous row's features, turning a valuation dataset into a forecasting dataset."""
    lagged = features.lag_features(
        PER_DATASET.labelled(load_datasets(spark, folder)), PER_DATASET
    )
    return lagged.select(
        "dataset_id", "obs_date", "feature_date", *FEATURES, f"previous_{LABEL}", LABEL
    )


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and validation rows of each expanding-window time series fold."""
    return expand_folds(_load_folds(spark, folder)).select(
        "dataset_id", "fold", "obs_date", "phase", "row_no", LABEL
    )


def split_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date bounds, row counts, label range and extrapolation count of each fold and the holdout."""
    return features.compute_fold_bounds(_load_folds(spark, folder), PER_DATASET)


def fallback_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-fold errors of the moving average and no-change baselines that a model must outperform."""
    return features.compute_fallback_errors(_load_folds(spark, folder), PER_DATASET)


def expand_search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each dataset's hyperparameter grid into numbered candidates for both search stages."""
    return expand_grids(read(spark, folder, "search_grids"), PER_DATASET.key)


def _load_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return PER_DATASET.split(load_datasets(spark, folder))


def _load_folds(spark: SparkSession, folder: str) -> DataFrame:
    return PER_DATASET.folded(load_datasets(spark, folder))
