"""Prepare features for training and report on dataset splits.

``split_df`` and ``folds_df`` are the outputs of ``RegressionProblem.split`` and ``RegressionProblem.folded``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.functions.metrics import is_out_of_range, rmse
from troyline.functions.sketches import approx_quantiles
from troyline.models.problem import RegressionProblem
from troyline.operators.scaling import unpivot_features, fit_moments, standardize
from troyline.operators.splits import is_train, training_window
from troyline.operators.windows import with_lag
from troyline.runtime import cached
from troyline.sources.store import Store


def is_complete(problem: RegressionProblem) -> Column:
    """Return a condition that is true when all of a row's features are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in problem.features))


def filter_complete_rows(folds_df: DataFrame, problem: RegressionProblem) -> DataFrame:
    """Drop rows with null features, then drop datasets left with too few training rows."""
    train_count = F.count_if(is_train()).over(Window.partitionBy(problem.key))
    complete_df = folds_df.filter(is_complete(problem)).withColumn(
        "train_rows", train_count
    )
    return complete_df.filter(F.col("train_rows") > problem.folds)


def run_vectorize(
    store: Store, split_df: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Save and return a feature vector and label for each complete row. Write other rows to ``incomplete_rows``."""
    with cached(split_df):
        vectors = problem.examples(split_df.filter(is_complete(problem)))
        examples, _ = store.save_all(
            examples=vectors.select(
                problem.key, "obs_date", "row_no", "split", "features", "label"
            ),
            incomplete_rows=split_df.filter(~is_complete(problem)),
        )
    return examples


def compute_training_moments(
    split_df: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Fit the scaler by computing each feature's moments over each dataset's training rows."""
    return fit_moments(split_df.filter(is_train()), problem.key, problem.features)


def standardize_features(split_df: DataFrame, problem: RegressionProblem) -> DataFrame:
    """Standardize the features of training and test rows using the training moments."""
    scaled = standardize(
        split_df,
        compute_training_moments(split_df, problem),
        problem.key,
        problem.features,
    )
    return scaled.select(
        problem.key, "obs_date", "split", *problem.features, problem.label
    )


def lag_features(rows: DataFrame, problem: RegressionProblem) -> DataFrame:
    """Pair each label with the previous row's features and label, recording that row's date as ``feature_date``.

    Same-day features, especially the label's moving average, leak the target. Each dataset's first row is dropped.
    """
    lag_columns = {name: name for name in (*problem.features, problem.fallback)}
    lag_columns |= {
        "feature_date": "obs_date",
        f"previous_{problem.label}": problem.label,
    }
    return with_lag(rows, [problem.key], lag_columns).filter(
        F.col("feature_date").isNotNull()
    )


def compute_fold_bounds(folds_df: DataFrame, problem: RegressionProblem) -> DataFrame:
    """Compute train and validation sizes, date ranges and out-of-range label counts per fold, including the holdout."""
    label = F.col(problem.label)
    train_window = training_window(problem.key)
    train_aggregates = {
        "train_rows": F.count("*"),
        "train_first": F.min("obs_date"),
        "train_last": F.max("obs_date"),
        "min_range": F.min(label),
        "max_range": F.max(label),
    }
    bounds = (
        folds_df.withColumns(
            {
                name: aggregate.over(train_window)
                for name, aggregate in train_aggregates.items()
            }
        )
        .filter(F.col("fold") > 0)
        .groupBy(problem.key, "fold", *train_aggregates)
        .agg(
            F.count("*").alias("validation_rows"),
            F.min("obs_date").alias("validation_first"),
            F.max("obs_date").alias("validation_last"),
            F.count_if(
                is_out_of_range(label, F.col("min_range"), F.col("max_range"))
            ).alias("outside_rows"),
        )
    )
    stat_columns = [
        f"{split}_{stat}"
        for split in ("train", "validation")
        for stat in ("rows", "first", "last")
    ]
    return bounds.select(
        problem.key, "fold", *stat_columns, "min_range", "max_range", "outside_rows"
    )


def compute_fallback_errors(
    folds_df: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Compute RMSE per validation fold for three baselines: same-day EMA, lagged EMA and previous label.

    All three are scored on the same rows, those where every baseline has a prediction.
    """
    baselines = {
        "ema_rmse": problem.fallback,
        "lagged_ema_rmse": "previous_average",
        "no_change_rmse": "previous_label",
    }
    lagged = with_lag(
        folds_df,
        [problem.key],
        {"previous_average": problem.fallback, "previous_label": problem.label},
    )
    is_scored = (
        F.col(problem.fallback).isNotNull() & F.col("previous_average").isNotNull()
    )
    errors = [
        rmse(F.col(problem.label) - F.col(baseline), is_scored).alias(name)
        for name, baseline in baselines.items()
    ]
    return (
        lagged.filter(F.col("fold").between(1, problem.folds))
        .groupBy(problem.key, "fold")
        .agg(F.count_if(is_scored).alias("scored_rows"), *errors)
    )


def compute_feature_drift(split_df: DataFrame, problem: RegressionProblem) -> DataFrame:
    """Compute each feature's share of test values outside the training range, and its mean shift in training stddevs."""
    train_filter = "FILTER (WHERE split = 'train')"
    test_filter = "FILTER (WHERE split = 'test')"
    # The size of collect_list is bounded by the holdout length.
    feature_stats = [
        F.expr(
            f"struct(min(`{name}`) {train_filter} AS train_min, max(`{name}`) {train_filter} AS train_max, "
            f"try_divide(avg(`{name}`) {test_filter} - avg(`{name}`) {train_filter}, stddev_pop(`{name}`) {train_filter}) AS shift, "
            f"collect_list(`{name}`) {test_filter} AS test_values)"
        ).withField("feature", F.lit(name))
        for name in problem.features
    ]
    train_min = F.col("train_min")
    train_max = F.col("train_max")
    summary = (
        split_df.groupBy(problem.key)
        .agg(F.array(*feature_stats).alias("per_feature"))
        .select(problem.key, F.inline("per_feature"))
        .filter(train_min.isNotNull() & (F.size("test_values") > 0))
    )
    out_of_range_values = F.filter(
        "test_values", lambda value: is_out_of_range(value, train_min, train_max)
    )
    return summary.select(
        problem.key,
        "feature",
        train_min,
        train_max,
        (F.size(out_of_range_values) / F.size("test_values")).alias("outside_share"),
        F.when(train_min != train_max, F.col("shift")).alias("mean_shift"),
    )


def compute_pooled_bin_edges(
    split_df: DataFrame, problem: RegressionProblem, num_bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges per feature, pooling the training values of all datasets."""
    bin_edges = approx_quantiles("value", [i / num_bins for i in range(1, num_bins)])
    return (
        unpivot_features(split_df.filter(is_train()), [], problem.features)
        .groupBy("feature")
        .agg(F.count("value").alias("value_count"), bin_edges.alias("cuts"))
        .select(
            "feature",
            "value_count",
            F.posexplode("cuts").alias("position", "cut_value"),
        )
        .select(
            "feature",
            (F.col("position") + 1).alias("cut_no"),
            "value_count",
            "cut_value",
        )
    )
