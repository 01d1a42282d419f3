"""Evaluate logged predictions: final models on the holdout set, and search candidates on validation folds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troyline.functions.dates import month_start
from troyline.functions.metrics import rmse
from troyline.functions.sketches import approx_quantiles
from troyline.operators.guard import apply_range_guard, with_training_range
from troyline.operators.windows import with_lag

CANDIDATE_KEYS = ["search_id", "candidate_no"]


def apply_holdout_guard(runs: DataFrame) -> DataFrame:
    """Return one test row per run and date, falling back to the moving average for prices outside the training range."""
    return apply_range_guard(
        _with_run_training_range(runs).filter("is_test"),
        "actual",
        "predicted",
        "ema_30",
    )


def apply_lagged_guard(runs: DataFrame) -> DataFrame:
    """Apply the guard as in ``apply_holdout_guard``, using only the previous row's price and moving average."""
    lagged = with_lag(
        _with_run_training_range(runs),
        ["run_id"],
        {"previous_actual": "actual", "previous_average": "ema_30"},
    )
    return apply_range_guard(
        lagged.filter("is_test"),
        "actual",
        "predicted",
        "previous_average",
        tested="previous_actual",
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Compute each run's RMSE before and after the range guard, using only rows that have both predictions."""
    is_scored = _raw_error().isNotNull() & F.col("error").isNotNull()
    return predictions.groupBy("run_id").agg(
        F.count("*").alias("test_rows"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_if("outside_range").alias("outside_rows"),
        F.count_if(is_scored).alias("scored_rows"),
        rmse(_raw_error(), is_scored).alias("raw_rmse"),
        rmse(F.col("error"), is_scored).alias("corrected_rmse"),
    )


def compute_monthly_errors(predictions: DataFrame) -> DataFrame:
    """Aggregate guarded predictions by run and month: mean price, mean estimate, bias, RMSE and fallback count."""
    return (
        predictions.filter(F.col("error").isNotNull())
        .groupBy("run_id", month_start("obs_date").alias("month_start"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if("outside_range").alias("outside_rows"),
            *[
                F.avg(name).alias(f"mean_{name}")
                for name in ("actual", "estimate", "error")
            ],
            rmse(F.col("error")).alias("rmse"),
        )
    )


def get_largest_errors(predictions: DataFrame, count: int = 10) -> DataFrame:
    """Return each run's top ``count`` guarded predictions by absolute error, breaking ties by earliest date."""
    rank_window = Window.partitionBy("run_id").orderBy(
        F.abs("error").desc(), "obs_date"
    )
    return (
        predictions.filter(F.col("error").isNotNull())
        .withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= count)
        .select(
            "run_id",
            "error_rank",
            "obs_date",
            "actual",
            "estimate",
            "error",
            "outside_range",
        )
    )


def compute_relative_error_quantiles(runs: DataFrame) -> DataFrame:
    """Compute the approximate monthly p50, p90 and p99 of the uncorrected relative holdout error across all runs."""
    quantiles = approx_quantiles(
        F.abs(_raw_error() / F.col("actual")), [0.5, 0.9, 0.99]
    )
    return (
        runs.filter(
            F.col("is_test") & F.col("predicted").isNotNull() & (F.col("actual") != 0)
        )
        .groupBy(month_start("obs_date").alias("month_start"))
        .agg(
            F.count("*").alias("scored_rows"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )


def compute_fold_scores(predictions: DataFrame) -> DataFrame:
    """Compute RMSE per search, candidate and fold. The validation ``predictions`` must already be deduplicated."""
    scores = predictions.groupBy(*CANDIDATE_KEYS, "fold").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(_raw_error()).alias("scored_rows"),
        F.count_if(_raw_error().isNull()).alias("skipped_rows"),
        rmse(_raw_error()).alias("rmse"),
    )
    return scores.withColumn("rmse_rounded", F.bround("rmse", 3))


def compute_candidate_scores(fold_scores: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_fold_scores`` into each candidate's mean, pooled and worst-fold RMSE."""
    sum_squared_errors = F.sum(F.col("rmse") * F.col("rmse") * F.col("scored_rows"))
    return fold_scores.groupBy(*CANDIDATE_KEYS).agg(
        F.sum("scored_rows").alias("scored_rows"),
        F.count("rmse").alias("scored_folds"),
        F.max("last_date").alias("last_date"),
        F.avg("rmse").alias("mean_rmse"),
        F.sqrt(F.try_divide(sum_squared_errors, F.sum("scored_rows"))).alias(
            "pooled_rmse"
        ),
        F.max("rmse").alias("worst_rmse"),
    )


def rounded_mean_rmse() -> Column:
    """Round ``mean_rmse`` so that floating-point summation order does not break ties between candidates."""
    return F.round("mean_rmse", 9)


def select_best_candidates(fold_scores: DataFrame) -> DataFrame:
    """Select each search's best candidate among those scored on all its folds. Ties go to the lowest ``candidate_no``."""
    # Pre-aggregate by scored fold count to keep the join small, regardless of the number of candidates.
    best_by_fold_count = (
        compute_candidate_scores(fold_scores)
        .groupBy("search_id", "scored_folds")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct(rounded_mean_rmse(), "candidate_no", "mean_rmse")).alias(
                "best"
            ),
        )
    )
    fold_counts = fold_scores.groupBy("search_id").agg(
        F.count_distinct("fold").alias("folds")
    )
    is_complete = F.col("scored_folds") == F.col("folds")
    best = F.min(F.when(is_complete, F.col("best")))
    return (
        best_by_fold_count.join(fold_counts, "search_id")
        .groupBy("search_id")
        .agg(
            F.sum("size").alias("candidates"),
            F.sum(F.when(is_complete, F.col("size")).otherwise(0)).alias(
                "complete_candidates"
            ),
            best["candidate_no"].alias("best_candidate_no"),
            best["mean_rmse"].alias("best_rmse"),
        )
    )


def _with_run_training_range(runs: DataFrame) -> DataFrame:
    return with_training_range(runs, "run_id", "actual", ~F.col("is_test"))


def _raw_error() -> Column:
    return F.col("actual") - F.col("predicted")
