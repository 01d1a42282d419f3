"""Streaming model jobs: score incoming rows and track the progress of running searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troyline.models.problem import RegressionProblem
from troyline.models.settings import PRODUCTION_SETTINGS
from troyline.operators.dedupe import keep_last
from troyline.plans.evaluation import (
    CANDIDATE_KEYS,
    compute_candidate_scores,
    rounded_mean_rmse,
    compute_fold_scores,
)
from troyline.plans.scoring import Valuer
from troyline.runtime import cached
from troyline.sources.store import Store
from troyline.sources.tables import SCHEMAS
from troyline.streaming.sinks import UpsertTable, process_micro_batches

_LEADERBOARD_SCHEMA = (
    "search_id bigint, candidate_no bigint, scored_rows bigint, scored_folds bigint, "
    "last_date date, mean_rmse double, place int"
)


def run_stream_scoring(
    store: Store, stream: DataFrame, training: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Score incoming rows dated after their dataset's training period, using the models under the storage root.

    If no saved models exist, they are first fitted on ``training``. A row with a higher ``line_no`` overwrites the
    result for its date, or removes that result if the row has no label.
    """
    scorer = Valuer.load(store)
    if scorer is None:
        with cached(problem.folded(training)) as training_folds:
            scorer = Valuer.fit(store, training_folds, problem, PRODUCTION_SETTINGS)

    keys = [problem.key, "obs_date"]
    label_col = problem.label
    prediction_col = f"{problem.label}_pred"
    result_columns = (
        f"{label_col} double, outside_range boolean, {prediction_col} double"
    )
    schema = f"{problem.key} bigint, obs_date date, line_no bigint, {result_columns}"
    results_table = UpsertTable(store, "streamed_results", schema, keys, ["line_no"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = scorer.value(
            keep_last(batch_df, keys, ["line_no"]), problem
        ).withColumnRenamed("estimate", prediction_col)
        results_table.upsert(
            scored.select(*keys, "line_no", label_col, "outside_range", prediction_col),
            batch_id,
        )

    process_micro_batches(stream, store, process_batch)
    return problem.labelled(results_table.read()).drop("line_no")


def run_search_progress(store: Store, predictions: DataFrame) -> DataFrame:
    """Maintain a leaderboard for each search, ranked by most scored folds, then lowest mean fold RMSE."""
    prediction_keys = [*CANDIDATE_KEYS, "fold", "obs_date"]
    predictions_table = UpsertTable(
        store, "scored_estimates", SCHEMAS["fold_predictions"], prediction_keys
    )
    leaderboard_table = UpsertTable(
        store, "leaderboard", _LEADERBOARD_SCHEMA, CANDIDATE_KEYS
    )
    rank_window = Window.partitionBy("search_id").orderBy(
        F.desc("scored_folds"), rounded_mean_rmse(), "candidate_no"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = predictions_table.upsert(batch_df.distinct(), batch_id)
        candidates = compute_candidate_scores(
            compute_fold_scores(predictions_table.read_matching(upserted, "search_id"))
        )
        ranked = candidates.withColumn("place", F.row_number().over(rank_window))
        leaderboard_table.upsert(ranked.drop("pooled_rmse", "worst_rmse"), batch_id)

    process_micro_batches(
        predictions.dropna(subset=["actual", "predicted"]), store, process_batch
    )
    return leaderboard_table.read()
