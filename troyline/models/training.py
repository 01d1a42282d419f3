"""Train and apply one model per dataset.

``examples`` are fold-assigned rows prepared by ``RegressionProblem.examples``. Spark splits each dataset's
hyperparameter settings into batches, joins the dataset once to each batch, and distributes the batches across the
cluster; folds are sliced inside the task. A dataset has one row per date, so the date range bounds the size of each
fit, and the workload scales with the number of fits.

``settings`` is either one ``BoostingSettings`` for all datasets, or a DataFrame with the key and one column per
hyperparameter.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troyline.models.boosting import Booster, FitSpec
from troyline.models.problem import RegressionProblem
from troyline.models.settings import SETTING_NAMES, BoostingSettings
from troyline.models.trees import LEAF, Nodes
from troyline.models.vectors import to_matrix
from troyline.operators.splits import is_train
from troyline.runtime import repartition_for_parallelism

# A task trains several models together, up to about this many rows, to amortize NumPy call overhead.
_ROWS_PER_BATCH = 160_000

_FOREST_SCHEMA = (
    "root array<int>, feature array<int>, threshold array<double>, missing_right array<boolean>, "
    "left_child array<int>, value array<double>"
)
_FOLD_SCHEMA = (
    "train_curve array<double>, held_out_curve array<double>, predicted array<double>"
)
_FIT_SCHEMA = "fold int, train_rows int, obs_date array<date>, label array<double>"

# Takes a booster and the number of trees to grow, and maps each result column to one array per model.
_ResultFn = Callable[[Booster, int], Mapping[str, Sequence[np.ndarray]]]


def fit_models(
    examples: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings | DataFrame,
) -> DataFrame:
    """Fit one model per dataset on all its training rows, returning an array column for each ``Nodes`` field.

    Training is deterministic for the same rows and settings.
    """

    def build_forests(
        booster: Booster, num_trees: int
    ) -> Mapping[str, Sequence[np.ndarray]]:
        return dict(
            zip(
                Nodes._fields,
                zip(*booster.forests([booster.add_tree() for _ in range(num_trees)])),
            )
        )

    fitted = _train_boosted_models(
        examples.where(is_train()),
        problem,
        settings,
        [problem.holdout_fold],
        build_forests,
        _FOREST_SCHEMA,
    )
    return fitted.select(problem.key, *Nodes._fields)


def fit_folds(
    examples: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings | DataFrame,
    folds: Sequence[int],
) -> DataFrame:
    """Fit each fold and evaluate it on its held-out rows, returning one row per dataset, ``settings`` and ``fold``.

    ``train_curve`` and ``held_out_curve`` hold the RMSE by number of trees, starting with the baseline of predicting
    the training mean. ``held_out`` lists each held-out row's ``obs_date``, ``label`` and final ``predicted`` value.
    """

    def train_and_evaluate(
        booster: Booster, num_trees: int
    ) -> Mapping[str, Sequence[np.ndarray]]:
        errors = [booster.rmse()]
        for _ in range(num_trees):
            booster.add_tree()
            errors.append(booster.rmse())
        train_curves, held_out_curves = np.transpose(errors)
        return {
            "train_curve": train_curves,
            "held_out_curve": held_out_curves,
            "predicted": booster.held_out_estimates(),
        }

    fitted = _train_boosted_models(
        examples, problem, settings, folds, train_and_evaluate, _FOLD_SCHEMA
    )
    held_out_cols = ["obs_date", "label", "predicted"]
    return fitted.withColumn("held_out", F.arrays_zip(*held_out_cols)).drop(
        *held_out_cols
    )


def apply_models(
    examples: DataFrame, models: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Replace ``features`` with the model's ``predicted`` value. Rows of datasets without a model are dropped."""

    def predict(table: pa.Table, forest: Nodes) -> pa.Table:
        return table.drop_columns("features").append_column(
            "predicted", [forest.estimate(to_matrix(table["features"]))]
        )

    schema = StructType([*examples.drop("features").schema]).add("predicted", "double")
    return map_with_model(examples, models, problem, predict, schema)


def map_with_model(
    examples: DataFrame,
    models: DataFrame,
    problem: RegressionProblem,
    func: Callable[[pa.Table, Nodes], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each dataset's rows and model, skipping datasets that lack either."""
    empty_table = to_arrow_schema(schema).empty_table()

    def apply_to_group(table: pa.Table, model: pa.Table) -> pa.Table:
        if not table.num_rows or not model.num_rows:
            return empty_table
        return func(
            table, Nodes(*[to_matrix(model[name])[0] for name in Nodes._fields])
        )

    grouped_models = repartition_for_parallelism(
        models.withColumnRenamed(problem.key, "_owner"), "_owner"
    ).groupBy("_owner")
    return (
        repartition_for_parallelism(examples, problem.key)
        .groupBy(problem.key)
        .cogroup(grouped_models)
        .applyInArrow(apply_to_group, schema)
    )


def get_tree_nodes(models: DataFrame, problem: RegressionProblem) -> DataFrame:
    """Explode models into one row per node. A prediction sums the ``leaf_value`` reached from each ``root_no``.

    A row goes left if its ``feature`` is at most the ``threshold``, and to ``missing_no`` if it is null.
    """
    node = F.col("node")
    is_split = node["feature"] != LEAF
    left_child = node["left_child"]
    split_cols = {
        "feature": F.get(F.lit(list(problem.features)), node["feature"]),
        "threshold": node["threshold"],
        "left_no": left_child,
        "right_no": left_child + 1,
        "missing_no": left_child + node["missing_right"].cast("int"),
    }
    return models.select(
        problem.key, F.posexplode(F.arrays_zip(*Nodes._fields)).alias("node_no", "node")
    ).select(
        problem.key,
        "node_no",
        node["root"].alias("root_no"),
        *[F.when(is_split, value).alias(name) for name, value in split_cols.items()],
        F.when(~is_split, node["value"]).alias("leaf_value"),
    )


def rank_features_by_split_count(
    models: DataFrame, problem: RegressionProblem
) -> DataFrame:
    """Rank each model's features, including unused ones, by descending split count and then by name."""
    features = F.posexplode(F.lit(list(problem.features))).alias("position", "name")
    split_count = F.size("feature") - F.size(
        F.array_remove("feature", F.col("position"))
    )
    rank_window = Window.partitionBy(problem.key).orderBy(
        F.desc("split_count"), "feature"
    )
    return (
        models.select(problem.key, "feature", features)
        .select(
            problem.key,
            F.col("name").alias("feature"),
            split_count.cast("bigint").alias("split_count"),
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )


def build_training_batches(
    examples: DataFrame, key: str, settings: BoostingSettings | DataFrame
) -> DataFrame:
    """Return one row per dataset and batch, with its ``settings`` and the dataset's columns as date-sorted arrays."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("obs_date", "fold", "label", "features"))
    )
    datasets = examples.groupBy(key).agg(sorted_rows.alias("rows"))
    if isinstance(settings, BoostingSettings):
        settings_struct = F.struct(
            *[F.lit(value).alias(name) for name, value in asdict(settings).items()]
        )
        batches = datasets.withColumns(
            {"lot": F.lit(0), "settings": F.array(settings_struct)}
        )
    else:
        # Batch count and size both scale with the square root of the grid size. Round-robin by cost balances the load.
        cost_window = Window.partitionBy(key).orderBy(
            F.col("n_estimators") * F.col("max_depth"), *SETTING_NAMES
        )
        batch_id = F.row_number().over(cost_window) % F.ceil(
            F.sqrt(2 * F.count("*").over(Window.partitionBy(key)))
        )
        batched_settings = settings.select(
            key, F.struct(*SETTING_NAMES).alias("settings"), batch_id.alias("lot")
        )
        batches = datasets.join(
            batched_settings.groupBy(key, "lot").agg(
                F.collect_list("settings").alias("settings")
            ),
            key,
        )
    return repartition_for_parallelism(batches, key, "lot").select(
        key, "settings", "rows.obs_date", "rows.fold", "rows.label", "rows.features"
    )


def _train_boosted_models(
    examples: DataFrame,
    problem: RegressionProblem,
    settings: BoostingSettings | DataFrame,
    folds: Sequence[int],
    result_fn: _ResultFn,
    schema: str,
) -> DataFrame:
    """Train the models and return one row per fit: key, ``settings``, ``fold``, ``train_rows``, the held-out dates
    and labels, and the ``schema`` columns produced by ``result_fn``. NaN is converted to null.
    """
    key, max_bin = problem.key, problem.max_bin
    batches = build_training_batches(
        examples.where(F.col("fold") <= max(folds)), key, settings
    )
    id_schema = batches.select(key, F.get("settings", 0).alias("settings")).schema
    output_schema = StructType(
        [*id_schema, *StructType.fromDDL(f"{_FIT_SCHEMA}, {schema}")]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for fits, records in _boost_in_groups(
                [
                    fit
                    for batch in record_batch.to_struct_array()
                    for fit in _iter_fits(batch, key, folds)
                ]
            ):
                columns = dict(zip(arrow_schema.names, zip(*records)))
                columns |= result_fn(
                    Booster(fits, max_bin), fits[0].settings.n_estimators
                )
                yield pa.record_batch(
                    [
                        pa.array(list(columns[f.name]), f.type, from_pandas=True)
                        for f in arrow_schema
                    ],
                    arrow_schema,
                )

    return batches.mapInArrow(train_partition, output_schema)


def _iter_fits(
    batch: pa.StructScalar, key: str, folds: Sequence[int]
) -> Iterator[tuple[FitSpec, tuple]]:
    """Yield each ``FitSpec`` in a batch with its leading result columns. All use views of one copy of the dataset."""
    features = to_matrix(batch["features"].values)
    labels = batch["label"].values.to_numpy()
    fold_ids = batch["fold"].values.to_numpy()
    epoch_days = batch["obs_date"].values.view(pa.int32()).to_pylist()
    for params in batch["settings"].as_py():
        settings = BoostingSettings(**params)
        for fold in folds:
            train_end, fold_end = fold_ids.searchsorted([fold, fold + 1]).tolist()
            record = (
                batch[key].as_py(),
                params,
                fold,
                train_end,
                epoch_days[train_end:fold_end],
                labels[train_end:fold_end],
            )
            yield FitSpec(
                features[:fold_end], labels[:fold_end], train_end, settings
            ), record


def _boost_in_groups(
    fits: Sequence[tuple[FitSpec, tuple]],
) -> Iterator[Iterator[tuple]]:
    """Yield groups of fits that can be trained together, each unzipped into its fits and their records.

    A group scans every feature sampled by any of its fits, so fits that sample the same features are kept together.
    """

    def sort_key(entry: tuple[FitSpec, tuple]) -> tuple:
        settings = entry[0].settings
        return entry[0].pace, settings.colsample_bytree, settings.colsample_bylevel

    for _, compatible_fits in groupby(
        sorted(fits, key=sort_key), lambda entry: entry[0].pace
    ):
        group, row_count = [], 0
        for fit, record in compatible_fits:
            if group and row_count + fit.train_rows > _ROWS_PER_BATCH:
                yield zip(*group)
                group, row_count = [], 0
            group.append((fit, record))
            row_count += fit.train_rows
        yield zip(*group)
