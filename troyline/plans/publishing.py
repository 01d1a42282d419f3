"""Publish datasets and results for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame

from troyline.runtime import run_concurrently
from troyline.sources.catalog import publish_csv
from troyline.sources.store import Store

_INVENTORY_SQL = """
SELECT 'model_dataset' AS table_name, dataset_id AS owner_id, count(*) AS row_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count_if(gold_open IS NULL) AS null_targets, CAST(NULL AS DOUBLE) AS max_abs_error
FROM model_dataset GROUP BY dataset_id
UNION ALL
SELECT 'results', run_id, count(*), min(obs_date), max(obs_date), count_if(actual IS NULL), max(abs(error))
FROM results GROUP BY run_id
"""


def run_publishing(
    store: Store, datasets: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Overwrite ``model_dataset`` and ``results`` with the datasets and guarded predictions, as CSV with headers.

    Returns a summary per dataset and run, queried from those SQL tables to reflect what a reporting tool would read.
    """
    results = predictions.select("run_id", "obs_date", "actual", "estimate", "error")
    tables = {"model_dataset": datasets, "results": results}
    run_concurrently(
        store.spark,
        *[
            partial(publish_csv, df, store.table(f"published/{name}"), name)
            for name, df in tables.items()
        ],
    )
    return store.spark.sql(_INVENTORY_SQL)
