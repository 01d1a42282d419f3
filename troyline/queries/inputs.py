"""Default dates and input table loaders shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troyline.operators.dedupe import deduplicate_lines
from troyline.plans.extraction import (
    list_completed_extractions,
    run_fetch,
    read_staged_history,
)
from troyline.runtime import new_storage_root
from troyline.sources.fetch import Transport
from troyline.sources.history import History
from troyline.sources.starter import credentials_from_environment
from troyline.sources.store import Store
from troyline.sources.tables import Tables

# End dates of the staged series and raw payloads, and the date range of the delivery log.
STAGED_THROUGH = date(2002, 4, 25)
FETCHED_THROUGH = date(2002, 4, 30)
LOG_START = date(2002, 5, 1)
LOG_END = date(2003, 4, 30)

# Area of the storage root that holds the tables shared by the extraction and valuation jobs.
MAIN_STORE_AREA = "desk"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return Tables(spark, folder).read(name)


def load_history(spark: SparkSession, folder: str) -> History:
    """Load the staged series. The tables must exist."""
    return History.load(Tables(spark, folder).read)


def load_history_or_empty(spark: SparkSession, folder: str) -> History:
    """Load the staged series, treating missing tables as empty."""
    return History.load(Tables(spark, folder).read_or_empty)


def load_current_history(store: Store, folder: str) -> History:
    """Load the history from the store's latest completed extraction, falling back to the staged input tables."""
    completed = list_completed_extractions(store)
    return (
        read_staged_history(store, completed[-1])
        if completed
        else load_history(store.spark, folder)
    )


def get_run_payloads(
    store: Store, folder: str, as_of: date, transport: Transport | None
) -> DataFrame:
    """Fetch a run's payloads using ``transport``, or read the ``payloads`` table if no transport is given."""
    if transport is None:
        return read(store.spark, folder, "payloads")
    manifest = read(store.spark, folder, "series_manifest")
    seed = load_history_or_empty(store.spark, folder)
    return run_fetch(
        store, as_of, manifest, transport, credentials_from_environment(), seed
    )


def load_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training data, deduplicated by dataset and date."""
    return deduplicate_lines(read(spark, folder, "dataset_rows"), "dataset_id")


def load_run_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the predictions of previous final models, deduplicated by run and date."""
    return deduplicate_lines(read(spark, folder, "run_predictions"), "run_id")


def get_store(spark: SparkSession, root: str | None, area: str) -> Store:
    """Return the store for a job's or pipeline's ``area`` under ``root``, using a new root if none is given."""
    return Store(spark, root or new_storage_root(spark)).area(area)
