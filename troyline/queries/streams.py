"""Streaming jobs that each process an entire input table and then return the final result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troyline.models.problem import PER_DATASET
from troyline.queries.inputs import (
    LOG_END,
    load_datasets,
    load_history_or_empty,
    get_store,
)
from troyline.sources.tables import Tables
from troyline.streaming import estimates, responses, series, summaries
from troyline.streaming.backlog import read_staged_stream


def incremental_refresh(
    spark: SparkSession, folder: str, root: str | None = None, as_of: date = LOG_END
) -> DataFrame:
    """Incrementally refresh the stored daily series from the delivery stream, including revisions of any age."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "daily_series")
    deliveries = read_staged_stream(tables, "observations", store)
    return series.run_incremental_refresh(
        store, deliveries, load_history_or_empty(spark, folder).values, as_of
    )


def stream_current_value(
    spark: SparkSession, folder: str, root: str | None = None, as_of: date = LOG_END
) -> DataFrame:
    """Track each series' latest value and flag it if stale."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "current_value")
    return summaries.run_current_values(
        store, tables.stream("observations"), tables.read("series_manifest"), as_of
    )


def stream_ewma_range(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain each series' 30-day EWMA and value range, accounting for late-arriving data and revisions."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "ewma_range")
    return summaries.run_averages_and_ranges(store, tables.stream("observations"))


def stream_payload_ingest(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Parse incoming payloads of all kinds and keep the latest typed value per series and date."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "payload_ingest")
    return responses.run_payload_ingest(
        store, tables.stream("payloads"), tables.read("series_manifest")
    )


def stream_source_health(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count failed requests, invalid response bodies and undelivered series per provider and day."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "source_health")
    return responses.run_source_health(
        store, tables.stream("payloads"), tables.read("series_manifest")
    )


def stream_panel_readiness(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Track whether and when all member series arrived for each panel and weekday run."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "panel_readiness")
    manifest = tables.read("series_manifest")
    members = tables.read("panel_members")
    return responses.run_panel_readiness(
        store, tables.stream("payloads"), manifest, members
    )


def stream_search_progress(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update each hyperparameter search's leaderboard as its validation predictions arrive."""
    store = get_store(spark, root, "search_progress")
    return estimates.run_search_progress(
        store, Tables(spark, folder).stream("fold_predictions")
    )


def stream_scoring(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Score streaming holdout rows with the saved models, applying the extrapolation guard."""
    tables = Tables(spark, folder)
    store = get_store(spark, root, "scoring")
    return estimates.run_stream_scoring(
        store, tables.stream("dataset_rows"), load_datasets(spark, folder), PER_DATASET
    )
