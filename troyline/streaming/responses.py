"""Parse and monitor a stream of raw payloads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import OBSERVATION_KEYS
from troyline.operators.panels import with_slot_count
from troyline.operators.skew import salted_join
from troyline.plans.panel_dataset import known_members
from troyline.runtime import cached, run_concurrently
from troyline.sources.history import VALUES_SCHEMA
from troyline.sources.payloads import (
    RECENCY_COLUMNS,
    REJECTED_SCHEMA,
    check_payloads,
    is_usable,
    get_latest_entries,
    get_rejected_responses,
)
from troyline.sources.store import Store
from troyline.streaming.sinks import UpsertTable, process_micro_batches

_PAYLOAD_STATUS_SCHEMA = (
    "payload_id bigint, series_id bigint, provider string, batch_id bigint, "
    "fetched_at timestamp_ntz, fetch_date date, verdict string, request_failed boolean"
)
_SOURCE_HEALTH_SCHEMA = (
    "provider string, fetch_date date, payloads bigint, request_errors bigint, bad_bodies bigint, "
    "series_asked bigint, series_failed bigint"
)
_READINESS_SCHEMA = "panel_id bigint, batch_id bigint, members bigint, arrived bigint, is_ready boolean, ready_at timestamp_ntz"
_PANEL_RUN_KEYS = ["panel_id", "batch_id"]


def run_payload_ingest(
    store: Store, payloads: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Maintain the latest usable entry per series and date, and quarantine each unusable payload once."""
    schema = f"{VALUES_SCHEMA}, payload_id bigint, fetched_at timestamp_ntz"
    values_table = UpsertTable(
        store, "parsed_values", schema, OBSERVATION_KEYS, RECENCY_COLUMNS
    )
    quarantine_table = UpsertTable(store, "quarantine", REJECTED_SCHEMA, ["payload_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(check_payloads(batch_df, manifest)) as responses:
            run_concurrently(
                store.spark,
                partial(
                    values_table.upsert,
                    get_latest_entries(responses, "obs_value"),
                    batch_id,
                ),
                partial(
                    quarantine_table.insert_new,
                    get_rejected_responses(responses),
                    batch_id,
                ),
            )

    process_micro_batches(payloads, store, process_batch)
    return values_table.read()


def run_source_health(
    store: Store, payloads: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Maintain daily failure counts per provider. A series counts as failed until it has a usable payload that day."""
    status_table = _get_payload_status_table(store)
    health_table = UpsertTable(
        store, "source_health", _SOURCE_HEALTH_SCHEMA, ["provider", "fetch_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = status_table.upsert(_classify_payloads(batch_df, manifest), batch_id)
        health_table.upsert(
            _aggregate_source_health(
                status_table.read_matching(upserted, "fetch_date")
            ),
            batch_id,
        )

    process_micro_batches(payloads, store, process_batch)
    return health_table.read()


def run_panel_readiness(
    store: Store, payloads: DataFrame, manifest: DataFrame, panel_members: DataFrame
) -> DataFrame:
    """Track how many of a panel's slots have a usable payload in each weekday run, and when the panel became ready.

    When a panel's run is complete, one record is inserted into ``ready_panels`` as a signal to start its model.
    """
    members = with_slot_count(known_members(panel_members)).withColumnRenamed(
        "slots", "members"
    )
    status_table = _get_payload_status_table(store)
    readiness_table = UpsertTable(
        store, "panel_readiness", _READINESS_SCHEMA, _PANEL_RUN_KEYS
    )
    ready_panels_table = UpsertTable(
        store, "ready_panels", "panel_id bigint, batch_id bigint", _PANEL_RUN_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = status_table.upsert(
            _classify_payloads(batch_df, manifest).filter(is_usable()), batch_id
        )
        updated = readiness_table.upsert(
            _compute_panel_readiness(
                members, status_table.read_matching(upserted, "batch_id")
            ),
            batch_id,
        )
        ready_panels_table.insert_new(
            updated.filter("is_ready").select(*_PANEL_RUN_KEYS), batch_id
        )

    process_micro_batches(payloads, store, process_batch)
    return readiness_table.read()


def _get_payload_status_table(store: Store) -> UpsertTable:
    return UpsertTable(store, "verdicts", _PAYLOAD_STATUS_SCHEMA, ["payload_id"])


def _classify_payloads(payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    responses = check_payloads(payloads, manifest).filter(F.col("provider").isNotNull())
    derived_columns = {
        "fetch_date": F.to_date("fetched_at"),
        "request_failed": F.col("fetch_error").isNotNull(),
    }
    passthrough_columns = [
        "payload_id",
        "series_id",
        "provider",
        "batch_id",
        "fetched_at",
        "verdict",
    ]
    return responses.withColumns(derived_columns).select(
        *passthrough_columns, *derived_columns
    )


def _aggregate_source_health(payload_statuses: DataFrame) -> DataFrame:
    series_counts = payload_statuses.groupBy("provider", "fetch_date", "series_id").agg(
        F.count("*").alias("payloads"),
        F.count_if("request_failed").alias("request_errors"),
        F.count_if(is_usable()).alias("usable"),
    )
    return series_counts.groupBy("provider", "fetch_date").agg(
        F.sum("payloads").alias("payloads"),
        F.sum("request_errors").alias("request_errors"),
        F.sum(F.col("payloads") - F.col("request_errors") - F.col("usable")).alias(
            "bad_bodies"
        ),
        F.count("*").alias("series_asked"),
        F.count_if(F.col("usable") == 0).alias("series_failed"),
    )


def _compute_panel_readiness(
    members: DataFrame, usable_payloads: DataFrame
) -> DataFrame:
    first_arrivals = usable_payloads.groupBy("series_id", "batch_id").agg(
        F.min("fetched_at").alias("arrived_at")
    )
    is_ready = F.count("*") == F.col("members")
    return (
        salted_join(members, first_arrivals, ["series_id"], "panel_id")
        .groupBy(*_PANEL_RUN_KEYS, "members")
        .agg(
            F.count("*").alias("arrived"),
            is_ready.alias("is_ready"),
            F.when(is_ready, F.max("arrived_at")).alias("ready_at"),
        )
    )
