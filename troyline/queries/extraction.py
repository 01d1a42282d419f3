"""Fetch, validate and parse provider responses, and refresh the stored series from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.domain import (
    BAR_COLUMNS,
    BARS,
    MIN_HISTORY_DATE,
    INDICATOR,
    OBSERVATIONS,
    TARGET,
)
from troyline.operators.windows import date_window
from troyline.plans.extraction import (
    Run,
    extract,
    run_extraction,
    run_refresh,
    run_retry,
    sized_for,
    staged_points,
)
from troyline.plans.payload_reports import (
    restatements,
    retry_report,
    run_validation,
    status_by_run,
)
from troyline.plans.replay import run_catch_up, run_replay
from troyline.plans.requests import held_days, plan_requests
from troyline.queries.inputs import (
    MAIN_STORE_AREA,
    FETCHED_THROUGH,
    load_history_or_empty,
    get_run_payloads,
    read,
    get_store,
    load_history,
)
from troyline.runtime import new_storage_root
from troyline.sources.fetch import (
    RecordedTransport,
    SequencedTransport,
    Transport,
    land_responses,
    landing,
)
from troyline.sources.payloads import (
    check_payloads,
    check_matching_payloads,
    parse_entries,
)
from troyline.sources.starter import credentials_from_environment

# Maximum number of retries against a live provider per call.
_MAX_LIVE_ATTEMPTS = 3


def source_requests(
    spark: SparkSession, folder: str, as_of: date = FETCHED_THROUGH
) -> DataFrame:
    """Plan the next fetch for each series: its start date and whether it is an incremental or full load."""
    manifest = read(spark, folder, "series_manifest")
    history = load_history_or_empty(spark, folder)
    is_bars = F.col("kind") == BARS
    bar_requests = plan_requests(
        manifest.filter(is_bars), held_days(history.bar_lines), as_of
    )
    return bar_requests.union(
        plan_requests(manifest.filter(~is_bars), held_days(history.value_lines), as_of)
    )


def fetch_payloads(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Land one response per manifest series, using a stub transport that replays the recorded payloads."""
    manifest, payloads = _read_manifest_and_payloads(spark, folder)
    store = get_store(spark, root, "recorded")
    credentials = credentials_from_environment()
    responses = land_responses(
        store, as_of, manifest, RecordedTransport(payloads), credentials
    )
    body_bytes = F.octet_length("body").cast("bigint")
    return responses.select(
        "series_id", "outcome", "fetch_error", "body", body_bytes.alias("body_bytes")
    )


def validate_payloads(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the validation result for each payload and write invalid payloads to a quarantine table."""
    manifest, payloads = _read_manifest_and_payloads(spark, folder)
    return run_validation(
        get_store(spark, root, "validation"), check_payloads(payloads, manifest)
    )


def refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' delivery status per weekday run and how many runs it is behind."""
    manifest, payloads = _read_manifest_and_payloads(spark, folder)
    return status_by_run(manifest, payloads, check_payloads(payloads, manifest))


def parse_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered version of each price bar into typed columns, including its spread."""
    entries = parse_entries(_load_responses(spark, folder, BARS, TARGET))
    return entries.select("payload_id", "obs_date", "series_id", *BAR_COLUMNS)


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse macroeconomic values and exchange rates, distinguishing values reported missing from unparseable ones."""
    entries = parse_entries(_load_responses(spark, folder, OBSERVATIONS))
    return entries.select(
        "payload_id", "obs_date", "series_id", "obs_value", "value_state"
    )


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rates in each valid indicator payload from ``MIN_HISTORY_DATE`` onward, numbered in date order."""
    entries = parse_entries(_load_responses(spark, folder, INDICATOR)).filter(
        F.col("obs_date") >= MIN_HISTORY_DATE
    )
    row_no = F.row_number().over(date_window(["payload_id"])).cast("bigint") - 1
    return entries.select(
        "payload_id", "obs_date", "series_id", "obs_value", row_no.alias("row_no")
    )


def bar_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bar fields that a refresh would overwrite with a different value."""
    return restatements(
        load_history(spark, folder).bars, _load_responses(spark, folder, BARS)
    )


def refresh_bars(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Forward-fill the fetched price bars to a daily calendar, upsert them, and return the stored bars."""
    return _refresh_kind(spark, folder, root, as_of, BARS)


def refresh_observations(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Upsert revisions into the stored macroeconomic and exchange-rate series and return the result."""
    return _refresh_kind(spark, folder, root, as_of, OBSERVATIONS)


def refresh_target(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Refresh and return the stored opening prices of the target series, with no lower date bound."""
    return _refresh_kind(spark, folder, root, as_of, TARGET)


def refresh_indicator(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Fully rebuild each stored interest-rate series from its latest valid payload and return the result."""
    return _refresh_kind(spark, folder, root, as_of, INDICATOR)


def extraction_run(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
    transport: Transport | None = None,
) -> DataFrame:
    """Run a complete weekday extraction and return each series' status. Pass a ``transport`` to fetch live data."""
    store = get_store(spark, root, MAIN_STORE_AREA)
    manifest = read(spark, folder, "series_manifest")
    payloads = get_run_payloads(store, folder, as_of, transport)
    return run_extraction(
        store, as_of, manifest, payloads, load_history_or_empty(spark, folder)
    ).drop("kind")


def retry_failed_sources(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
    transport: Transport | None = None,
) -> DataFrame:
    """Complete the day's run, retry its failed sources, and report the outcome for each series.

    Without a ``transport``, a stub replays each series' recorded payloads in order until they are exhausted.
    """
    root = root or new_storage_root(spark)
    store = get_store(spark, root, MAIN_STORE_AREA)
    manifest = read(spark, folder, "series_manifest")
    max_attempts = _MAX_LIVE_ATTEMPTS if transport else None
    responses = (
        landing(store, as_of).read_all()
        if transport
        else read(spark, folder, "payloads")
    )
    transport = transport or SequencedTransport(responses)
    seed = load_history_or_empty(spark, folder)
    credentials = credentials_from_environment()
    with sized_for(responses, seed):
        extraction_run(spark, folder, root, as_of, transport)
        status = run_retry(
            store, as_of, manifest, transport, credentials, seed, max_attempts
        )
    return retry_report(status, landing(store, as_of).read_all())


def initial_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Run an extraction with no seed history and return all staged rows."""
    store = get_store(spark, root, MAIN_STORE_AREA)
    inputs = _read_manifest_and_payloads(spark, folder)
    run = Run.of(as_of, *inputs)
    extract(store, run, *inputs, seed=None)
    return staged_points(store, run)


def catch_up_staging(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Backfill missed weekday runs into the staged series in order and report each run's inserts and updates."""
    return run_catch_up(
        get_store(spark, root, MAIN_STORE_AREA),
        as_of,
        *_read_manifest_and_payloads(spark, folder),
        load_history_or_empty(spark, folder)
    )


def replay_weekday_runs(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    as_of: date = FETCHED_THROUGH,
) -> DataFrame:
    """Replay the weekday runs in order and return the resulting target and observation series."""
    store = get_store(spark, root, "replay")
    return run_replay(
        store,
        as_of,
        *_read_manifest_and_payloads(spark, folder),
        load_history_or_empty(spark, folder).value_lines
    )


def _read_manifest_and_payloads(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, folder, "series_manifest"), read(spark, folder, "payloads")


def _load_responses(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    manifest, payloads = _read_manifest_and_payloads(spark, folder)
    return check_matching_payloads(
        payloads, manifest.filter(F.col("kind").isin(*kinds))
    )


def _refresh_kind(
    spark: SparkSession, folder: str, root: str | None, as_of: date, kind: str
) -> DataFrame:
    return run_refresh(
        get_store(spark, root, MAIN_STORE_AREA),
        as_of,
        kind,
        *_read_manifest_and_payloads(spark, folder),
        load_history_or_empty(spark, folder)
    )
