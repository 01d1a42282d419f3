"""Extraction jobs that refresh the staged series from raw payloads.

The jobs maintain these tables under the storage root:

- ``landing/<date>``: raw provider responses,
- ``staging/<kind>``: the daily series of each kind, including those since removed from the manifest,
- ``quarantine``: rejected payloads and their validation results,
- ``extraction_status``: the status of each series in each run,
- ``completed/extraction``: one completion record per run, written last.

Writes are labelled with the run name and a fingerprint of its manifest and payloads. A restart skips completed
tables, and a rerun with the same input is a no-op. A rerun with different input merges it in, resuming each series
from its state before the run's first attempt.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import partial, reduce
from itertools import count, islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import BARS, KINDS, OBSERVATION_KEYS
from troyline.plans.refresh import REFRESH_RULES, RefreshRule
from troyline.plans.requests import plan_requests
from troyline.plans.staging import StagedSeries
from troyline.runtime import cached, run_concurrently, small_tasks
from troyline.sources.fetch import (
    Transport,
    as_payloads,
    land_answers,
    land_responses,
    landing,
)
from troyline.sources.history import BARS_SCHEMA, VALUES_SCHEMA, History
from troyline.sources.payloads import (
    REJECTED_SCHEMA,
    check_payloads,
    check_matching_payloads,
    is_usable,
    get_rejected_responses,
)
from troyline.sources.store import Store, StoredTable, Version, fingerprint

_STATUS_SCHEMA = (
    "series_id bigint, kind string, status string, payloads bigint, unusable bigint, "
    "stored_rows bigint, first_date date, last_date date, last_value double"
)


class Run(NamedTuple):
    """A single run attempt. ``name`` starts with the as-of date, and ``inputs`` is the input fingerprint."""

    name: str
    inputs: str

    @classmethod
    def of(cls, name: date | str, manifest: DataFrame, payloads: DataFrame) -> "Run":
        """Create a run attempt by fingerprinting the manifest and payloads."""
        return cls(str(name), fingerprint(manifest, payloads))

    @classmethod
    def behind(cls, version: Version) -> "Run":
        """Return the run attempt that wrote ``version``, parsed from its label."""
        return cls(*version.label.split("_"))

    @property
    def as_of(self) -> date:
        """The last date that the run loads."""
        return date.fromisoformat(self.name[:10])

    @property
    def label(self) -> str:
        """The version label for all writes made by this attempt."""
        return f"{self.name}_{self.inputs}"


def run_fetch(
    store: Store,
    as_of: date,
    manifest: DataFrame,
    transport: Transport,
    credentials: Mapping[str, str],
    seed: History | None = None,
) -> DataFrame:
    """Fetch the data missing from the staged series and return the day's landed responses as payloads."""
    requests = _build_requests(store, as_of, manifest, seed)
    return as_payloads(
        land_responses(store, as_of, requests, transport, credentials), as_of
    )


def run_retry(
    store: Store,
    as_of: date,
    manifest: DataFrame,
    transport: Transport,
    credentials: Mapping[str, str],
    seed: History | None = None,
    max_retries: int | None = None,
) -> DataFrame:
    """Retry each series whose latest response for the day is unusable, then extract all the day's responses.

    Retries for a series stop on a usable response, on no response, or after ``max_retries``. Returns the day's status.
    """
    landing_table = landing(store, as_of)
    responses = landing_table.read_all()
    latest = responses.join(
        responses.groupBy("series_id").agg(F.max("attempt").alias("attempt")),
        ["series_id", "attempt"],
    )
    with cached(_build_requests(store, as_of, manifest, seed)) as requests:
        for _ in islice(count(), max_retries):
            validated = check_matching_payloads(
                latest.filter(F.col("outcome") != "no_answer"), manifest
            )
            failed = validated.filter(~is_usable()).select(
                "series_id", (F.col("attempt") + 1).alias("attempt")
            )
            with cached(requests.join(failed, "series_id")) as retry_requests:
                if retry_requests.isEmpty():
                    break
                latest = land_answers(
                    landing_table, retry_requests, transport, credentials
                )
    return run_extraction(
        store, as_of, manifest, as_payloads(landing_table.read_all(), as_of), seed
    )


def run_extraction(
    store: Store,
    as_of: date,
    manifest: DataFrame,
    payloads: DataFrame,
    seed: History | None = None,
) -> DataFrame:
    """Refresh every series in the manifest and return the stored status of each.

    A failed source is reported and retains its history without blocking the others. ``seed`` provides the initial
    history for series with no data under the storage root. A series with no history at all gets a full load.
    """
    return extract(store, Run.of(as_of, manifest, payloads), manifest, payloads, seed)


def extract(
    store: Store,
    run: Run,
    manifest: DataFrame,
    payloads: DataFrame,
    seed: History | None,
    rules: Mapping[str, RefreshRule] = REFRESH_RULES,
) -> DataFrame:
    """Extract as in ``run_extraction``, with a caller-supplied ``run`` and optional custom ``rules`` per kind."""
    completion_table = store.table("completed/extraction")
    if completion_table.latest(run.label):
        return _status_table(store).read(run.label)
    with sized_for(payloads, seed), cached(
        check_payloads(payloads, manifest)
    ) as responses:
        _, *refreshed = run_concurrently(
            store.spark,
            partial(_quarantine_rejected, store, run, responses),
            *[
                partial(
                    _refresh_kind,
                    store,
                    run,
                    kind,
                    rules[kind],
                    manifest,
                    responses,
                    seed,
                )
                for kind in KINDS
            ],
        )
        status = _status_table(store).replace(
            _build_status(manifest, responses, dict(zip(KINDS, refreshed))), run.label
        )
    counts = [
        F.count_if(F.col("status") == name).alias(name)
        for name in ("refreshed", "failed", "not_fetched")
    ]
    completion_table.append(
        status.agg(F.lit(run.as_of).alias("as_of"), *counts), run.label
    )
    return status


def run_refresh(
    store: Store,
    as_of: date,
    kind: str,
    manifest: DataFrame,
    payloads: DataFrame,
    seed: History | None = None,
) -> DataFrame:
    """Refresh only the series of one ``kind``, and return the stored rows of those in the manifest."""
    series = manifest.filter(F.col("kind") == kind)
    run = Run.of(as_of, series, payloads)
    with sized_for(payloads, seed, [kind]), cached(
        check_matching_payloads(payloads, series)
    ) as responses:
        _, refreshed = run_concurrently(
            store.spark,
            partial(_quarantine_rejected, store, run, responses),
            partial(
                _refresh_kind,
                store,
                run,
                kind,
                REFRESH_RULES[kind],
                series,
                responses,
                seed,
            ),
        )
    return refreshed.listed_rows()


def sized_for(
    payloads: DataFrame, seed: History | None, kinds: Sequence[str] = KINDS
) -> AbstractContextManager[None]:
    """Return a ``small_tasks`` context sized for the payloads and the seed data of the given ``kinds``."""
    return small_tasks(
        payloads,
        *[
            seed.bar_lines if kind == BARS else seed.value_lines
            for kind in kinds
            if seed
        ],
    )


def list_completed_extractions(store: Store) -> list[Run]:
    """List the runs that have a completion record, in completion order."""
    return [
        Run.behind(version)
        for version in store.table("completed/extraction").versions()
    ]


def read_staged_history(store: Store, run: Run) -> History:
    """Read the series in a run's manifest as of the end of that run."""
    rows_by_kind = _read_staged_by_kind(store, run)
    return History(
        rows_by_kind.pop(BARS), reduce(DataFrame.union, rows_by_kind.values())
    )


def staged_points(store: Store, run: Run) -> DataFrame:
    """Return a run's staged rows with their ``kind`` and a single ``obs_value`` (the opening price for bars)."""
    points = [
        df.select(*OBSERVATION_KEYS, F.lit(kind), get_value_column(kind))
        for kind, df in _read_staged_by_kind(store, run).items()
    ]
    return reduce(DataFrame.union, points).toDF(*OBSERVATION_KEYS, "kind", "obs_value")


def get_staged_before_run(
    store: Store, run_name: str, kind: str, manifest: DataFrame, seed: History | None
) -> StagedSeries:
    """Return the staged series of one kind at the last version before the run's first attempt."""
    prior_versions = takewhile(
        lambda version: Run.behind(version).name != run_name,
        _staging_table(store, kind).versions(),
    )
    return _get_staged_series(
        store, max(prior_versions, default=None), kind, manifest, seed
    )


def get_value_column(kind: str) -> str:
    """Return the name of the column used as the daily value for this kind of series."""
    return "open_price" if kind == BARS else "obs_value"


def _status_table(store: Store) -> StoredTable:
    return store.table("extraction_status", _STATUS_SCHEMA)


def _staging_table(store: Store, kind: str) -> StoredTable:
    return store.table(
        f"staging/{kind}", BARS_SCHEMA if kind == BARS else VALUES_SCHEMA
    )


def _get_staged_series(
    store: Store,
    version: Version | None,
    kind: str,
    manifest: DataFrame,
    seed: History | None,
) -> StagedSeries:
    seed = seed or History.empty(store.spark)
    series = manifest.filter(F.col("kind") == kind)
    seed_lines = seed.bar_lines if kind == BARS else seed.value_lines
    return StagedSeries(
        _staging_table(store, kind), version, get_value_column(kind), series, seed_lines
    )


def _read_staged_by_kind(store: Store, run: Run) -> dict[str, DataFrame]:
    status = _status_table(store).read(run.label)
    staged_by_kind = [
        _get_staged_series(
            store, _staging_table(store, kind).latest(run.label), kind, status, None
        )
        for kind in KINDS
    ]
    return dict(
        zip(
            KINDS,
            run_concurrently(
                store.spark, *[staged.listed_rows for staged in staged_by_kind]
            ),
        )
    )


def _build_requests(
    store: Store, as_of: date, manifest: DataFrame, seed: History | None
) -> DataFrame:
    staged_by_kind = [
        get_staged_before_run(store, str(as_of), kind, manifest, seed) for kind in KINDS
    ]
    return reduce(
        DataFrame.union,
        [
            plan_requests(staged.listed, staged.held_days(), as_of)
            for staged in staged_by_kind
        ],
    )


def _refresh_kind(
    store: Store,
    run: Run,
    kind: str,
    rule: RefreshRule,
    manifest: DataFrame,
    responses: DataFrame,
    seed: History | None,
) -> StagedSeries:
    current = _get_staged_series(
        store, _staging_table(store, kind).latest(), kind, manifest, seed
    )
    before_run = get_staged_before_run(store, run.name, kind, manifest, seed)
    resume_from = (
        current if before_run.version == current.version else before_run
    ).held_days()
    version = current.refresh(
        rule, responses.filter(F.col("kind") == kind), resume_from, run.as_of, run.label
    )
    return _get_staged_series(store, version, kind, manifest, seed)


def _quarantine_rejected(store: Store, run: Run, responses: DataFrame) -> None:
    table = store.table("quarantine", REJECTED_SCHEMA)
    quarantined = table.read_versions(
        [
            version
            for version in table.versions()
            if Run.behind(version).name == run.name
        ]
    )
    join_keys = ["payload_id", "series_id", "fetched_at", "verdict"]
    table.append(
        get_rejected_responses(responses).join(quarantined, join_keys, "left_anti"),
        run.label,
    )


def _build_status(
    manifest: DataFrame,
    responses: DataFrame,
    staged_by_kind: Mapping[str, StagedSeries],
) -> DataFrame:
    payload_counts = responses.groupBy("series_id").agg(
        F.count("*").alias("payloads"), F.count_if(~is_usable()).alias("unusable")
    )
    calendars = [
        series.calendar.withColumn("kind", F.lit(kind))
        for kind, series in staged_by_kind.items()
    ]
    staging_stats = (
        reduce(DataFrame.union, calendars)
        .groupBy("series_id", "kind")
        .agg(
            F.sum(F.bit_count("days")).alias("stored_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max_by("last_value", "last_date").alias("last_value"),
        )
    )
    status = (
        F.when(F.col("payloads").isNull(), "not_fetched")
        .when(F.col("payloads") == F.col("unusable"), "failed")
        .otherwise("refreshed")
    )
    counts = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("payloads", "unusable", "stored_rows")
    ]
    return (
        manifest.join(payload_counts, "series_id", "left")
        .join(staging_stats, ["series_id", "kind"], "left")
        .select(
            "series_id",
            "kind",
            status.alias("status"),
            *counts,
            "first_date",
            "last_date",
            "last_value",
        )
    )
