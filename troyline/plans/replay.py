"""Backfill weekday runs that were fetched but never applied.

Batches are applied in ascending order. Each runs as of its latest fetch date, capped at ``as_of``, and resumes
from the previous batch's output. On restart, completed batches are identified by their version labels and skipped.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import KINDS, OBSERVATIONS, TARGET
from troyline.plans.extraction import (
    Run,
    extract,
    get_value_column,
    sized_for,
    get_staged_before_run,
)
from troyline.plans.refresh import REFRESH_RULES, RefreshRule
from troyline.plans.staging import StagedSeries
from troyline.runtime import cached, small_tasks
from troyline.sources.history import VALUES_SCHEMA, History, deduplicate_by_date
from troyline.sources.payloads import check_matching_payloads
from troyline.sources.periods import Snapshot
from troyline.sources.store import Store, StoredTable

_CHANGE_SUMMARY_SCHEMA = (
    "series_id bigint, batch_id bigint, as_of_date date, is_refreshed boolean, "
    "stored_rows bigint, added_rows bigint, changed_rows bigint, last_date date, last_value double"
)
_CHANGE_FLAGS_SCHEMA = "series_id bigint, is_added boolean, is_changed boolean"


def run_catch_up(
    store: Store,
    as_of: date,
    manifest: DataFrame,
    payloads: DataFrame,
    seed: History | None = None,
) -> DataFrame:
    """Advance the staged series by one whole extraction per batch, and account for each in ``completed/catch_up``.

    The account tells, per batch and series, how many dates were added and on how many others the value changed.
    """
    summary_table = store.table("completed/catch_up", _CHANGE_SUMMARY_SCHEMA)
    rules = {kind: _rule_with_change_flags(kind) for kind in KINDS}
    for batch_id, batch_date in _list_pending_batches(payloads, as_of, summary_table):
        batch = payloads.filter(F.col("batch_id") == batch_id)
        run = Run.of(f"{batch_date}-{_batch_label(batch_id)}", manifest, batch)
        status = extract(store, run, manifest, batch, seed, rules).filter(
            F.col("kind").isin(*KINDS)
        )
        change_counts = [
            _count_changes(
                get_staged_before_run(store, run.name, kind, manifest, seed), run, kind
            )
            for kind in KINDS
        ]
        batch_metadata = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "as_of_date": F.lit(batch_date),
        }
        summary = (
            status.join(
                reduce(DataFrame.union, change_counts), ["series_id", "kind"], "left"
            )
            .fillna(0, ["added_rows", "changed_rows"])
            .withColumns(
                {**batch_metadata, "is_refreshed": F.col("status") == "refreshed"}
            )
        )
        with sized_for(payloads, seed):
            summary_table.append(summary, _batch_label(batch_id))
    return summary_table.read_all()


def run_replay(
    store: Store,
    as_of: date,
    manifest: DataFrame,
    payloads: DataFrame,
    seed_values: DataFrame,
) -> DataFrame:
    """Apply each batch to a copy of the target and observation series, initialized from ``seed_values``.

    ``last_batch_id`` identifies the last batch that set a row's value.
    """
    table = store.table("replayed_values", f"{VALUES_SCHEMA}, last_batch_id bigint")
    series = manifest.filter(F.col("kind").isin(TARGET, OBSERVATIONS))
    staged = StagedSeries(table, table.latest(), "obs_value", series, seed_values)
    for batch_id, batch_date in _list_pending_batches(payloads, as_of, table):
        validated = check_matching_payloads(
            payloads.filter(F.col("batch_id") == batch_id), series
        )
        with small_tasks(payloads, seed_values), cached(validated) as responses:
            version = staged.refresh(
                _rule_with_batch_id(batch_id),
                responses,
                staged.held_days(),
                batch_date,
                _batch_label(batch_id),
            )
        staged = StagedSeries(table, version, "obs_value", series, seed_values)
    stored = staged.snapshot.read().join(series, "series_id", "left_semi")
    return stored.unionByName(
        deduplicate_by_date(staged.seeded_lines), allowMissingColumns=True
    )


def _list_pending_batches(
    payloads: DataFrame, as_of: date, progress_table: StoredTable
) -> list[tuple[int, date]]:
    """List pending batch IDs and as-of dates. Collects only one row per weekday, regardless of the number of series."""
    completed_labels = {version.label for version in progress_table.versions()}
    batches = sorted(
        payloads.groupBy("batch_id").agg(F.to_date(F.max("fetched_at"))).collect()
    )
    return [
        (batch_id, min(fetch_date, as_of))
        for batch_id, fetch_date in batches
        if _batch_label(batch_id) not in completed_labels
    ]


def _batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def _rule_with_batch_id(batch_id: int) -> RefreshRule:
    rule = REFRESH_RULES[OBSERVATIONS]
    last_batch_id = F.when(
        F.col("obs_value").isNotNull(), F.lit(batch_id).cast("bigint")
    )
    return RefreshRule(
        lambda responses, spans: rule.batch(responses, spans).withColumn(
            "last_batch_id", last_batch_id
        ),
        rule.merge,
    )


def _rule_with_change_flags(kind: str) -> RefreshRule:
    """Wrap the rule for ``kind`` to flag added and changed rows during the merge, while the old values are available."""
    rule = REFRESH_RULES[kind]
    value = F.col(get_value_column(kind))
    is_added = F.isnull("_was_stored")

    def merge(stored: DataFrame, batch: DataFrame, series: DataFrame) -> DataFrame:
        tracking_columns = {"_was_stored": F.lit(True), "_old_value": value}
        change_flags = {
            "is_added": is_added,
            "is_changed": ~is_added & ~value.eqNullSafe(F.col("_old_value")),
        }
        return (
            rule.merge(stored.withColumns(tracking_columns), batch, series)
            .withColumns(change_flags)
            .drop(*tracking_columns)
        )

    return RefreshRule(rule.batch, merge)


def _count_changes(before_run: StagedSeries, run: Run, kind: str) -> DataFrame:
    """Count the rows that ``run`` added and changed per series, using the change flags in the directories it wrote."""
    table = replace(before_run.table, schema=_CHANGE_FLAGS_SCHEMA)
    change_flags = (
        Snapshot.of(table, table.latest(run.label)).without(before_run.snapshot).read()
    )
    return change_flags.groupBy("series_id", F.lit(kind).alias("kind")).agg(
        F.count_if("is_added").alias("added_rows"),
        F.count_if("is_changed").alias("changed_rows"),
    )
