"""Tests for refreshing stored series: per-kind rules, source failures, recovery after interruption and replay."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import awkward
from tests.support import (
    april,
    assert_same_rows,
    april_timestamp,
    create_df,
    run_sql,
    stopped_during_write,
    collect_sorted_rows,
    write_tables,
)
from troyline.domain import MIN_HISTORY_DATE
from troyline.plans.extraction import (
    list_completed_extractions,
    run_extraction,
    run_refresh,
    staged_points,
)
from troyline.plans.replay import run_replay
from troyline.queries import extraction, extraction_sql
from troyline.queries.inputs import load_current_history
from troyline.queries.inputs_sql import CHECKED_PAYLOADS, STORED_VALUES
from troyline.sources.history import BARS_SCHEMA, VALUES_SCHEMA, History
from troyline.sources.tables import Tables

KINDS = ["bars", "target", "observations", "indicator"]
VALUE_REFRESH_QUERIES = [
    extraction_sql.REFRESHED_TARGETS,
    extraction_sql.REFRESHED_OBSERVATIONS,
    extraction_sql.REFRESHED_INDICATORS,
]


def january(day):
    return date(1999, 12, 31) + timedelta(day)


def build_response_body(kind, values):
    if kind in ("bars", "target"):
        bars = {str(january(day)): {"1. open": text} for day, text in values.items()}
        return json.dumps({"Time Series (Daily)": bars})
    records = [
        {"date": str(january(day)), "value": text} for day, text in values.items()
    ]
    return json.dumps({"data" if kind == "indicator" else "observations": records})


def create_manifest_df(spark, kinds):
    return create_df(
        spark,
        "series_manifest",
        [(i, "name", "feed", "S", kind, 2, False) for i, kind in enumerate(kinds)],
    )


def create_payloads_df(spark, *bodies):
    return create_df(
        spark,
        "payloads",
        [(i, i, 1, april_timestamp(26), body, None) for i, body in enumerate(bodies)],
    )


def read_staged_values(store):
    values = defaultdict(dict)
    points_df = staged_points(store, list_completed_extractions(store)[-1])
    for series_id, day, value in collect_sorted_rows(
        points_df, "series_id", "obs_date", "obs_value"
    ):
        values[series_id][(day - january(0)).days] = value
    return values


def test_interrupted_full_load_resumes_then_refreshes_incrementally(spark, store):
    first_batch_df = create_payloads_df(
        spark, *[build_response_body(kind, {-1: "1", 2: "2"}) for kind in KINDS]
    )
    with stopped_during_write("staging/target"):
        run_extraction(
            store, january(3), create_manifest_df(spark, KINDS), first_batch_df
        )
    assert not list_completed_extractions(store)

    run_extraction(store, january(3), create_manifest_df(spark, KINDS), first_batch_df)
    assert [run.as_of for run in list_completed_extractions(store)] == [january(3)]
    assert len(store.table("staging/bars").versions()) == 1
    assert read_staged_values(store) == {
        0: {1: 1, 2: 2, 3: 2},
        1: {-1: 1, 1: 1, 2: 2, 3: 2},
        2: {1: None, 2: 2, 3: 2},
        3: {1: None, 2: 2, 3: 2},
    }

    # The next batch starts after the resume date with a missing value ("."), which is invalid for indicators.
    second_batch_df = create_payloads_df(
        spark, *[build_response_body(kind, {3: ".", 4: "4"}) for kind in KINDS]
    )
    status_df = run_extraction(
        store, january(5), create_manifest_df(spark, [*KINDS, "bars"]), second_batch_df
    )
    assert read_staged_values(store) == {
        0: {1: 1, 2: 2, 3: 2, 4: 4, 5: 4},
        1: {-1: 1, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4},
        2: {1: None, 2: 2, 3: 2, 4: 4, 5: 4},
        3: {1: None, 2: 2, 3: 2},
    }
    assert collect_sorted_rows(status_df, "series_id", "status")[2:] == [
        (2, "refreshed"),
        (3, "failed"),
        (4, "not_fetched"),
    ]
    assert collect_sorted_rows(
        store.table("quarantine").read_all(), "series_id", "verdict"
    ) == [(3, "bad_value")]
    assert collect_sorted_rows(store.table("completed/extraction").read_all()) == [
        (january(3), 4, 0, 0),
        (january(5), 3, 1, 1),
    ]


def build_staged_rows(kinds, values_by_day):
    """Build staging table rows that populate every series with ``values_by_day``."""
    rows = [
        (i, day, january(day), value)
        for i in range(len(kinds))
        for day, value in values_by_day.items()
    ]
    bars = [(*row, *[None] * 5) for row in rows if kinds[row[0]] == "bars"]
    return {
        "staged_bars": bars,
        "staged_values": [row for row in rows if kinds[row[0]] != "bars"],
    }


def create_history(spark, kinds, values_by_day):
    return History(
        *[
            create_df(spark, name, rows)
            for name, rows in build_staged_rows(kinds, values_by_day).items()
        ]
    )


def list_store_files(store):
    return set(Path(store.root).rglob("*"))


def test_same_date_rerun_merges_new_payloads_and_is_noop_when_unchanged(spark, store):
    manifest_df = create_manifest_df(spark, KINDS * 2)
    seed = create_history(spark, KINDS * 2, {1: 1.0, 2: 2.0})
    valid_bodies = [
        build_response_body(kind, {1: "1", 2: "2", 3: "3"}) for kind in KINDS
    ]
    run_extraction(
        store,
        january(7),
        manifest_df,
        create_payloads_df(spark, *valid_bodies, *["<html>"] * 4),
        seed,
    )
    assert [read_staged_values(store)[i] for i in (0, 4)] == [
        {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 3, 7: 3},
        {1: 1, 2: 2},
    ]

    # The correction must update every day the first attempt forward-filled, not just the lookback window.
    retry_df = create_payloads_df(
        spark,
        *[build_response_body(kind, {1: "1", 2: "2", 3: "4"}) for kind in KINDS * 2],
    )
    status_rows = collect_sorted_rows(
        run_extraction(store, january(7), manifest_df, retry_df, seed),
        "status",
        "last_date",
        "last_value",
    )
    assert status_rows == [("refreshed", january(7), 4)] * 8
    assert read_staged_values(store) == dict.fromkeys(
        range(8), {1: 1, 2: 2, 3: 4, 4: 4, 5: 4, 6: 4, 7: 4}
    )

    files_before = list_store_files(store)
    run_extraction(store, january(7), manifest_df, retry_df.repartition(3), seed)
    assert list_store_files(store) == files_before


def test_history_is_preserved_when_series_are_added_removed_and_restored(spark, store):
    manifest_df = create_manifest_df(spark, KINDS * 2)
    seed = create_history(spark, KINDS * 2, {1: 1.0, 2: 2.0})
    payloads_df = create_payloads_df(
        spark, *[build_response_body(kind, {1: "1", 2: "2", 3: "3"}) for kind in KINDS]
    )
    run_extraction(
        store, january(3), manifest_df.filter("series_id < 4"), payloads_df, seed
    )
    run_extraction(
        store,
        january(4),
        manifest_df.filter("series_id >= 4"),
        create_payloads_df(spark),
        seed,
    )
    added_series_values = dict.fromkeys(range(4, 8), {1: 1, 2: 2})
    assert read_staged_values(store) == added_series_values
    run_extraction(store, january(5), manifest_df, create_payloads_df(spark))
    assert read_staged_values(store) == added_series_values | dict.fromkeys(
        range(4), {1: 1, 2: 2, 3: 3}
    )


def test_refresh_rewrites_only_changed_periods(spark, store):
    manifest_df = create_df(
        spark,
        "series_manifest",
        [(i, "name", "feed", "S", "bars", 2, True) for i in range(3)],
    )
    values = {1: None, 2: 2.0, 400: 4.0, 800: 8.0, 801: 8.0}

    def refresh(day, *bodies, seed=None):
        refreshed_df = run_refresh(
            store,
            january(day),
            "bars",
            manifest_df,
            create_payloads_df(spark, *bodies),
            seed,
        )
        written_df = spark.read.parquet(
            f"{store.table('staging/bars').latest().folder}/rows"
        )
        return refreshed_df, set(collect_sorted_rows(written_df, "series_id", "period"))

    initial_df, _ = refresh(
        802,
        build_response_body("bars", {802: "9"}),
        seed=create_history(spark, ["bars"] * 2, values),
    )
    rows_before = collect_sorted_rows(initial_df)
    with stopped_during_write("staging/bars"):
        refresh(803, build_response_body("bars", {803: "10"}))
    assert (
        collect_sorted_rows(initial_df) == rows_before
        and len(store.table("staging/bars").versions()) == 1
    )

    # A new series is backfilled without rewriting the stored historical periods.
    _, written_periods = refresh(
        803,
        build_response_body("bars", {803: "10"}),
        None,
        build_response_body("bars", {700: "7"}),
    )
    assert written_periods == {(0, 2002), (1, 2002), (2, 2001), (2, 2002)}
    # Series 1 is refreshed for the first time, which drops its old row with a null price.
    refreshed_df, written_periods = refresh(
        803, None, build_response_body("bars", {803: "11"})
    )
    assert {period for _, period in written_periods} == {2000, 2002}
    expected = [
        (january(day), value) for day, value in {**values, 803: 11}.items() if value
    ]
    assert (
        collect_sorted_rows(
            refreshed_df.filter("series_id = 1"), "obs_date", "open_price"
        )
        == expected
    )


def test_dropped_rows_are_not_restored_from_seed(spark, store):
    manifest_df = create_df(
        spark, "series_manifest", [(0, "name", "feed", "S", "bars", 2, True)]
    )
    seed = create_history(spark, ["bars"], {1: None})
    for day, payloads_df in {
        2: create_payloads_df(spark, build_response_body("bars", {2: "n/a"})),
        3: create_payloads_df(spark),
    }.items():
        assert run_refresh(
            store, january(day), "bars", manifest_df, payloads_df, seed
        ).isEmpty()


def write_payload_inputs(tmp_path, kinds, responses):
    """Write input tables with a payload for each (series_id, day, body), using the day as the batch ID."""
    payloads = [
        (i, series_id, day, datetime(2000, 1, day, 9), body, None)
        for i, (series_id, day, body) in enumerate(responses)
    ]
    manifest = [
        (i, "name", "feed", "S", kind, 2, False) for i, kind in enumerate(kinds)
    ]
    staged_rows = build_staged_rows(kinds, {1: None, 2: 2.0})
    return write_tables(
        tmp_path / "tables",
        series_manifest=manifest,
        payloads=payloads + payloads[:2],
        **staged_rows,
    )


def test_failed_sources_are_retried_until_success_or_no_response(
    spark, store, tmp_path
):
    responses = [
        (1, 1, "<html>"),
        (1, 2, "{}"),
        (1, 3, build_response_body("target", {3: "3"})),
        (1, 4, build_response_body("target", {3: "99"})),
    ]
    responses += [
        (0, 1, build_response_body("bars", {3: "5"})),
        (0, 2, build_response_body("bars", {3: "99"})),
        (2, 1, ""),
    ]
    data_dir = write_payload_inputs(tmp_path, KINDS, responses)
    desk_store = store.area("desk")
    expected = [
        (0, "first_try", 1, 4, 4, january(1), january(4), 5),
        (1, "recovered", 3, 2, 4, january(1), january(4), 3),
        (2, "failed", 1, None, 2, january(1), january(2), 2),
        (3, "no_answer", 0, None, 2, january(1), january(2), 2),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                extraction.retry_failed_sources(spark, data_dir, store.root, january(4))
            )
            == expected
        )
    assert collect_sorted_rows(desk_store.table("completed/extraction").read_all()) == [
        (january(4), 1, 2, 1),
        (january(4), 2, 1, 1),
    ]
    expected_quarantined = [(0, "not_json"), (1, "no_entries"), (6, "empty_body")]
    assert (
        collect_sorted_rows(
            desk_store.table("quarantine").read_all(), "payload_id", "verdict"
        )
        == expected_quarantined
    )
    attempts = collect_sorted_rows(
        desk_store.table("landing/2000-01-04").read_all(), "series_id", "attempt"
    )
    assert attempts == [(0, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)]


def test_interrupted_catch_up_resumes_and_reports_per_batch_stats(
    spark, store, tmp_path
):
    responses = [
        (i, 3, build_response_body(kind, {1: "1", 3: "3"}))
        for i, kind in enumerate(KINDS)
    ]
    responses += [
        (0, 9, "<html>"),
        (2, 9, build_response_body("observations", {3: "3", 4: "4"})),
        (3, 9, build_response_body("indicator", {2: "1"})),
    ]
    data_dir = write_payload_inputs(tmp_path, KINDS, responses)
    with stopped_during_write("completed/catch_up", "batch-9"):
        extraction.catch_up_staging(spark, data_dir, store.root, january(5))
    stats_rows = collect_sorted_rows(
        extraction.catch_up_staging(spark, data_dir, store.root, january(5))
    )
    assert stats_rows[::2] == [
        (i, 3, january(3), True, 3, 1, 2, january(3), 3) for i in range(4)
    ]
    assert stats_rows[1::2] == [
        (0, 9, january(5), False, 3, 0, 0, january(3), 3),
        (1, 9, january(5), False, 3, 0, 0, january(3), 3),
        (2, 9, january(5), True, 5, 2, 0, january(5), 4),
        (3, 9, january(5), True, 5, 2, 2, january(5), 1),
    ]
    assert read_staged_values(store.area("desk"))[2] == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_catch_up_matches_full_sql_refreshes_on_edge_case_data(spark, store, tmp_path):
    tables = awkward.generate_tables(seed=4)
    stats_df = extraction.catch_up_staging(
        spark, write_tables(tmp_path / "tables", **tables), store.root
    )
    data_dir = write_tables(tmp_path / "stepwise", **tables)

    def run_refresh_query(query, as_of):
        return run_sql(
            f"SELECT *, 1 AS line_no FROM ({query.replace('2002-04-30', str(as_of))})",
            data_dir,
        )

    def apply_sql_refresh(payloads, as_of):
        write_tables(Path(data_dir), payloads=payloads)
        bars = run_refresh_query(extraction_sql.REFRESHED_BARS, as_of)
        values = pa.concat_tables(
            run_refresh_query(query, as_of) for query in VALUE_REFRESH_QUERIES
        )
        pq.write_table(bars, f"{data_dir}/staged_bars.parquet")
        pq.write_table(values, f"{data_dir}/staged_values.parquet")
        rows = [
            tuple(row.values()) for table in (bars, values) for row in table.to_pylist()
        ]
        return bars, values, {row[:2]: row[2] for row in rows}

    *_, before = apply_sql_refresh([], april(30))
    for batch_id, as_of in collect_sorted_rows(
        stats_df.select("batch_id", "as_of_date").distinct()
    ):
        bars, values, after = apply_sql_refresh(
            [row for row in tables["payloads"] if row[2] == batch_id], as_of
        )
        changed_keys = [
            key for key in after.keys() & before.keys() if after[key] != before[key]
        ]
        counters = [
            Counter(series_id for series_id, _ in keys)
            for keys in (after, after.keys() - before.keys(), changed_keys)
        ]
        batch_stats_df = stats_df.filter(f"batch_id = {batch_id}")
        actual = collect_sorted_rows(
            batch_stats_df, "series_id", "stored_rows", "added_rows", "changed_rows"
        )
        assert actual == [
            (series_id, *[counter[series_id] for counter in counters])
            for series_id in range(-1, 39)
        ]
        before = after
    history = load_current_history(store.area("desk"), data_dir)
    assert_same_rows(history.bars.toArrow(), bars.drop_columns("line_no"))
    assert_same_rows(history.values.toArrow(), values.drop_columns("line_no"))


def test_high_low_spread_is_forward_filled_not_recomputed(spark, store):
    bars = {
        "2000-01-01": {"2. high": "12", "3. low": "9"},
        "2000-01-02": {"2. high": "n/a", "3. low": "10.5"},
    }
    payloads_df = create_payloads_df(spark, json.dumps({"Time Series (Daily)": bars}))
    seed = History(
        create_df(spark, BARS_SCHEMA, [(0, january(2), 7.0, *[None] * 5)]),
        create_df(spark, VALUES_SCHEMA, []),
    )
    refreshed_df = run_refresh(
        store,
        january(2),
        "bars",
        create_manifest_df(spark, ["bars"]),
        payloads_df,
        seed,
    )
    assert collect_sorted_rows(
        refreshed_df, "open_price", "high_price", "low_price", "high_low"
    ) == [(None, 12, 9, 3), (7, 12, 10.5, 3)]


def reference_replay(data_dir):
    """Yield the expected replay rows by applying each batch to each series one day at a time."""

    def fetch_rows(query):
        return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]

    stored_values = defaultdict(dict)
    fetched_values = defaultdict(dict)
    for series_id, day, value in fetch_rows(f"FROM {STORED_VALUES}"):
        stored_values[series_id][day] = (value, None)
    entries_query = "SELECT series_id, batch_id, obs_date, obs_value FROM entries ORDER BY fetched_at, payload_id"
    for series_id, batch_id, day, value in fetch_rows(
        f"WITH {CHECKED_PAYLOADS} {entries_query}"
    ):
        fetched_values[series_id, batch_id][day] = value
    batches = fetch_rows(
        "SELECT batch_id, max(fetched_at)::DATE AS day FROM payloads GROUP BY ALL ORDER BY ALL"
    )
    series_query = "SELECT series_id, kind, lookback_rows FROM series_manifest WHERE kind IN ('target', 'observations')"

    for series_id, kind, lookback in sorted(fetch_rows(series_query)):
        history = stored_values[series_id]
        for batch_id, fetch_date in batches:
            if (series_id, batch_id) not in fetched_values:
                continue
            min_date = date.min if kind == "target" else MIN_HISTORY_DATE
            batch = {
                day: value
                for day, value in fetched_values[series_id, batch_id].items()
                if day >= min_date
            }
            resume_date = (
                sorted(history)[-lookback]
                if lookback and lookback <= len(history)
                else MIN_HISTORY_DATE
            )
            date_spine = {
                resume_date + timedelta(i)
                for i in range((min(fetch_date, april(30)) - resume_date).days + 1)
            }
            last_value = None
            for day in sorted(date_spine | set(batch)):
                last_value = last_value if batch.get(day) is None else batch[day]
                if last_value is not None:
                    history[day] = (last_value, batch_id)
                elif kind == "observations":
                    history.setdefault(day, (None, None))
        yield from [(series_id, day, *history[day]) for day in sorted(history)]


def test_interrupted_replay_resumes_and_matches_reference(spark, store, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path / "tables", **awkward.generate_tables(seed=2))
    )
    seed_df = History.load(tables.read).values
    inputs = (
        store,
        april(30),
        tables.read("series_manifest"),
        tables.read("payloads"),
        seed_df,
    )
    with stopped_during_write("replayed_values", "batch-7"):
        run_replay(*inputs)
    assert (
        collect_sorted_rows(run_replay(*inputs))
        == collect_sorted_rows(run_replay(*inputs))
        == list(reference_replay(tables.folder))
    )
    labels = [version.label for version in store.table("replayed_values").versions()]
    assert labels == ["batch--3", "batch-7", "batch-10"]
