"""Test entry points on small synthetic inputs against hand-computed results. April 1 is a Monday."""

import json
from datetime import date
from math import inf, nan, sqrt

import pytest

from tests.support import april, april_timestamp, collect_sorted_rows, write_tables
from troyline.domain import BAR_SLOTS, VALUE_SLOTS
from troyline.queries import evaluation, extraction, features, files, history, streams

EMA_DECAY = 29 / 31


def assert_rows(result_df, expected, *columns):
    approx_rows = [
        tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in row)
        for row in expected
    ]
    assert collect_sorted_rows(result_df, *columns) == approx_rows


def build_manifest_row(series_id, kind, lookback=2, provider="feed"):
    return series_id, "name", provider, "S", kind, lookback, False


def build_observations_body(values):
    return json.dumps(
        {
            "observations": [
                {"date": str(april(day)), "value": text} for day, text in values.items()
            ]
        }
    )


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    """Write four series: bars from Friday the 5th, missing the 7th (1), values (2), a target (3) and an empty one (4)."""
    bars = [
        (1, 1, april(5), 99.0, 12.0, 9.0, 11.0, 100.0, 3.0),
        (1, 5, april(5), 10.0, 12.0, 9.0, 11.0, 100.0, 3.0),
        (1, 2, april(6), 13.0, 12.0, 9.0, 11.0, -1.0, 2.0),
        (1, 3, april(8), nan, 8.0, 9.0, 8.5, 100.0, -1.0),
        (1, 4, april(9), 12.0, 12.0, 9.0, 9.0, 0.0, 3.0),
    ]
    values = [(2, day, april(day), float(day)) for day in range(5, 9)]
    target = [
        (3, day, april(day), value)
        for day, value in {3: None, 4: 31.0, 5: 91.0, 6: inf, 8: 40.0}.items()
    ]
    complete_panel = {
        **dict.fromkeys(BAR_SLOTS, 1),
        **dict.fromkeys(VALUE_SLOTS, 2),
        "gold_open": 3,
    }
    members = {
        1: complete_panel,
        2: {"oil_open": 1, "gdp": 2, "cpi": 2, "other": 4},
        3: {"gdp": 4, "gold_open": 3},
        4: {"cpi": 4},
    }
    return write_tables(
        tmp_path_factory.mktemp("staged"),
        series_manifest=[
            build_manifest_row(1, "bars"),
            build_manifest_row(2, "observations"),
            build_manifest_row(3, "target"),
            build_manifest_row(4, "target"),
        ],
        staged_bars=bars,
        staged_values=values + target,
        panel_members=[
            (panel_id, *member)
            for panel_id, slots in members.items()
            for member in slots.items()
        ],
    )


def test_audit_history(spark, staged):
    expected = [
        (1, 5, 1, april(5), april(9), 1, 1, -1, False),
        (2, 4, 0, april(5), april(8), 0, 0, 0, True),
        (3, 5, 0, april(3), april(8), 1, 2, 0, False),
        (4, 0, 0, None, None, 0, 0, None, False),
    ]
    assert_rows(history.audit_history(spark, staged, as_of=april(8)), expected)


def test_audit_bars(spark, staged):
    assert_rows(history.audit_bars(spark, staged), [(1, 4, 1, 1, 1, 1, 1, 1, april(8))])


def test_history_gaps(spark, staged):
    assert_rows(
        history.history_gaps(spark, staged), [(3, april(6), april(7), 2, 1, 91.0, 40.0)]
    )


def test_ema_span_backtest(spark, staged):
    # Friday's error against Thursday's 31 is 60. Monday's 40 is compared with the EMA of 31 and 91: 61 + 30 / span.
    expected = [
        (3, span, 2, sqrt((60**2 + (21 + 30 / span) ** 2) / 2))
        for span in (5, 10, 30, 60, 120)
    ]
    assert_rows(history.ema_span_backtest(spark, staged), expected)


@pytest.fixture(scope="module")
def fetched(tmp_path_factory):
    """Write payloads where series 2 fails and is retried in run 1, series 1 fails in run 5, and series 9 is unknown."""
    bar = {
        "1. open": "10",
        "2. high": "12.5",
        "3. low": "n/a",
        "4. close": "11",
        "5. volume": "100",
    }
    retry_payload = (
        3,
        2,
        1,
        april_timestamp(8, 30),
        build_observations_body({6: "6", 7: "7"}),
        None,
    )
    payloads = [
        (
            1,
            1,
            1,
            april_timestamp(8, 10),
            json.dumps({"Time Series (Daily)": {str(april(5)): bar}}),
            None,
        ),
        (2, 2, 1, april_timestamp(8), None, "timed out"),
        retry_payload,
        retry_payload,
        (4, 1, 5, april_timestamp(10), "<html>", None),
        (
            5,
            2,
            5,
            april_timestamp(10),
            build_observations_body({7: "70", 9: "8"}),
            None,
        ),
        (6, 2, 5, april_timestamp(10), build_observations_body({7: ".", 9: "9"}), None),
        (7, 9, 5, april_timestamp(10), build_observations_body({1: "1"}), None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("fetched"),
        series_manifest=[
            build_manifest_row(1, "bars"),
            build_manifest_row(2, "observations"),
            build_manifest_row(3, "target", provider="idle"),
        ],
        payloads=payloads,
        staged_bars=[(1, 1, april(5), 10.0, 12.0, 9.0, nan, 100.0, 3.0)],
        staged_values=[
            (2, 1, april(4), 4.0),
            (2, 2, april(5), 5.0),
            (3, 1, april(5), 50.0),
        ],
        panel_members=[(1, "oil_open", 1), (1, "cpi", 2), (1, "gdp", 2)],
    )


def test_refresh_status(spark, fetched):
    expected = [
        (1, 1, 1, 1, "ok", 1, 0),
        (1, 5, 1, 0, "failed", 1, 1),
        (2, 1, 2, 1, "ok", 1, 0),
        (2, 5, 2, 2, "ok", 5, 0),
        (3, 1, 0, 0, "not_fetched", None, 1),
        (3, 5, 0, 0, "not_fetched", None, 2),
    ]
    assert_rows(extraction.refresh_status(spark, fetched), expected)


def test_bar_restatements(spark, fetched):
    expected = [
        (1, april(5), "close", None, 11.0, 1),
        (1, april(5), "high", 12.0, 12.5, 1),
    ]
    assert_rows(extraction.bar_restatements(spark, fetched), expected)


def test_replay_weekday_runs(spark, fetched):
    days = [
        (4, 4.0, None),
        (5, 5.0, None),
        (6, 6.0, 1),
        (7, 7.0, 1),
        (8, 7.0, 1),
        (9, 9.0, 5),
        (10, 9.0, 5),
    ]
    expected = [
        *[(2, april(day), *rest) for day, *rest in days],
        (3, april(5), 50.0, None),
    ]
    assert_rows(extraction.replay_weekday_runs(spark, fetched), expected)


def test_stream_payload_ingest(spark, fetched):
    expected = [
        (1, april(5), 10.0, 1, april_timestamp(8, 10)),
        (2, april(6), 6.0, 3, april_timestamp(8, 30)),
        (2, april(7), None, 6, april_timestamp(10)),
        (2, april(9), 9.0, 6, april_timestamp(10)),
    ]
    assert_rows(streams.stream_payload_ingest(spark, fetched), expected)


def test_stream_source_health(spark, fetched):
    expected = [("feed", april(8), 3, 1, 0, 2, 0), ("feed", april(10), 3, 0, 1, 2, 1)]
    assert_rows(streams.stream_source_health(spark, fetched), expected)


def test_stream_panel_readiness(spark, fetched):
    expected = [(1, 1, 3, 3, True, april_timestamp(8, 30)), (1, 5, 3, 2, False, None)]
    assert_rows(streams.stream_panel_readiness(spark, fetched), expected)


def test_crawl_file_schemas(spark, tmp_path):
    csv_text = "date,cash_flow,High,note,gap\r\n2002-04-01,1,1.5,x,\n2002-04-01,,2,3,\n2002-04-31,a,b,c,d\n2002-04-02"
    input_dir = write_tables(
        tmp_path,
        staged_files=[
            (1, "a.csv", csv_text),
            (2, "b.csv", "date"),
            (3, "c.csv", "day,a"),
        ],
    )
    expected = [
        (1, 1, "date", "date", 2, 0, True),
        (1, 2, "cash_flow", "bigint", 2, 1, False),
        (1, 3, "High", "double", 2, 0, True),
        (1, 4, "note", "string", 2, 0, True),
        (1, 5, "gap", "empty", 2, 2, True),
        (2, 1, "date", "date", 0, 0, True),
    ]
    assert_rows(files.crawl_file_schemas(spark, input_dir), expected)


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """Write observations where series 1's April 1 is revised from 100 to 20 to 10, and its April 3 is 30, then NaN."""
    revision = (2, 1, 1, april_timestamp(3), april(1), 20.0)
    observations = [
        (9, 1, 1, april_timestamp(2), april(1), 100.0),
        revision,
        revision,
        (3, 1, 1, april_timestamp(5), april(1), 20.0),
        (4, 1, 1, april_timestamp(5), april(1), 10.0),
        (5, 1, 1, april_timestamp(4), april(3), 30.0),
        (6, 1, 1, april_timestamp(6), april(3), nan),
        (7, 1, 1, april_timestamp(6), None, 1.0),
        (8, 3, 1, april_timestamp(1), april(5), 7.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("delivered"),
        observations=observations,
        series_manifest=[
            build_manifest_row(1, "observations"),
            build_manifest_row(2, "observations"),
            build_manifest_row(3, "indicator", None),
        ],
        staged_values=[(1, 1, april(1), 1.0), (1, 2, april(3), 3.0)],
        panel_members=[(1, "cpi", 1), (1, "gdp", 1), (2, "cpi", 3)],
    )


def test_stream_current_value(spark, delivered):
    expected = [
        (1, april(3), 30.0, april_timestamp(4), 3, True),
        (3, april(5), 7.0, april_timestamp(1), 1, None),
    ]
    assert_rows(
        streams.stream_current_value(spark, delivered, as_of=april(6)), expected
    )


def test_stream_ewma_range(spark, delivered):
    ewma = (30 + 10 * EMA_DECAY + 10 * EMA_DECAY**2) / (1 + EMA_DECAY + EMA_DECAY**2)
    expected = [
        (1, april(1), april(3), ewma, 10.0, 30.0),
        (3, april(5), april(5), 7.0, 7.0, 7.0),
    ]
    assert_rows(streams.stream_ewma_range(spark, delivered), expected)


def test_incremental_refresh(spark, delivered):
    expected = [
        *[(1, april(day), 10.0, day > 1) for day in (1, 2, 3)],
        (3, april(5), 7.0, False),
    ]
    assert_rows(streams.incremental_refresh(spark, delivered), expected)


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    """Write 12 training days labeled 1 to 12, then a holdout of 100 days labeled 6 and 200 days labeled 12."""

    def build_row(line_no, day, label):
        first_feature = (1.0, 3.0)[day % 2] if day <= 12 else (2.0, 3.0, 7.0)[day % 3]
        ema = None if day == 3 else label - 2
        return 1, line_no, april(day), first_feature, 5.0, *[None] * 9, ema, label

    labels = [*range(1, 13), *[6] * 100, *[12] * 200]
    rows = [build_row(day, day, float(label)) for day, label in enumerate(labels, 1)]
    return write_tables(
        tmp_path_factory.mktemp("dataset"),
        dataset_rows=[*rows, build_row(0, 1, 99.0), build_row(999, 400, nan)],
    )


def test_feature_drift(spark, dataset):
    expected = [
        (1, "nasdaq_open", 5.0, 5.0, 1.0, None),
        (1, "sp500_open", 1.0, 3.0, 2 / 3, 2.0),
    ]
    assert_rows(
        features.feature_drift(spark, dataset).filter("feature <> 'gold_ema_30'"),
        expected,
    )


def test_split_bounds(spark, dataset):
    folds = [
        (1, n, n, april(1), april(n), 1, april(n + 1), april(n + 1), 1.0, float(n), 1)
        for n in range(1, 12)
    ]
    holdout = (
        1,
        12,
        12,
        april(1),
        april(12),
        300,
        april(13),
        april(312),
        1.0,
        12.0,
        200,
    )
    assert_rows(features.split_bounds(spark, dataset), [*folds, holdout])


def test_fallback_backtest(spark, dataset):
    expected = [
        (1, n, 0, None, None, None) if n in (2, 3) else (1, n, 1, 2.0, 3.0, 1.0)
        for n in range(1, 12)
    ]
    assert_rows(features.fallback_backtest(spark, dataset), expected)


def test_stream_scoring(spark, dataset):
    scored_df = streams.stream_scoring(spark, dataset)
    assert_rows(
        scored_df.filter("outside_range"),
        [(1, april(day), 12.0, True, 10.0) for day in range(113, 313)],
    )
    in_range_df = scored_df.filter(
        "NOT outside_range AND gold_open_pred BETWEEN 5 AND 8"
    )
    assert_rows(
        in_range_df,
        [(april(day), 6.0) for day in range(13, 113)],
        "obs_date",
        "gold_open",
    )


@pytest.fixture(scope="module")
def logged(tmp_path_factory):
    """Write run and fold prediction logs.

    Run 1 has training labels from 10 to 20; run 2 has no training rows.
    In search 1, candidates 1 and 2 tie and candidate 3 is missing a fold.
    """
    runs = [
        (1, 1, april(27), False, 20.0, 0.0, 19.0),
        (1, 2, april(28), False, 10.0, 0.0, 11.0),
        (1, 3, april(29), True, 99.0, 99.0, 99.0),
        (1, 4, april(29), True, 15.0, 12.0, 14.0),
        (1, 5, april(30), True, 20.0, 16.0, 23.0),
        (1, 6, april(31), True, 25.0, nan, 21.0),
        (1, 7, april(32), True, None, 1.0, 2.0),
        (2, 1, april(1), True, 5.0, 5.0, None),
    ]
    errors = [(1, 1, 1.0), (1, 2, -7.0), (2, 3, 1.0625), (2, 4, nan)]
    folds = [
        (1, candidate, fold, april(day), 10.0, 10 + error)
        for candidate in (1, 2)
        for fold, day, error in errors
    ]
    folds += [folds[0], (1, 3, 1, april(1), 10.0, 10.0), (2, 1, 1, april(1), None, 1.0)]
    return write_tables(
        tmp_path_factory.mktemp("logged"), run_predictions=runs, fold_predictions=folds
    )


def test_lagged_guard(spark, logged):
    expected = [
        (1, april(29), 15.0, 10.0, True, 11.0, 4.0),
        (1, april(30), 20.0, 15.0, False, 16.0, 4.0),
        (1, april(31), 25.0, 20.0, True, 23.0, 2.0),
        (1, april(32), None, 25.0, True, 21.0, None),
        (2, april(1), 5.0, None, True, None, None),
    ]
    assert_rows(evaluation.lagged_guard(spark, logged), expected)


def test_holdout_report(spark, logged):
    expected = [
        (1, 4, april(29), april(32), 3, 2, sqrt(12.5), 3.0),
        (2, 1, april(1), april(1), 1, 0, None, None),
    ]
    assert_rows(evaluation.holdout_report(spark, logged), expected)


def test_monthly_error_report(spark, logged):
    expected = [
        (1, april(1), 2, 1, 17.5, 17.5, 0.0, 3.0),
        (1, date(2002, 5, 1), 1, 1, 25.0, 21.0, 4.0, 4.0),
    ]
    assert_rows(evaluation.monthly_error_report(spark, logged), expected)


def test_largest_mispricings(spark, logged):
    expected = [
        (1, 1, april(31), 25.0, 21.0, 4.0, True),
        (1, 2, april(29), 15.0, 12.0, 3.0, False),
        (1, 3, april(30), 20.0, 23.0, -3.0, True),
    ]
    assert_rows(evaluation.largest_mispricings(spark, logged), expected)


def test_fold_rmse(spark, logged):
    expected = [
        (1, 1, 1, april(1), april(2), 2, 0, 5.0, 5.0),
        (1, 1, 2, april(3), april(4), 1, 1, 1.0625, 1.062),
        (2, 1, 1, april(1), april(1), 0, 1, None, None),
    ]
    assert_rows(
        evaluation.fold_rmse(spark, logged).filter("candidate_no = 1"), expected
    )


def test_mean_fold_rmse(spark, logged):
    tied = [
        (1, candidate, 2, 3.03125, sqrt((1 + 49 + 1.0625**2) / 3), 5.0)
        for candidate in (1, 2)
    ]
    expected = [*tied, (1, 3, 1, 0.0, 0.0, 0.0), (2, 1, 0, None, None, None)]
    assert_rows(evaluation.mean_fold_rmse(spark, logged), expected)


def test_best_candidate(spark, logged):
    assert_rows(
        evaluation.best_candidate(spark, logged),
        [(1, 3, 2, 1, 3.03125), (2, 1, 0, None, None)],
    )


def test_stream_search_progress(spark, logged):
    expected = [
        (1, 1, 3, 2, april(3), 3.03125, 1),
        (1, 2, 3, 2, april(3), 3.03125, 2),
        (1, 3, 1, 1, april(1), 0.0, 3),
    ]
    assert_rows(streams.stream_search_progress(spark, logged), expected)
