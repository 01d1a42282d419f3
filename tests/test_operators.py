"""Test the DataFrame operators against hand-computed results and pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import april, create_df, collect_sorted_rows
from troyline.operators.calendars import join_calendar, expand_to_daily
from troyline.operators.dedupe import keep_last
from troyline.operators.guard import apply_range_guard
from troyline.operators.scaling import fit_moments, standardize
from troyline.operators.splits import assign_folds, expand_folds, split_holdout
from troyline.operators.windows import (
    forward_fill,
    get_latest_rows,
    with_ewma,
    with_prior_range,
)

KEYS = ["key"]
SERIES_DATE_KEYS = ["key", "obs_date"]


def create_series_df(spark, *values_by_day):
    """Create one series per argument, from a dict keyed by day of April or a list starting on April 1."""
    series_dicts = [
        values if isinstance(values, dict) else dict(enumerate(values, 1))
        for values in values_by_day
    ]
    rows = [
        (key, april(day), value)
        for key, values in enumerate(series_dicts)
        for day, value in values.items()
    ]
    return create_df(spark, "key int, obs_date date, x double", rows)


def collect_by_day(rows, column="x"):
    return {
        obs_date.day: value
        for obs_date, value in collect_sorted_rows(rows, "obs_date", column)
    }


def create_date_range_df(spark, start_day, end_day):
    return create_df(
        spark,
        "key int, start_date date, end_date date",
        [(0, april(start_day), april(end_day))],
    )


@pytest.mark.parametrize("order", [["major"], ["major", "minor"]])
def test_keep_last_preserves_nulls_in_latest_row(spark, order):
    rows = [
        (1, 1, 9, 5.0, "old"),
        (1, 2, 0, None, "new"),
        (1, 2, 0, None, "new"),
        (2, 0, 0, 7.0, None),
    ]
    deduplicated_df = keep_last(
        create_df(spark, "key int, major int, minor int, x double, note string", rows),
        KEYS,
        order,
    )
    assert collect_sorted_rows(deduplicated_df) == rows[2:]


def test_observations_before_calendar_start_are_kept_and_forward_filled(spark):
    daily_df = join_calendar(
        create_series_df(spark, {4: 10, 5: 11, 8: None, 9: 13}),
        create_date_range_df(spark, 7, 10),
        KEYS,
    )
    assert collect_by_day(forward_fill(daily_df, KEYS, ["x"])) == {
        4: 10,
        5: 11,
        7: 11,
        8: 11,
        9: 13,
        10: 13,
    }


def test_join_calendar_adds_no_rows_when_end_precedes_start(spark):
    assert collect_by_day(
        join_calendar(
            create_series_df(spark, {4: 10}), create_date_range_df(spark, 9, 7), KEYS
        )
    ) == {4: 10}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.none() | st.integers(0, 9)),
    st.integers(1, 15),
    st.integers(10, 30),
)
def test_expand_to_daily_matches_backward_as_of_join(spark, values, start, end):
    days = [day for day in range(start, end + 1) if day >= min(values, default=99)]
    expected = {
        day: values[max(obs_day for obs_day in values if obs_day <= day)]
        for day in days
    }
    assert (
        collect_by_day(
            expand_to_daily(
                create_series_df(spark, values), KEYS, april(end), april(start)
            )
        )
        == expected
    )


@pytest.mark.parametrize("length", [1, 2, 30, 120])
def test_ewma_matches_pandas_across_blocks_and_long_gaps(spark, length):
    rng = np.random.default_rng(0)
    values = 1000 + rng.normal(size=30_000).cumsum()
    values[rng.random(len(values)) < 0.1] = np.nan
    values[:5] = values[3440:3470] = values[6000:16_000] = np.nan
    all_series = [values, -values[::-1][:50]]
    df = create_series_df(
        spark,
        *[
            [None if np.isnan(value) else value for value in series]
            for series in all_series
        ],
    )
    result = (
        with_ewma(df, KEYS, {"mean": "x"}, length)
        .toPandas()
        .sort_values(SERIES_DATE_KEYS)
    )
    np.testing.assert_allclose(
        result["mean"],
        pd.concat(pd.Series(series).ewm(span=length).mean() for series in all_series),
        1e-12,
    )


def test_ewma_does_not_overflow_on_large_values(spark):
    means = collect_by_day(
        with_ewma(create_series_df(spark, [1e308, 1e308]), KEYS, {"mean": "x"}), "mean"
    )
    assert means == pytest.approx({1: 1e308, 2: 1e308})


def test_prior_range_excludes_current_row(spark):
    range_df = with_prior_range(create_series_df(spark, [10, 12, 9, 15, 11]), KEYS, "x")
    assert collect_sorted_rows(range_df, "obs_date", "min_range", "max_range") == [
        (april(day), *bounds)
        for day, bounds in enumerate(
            [(None, None), (10, 10), (10, 12), (9, 12), (9, 15)], 1
        )
    ]


def test_latest_rows_are_numbered_from_earliest_retained_row(spark):
    latest_df = get_latest_rows(create_series_df(spark, [1, 2, 3], [4]), KEYS, 2)
    assert collect_sorted_rows(latest_df, "key", "row_no", "x") == [
        (0, 0, 2),
        (0, 1, 3),
        (1, 0, 4),
    ]


def test_expanding_folds_assign_remainder_to_first_training_window(spark):
    folds_df = assign_folds(
        split_holdout(
            create_series_df(spark, range(12), range(5), range(1)),
            "key",
            holdout_rows=2,
        ),
        folds=3,
    )
    phase_stats_df = (
        expand_folds(folds_df, folds=3)
        .groupBy("key", "fold", "phase")
        .agg(F.min("x"), F.max("x"), F.count("*"))
    )
    assert collect_sorted_rows(phase_stats_df) == [
        (0, 1, "train", 0, 3, 4),
        (0, 1, "validation", 4, 5, 2),
        (0, 2, "train", 0, 5, 6),
        (0, 2, "validation", 6, 7, 2),
        (0, 3, "train", 0, 7, 8),
        (0, 3, "validation", 8, 9, 2),
    ]


def test_standardize_uses_population_stddev_and_handles_constants(spark):
    moments_df = fit_moments(
        create_series_df(spark, [1, 2, 3], [0.1] * 7, [None]), "key", ["x"]
    )
    scaled_df = standardize(
        create_series_df(spark, [4], [0.1], [5], [6]), moments_df, "key", ["x"]
    )
    assert collect_sorted_rows(scaled_df, "key", "x") == [
        (0, pytest.approx(2.449490)),
        (1, 0.0),
        (2, None),
    ]


def test_range_guard_treats_bounds_and_nulls_as_out_of_range(spark):
    rows = [
        (1, 12, 11, 11.5),
        (2, 15, 14, 13),
        (3, 18, 14, 16),
        (4, 9, 10, 12),
        (5, None, 10, 12.5),
    ]
    range_df = create_df(
        spark, "day int, actual double, predicted double, average double", rows
    ).withColumns({"min_range": F.lit(9), "max_range": F.lit(15)})
    assert collect_sorted_rows(
        apply_range_guard(range_df, "actual", "predicted", "average"),
        "day",
        "outside_range",
        "estimate",
        "error",
    ) == [
        (1, False, 11, 1),
        (2, True, 13, 2),
        (3, True, 16, 2),
        (4, True, 12, -3),
        (5, True, 12.5, None),
    ]
