"""Test that the approximate reports match the exact results within their error bounds."""

import numpy as np
import pytest

from tests.support import run_sql
from troyline.queries import evaluation, features
from troyline.queries.evaluation_sql import RUNS
from troyline.queries.features_sql import FEATURE_VALUES


def query_grouped_values(statement, tables):
    """Run a query and return each row's last column as an array, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(statement, tables).to_pylist()]
    return {row[:-1]: np.array(row[-1]) for row in rows}


def assert_quantiles(values, estimates):
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert estimate in values
        assert np.mean(values < estimate) <= probability + 0.005
        assert np.mean(values <= estimate) >= probability - 0.005


def test_feature_quantiles(spark, tables):
    statement = f"""
        SELECT feature, list(value) FROM {FEATURE_VALUES} WHERE split = 'train' AND value NOTNULL GROUP BY ALL"""
    exact = query_grouped_values(statement, tables)
    result = features.approx_feature_quantiles(spark, tables).toPandas()
    assert set(zip(result.feature)) == set(exact)
    for key, quantiles in result.sort_values("cut_no").groupby(["feature"]):
        assert list(quantiles.cut_no) == list(range(1, 32))
        assert set(quantiles.value_count) == {len(exact[key])}
        assert_quantiles(
            exact[key], dict(zip(quantiles.cut_no / 32, quantiles.cut_value))
        )


def test_error_quantiles(spark, tables):
    statement = f"""
        SELECT date_trunc('month', obs_date)::DATE, list(abs((actual - predicted) / actual)) FROM {RUNS}
        WHERE is_test AND predicted NOTNULL AND actual <> 0 GROUP BY ALL"""
    exact = query_grouped_values(statement, tables)
    for row in evaluation.approx_error_quantiles(spark, tables).collect():
        errors = exact.pop((row.month_start,))
        assert row.scored_rows == len(errors)
        assert_quantiles(errors, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})
    assert not exact
