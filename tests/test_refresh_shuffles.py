"""Test that a refresh shuffles daily rows only when necessary."""

import re

import pytest

from tests.support import collect_sorted_rows
from tests.test_extraction import (
    KINDS,
    build_response_body,
    january,
    create_manifest_df,
    create_payloads_df,
    create_history,
)
from troyline.plans import extraction
from troyline.plans.refresh import REFRESH_RULES, RefreshRule
from troyline.runtime import session_setting


def get_query_plan(rows, capsys):
    with session_setting(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1):
        rows.explain("formatted")
    return capsys.readouterr().out


def test_years_updated_only_by_other_series_bypass_merge(
    spark, store, monkeypatch, capsys
):
    manifest_df = create_manifest_df(spark, ["target"] * 4)
    seed = create_history(spark, ["target"] * 3, {1: 1.0, 400: 4.0, 401: 4.0})
    extraction.run_refresh(
        store, january(401), "target", manifest_df, create_payloads_df(spark), seed
    )
    rule, merged_series = REFRESH_RULES["target"], []

    def spy_merge(stored_df, *args):
        merged_series.extend(
            collect_sorted_rows(stored_df.filter("year(obs_date) = 2000"), "series_id")
        )
        assert "line_no" not in get_query_plan(stored_df, capsys)
        return rule.merge(stored_df, *args)

    monkeypatch.setitem(REFRESH_RULES, "target", RefreshRule(rule.batch, spy_merge))
    payloads_df = create_payloads_df(
        spark,
        build_response_body("target", {1: "7", 402: "5"}),
        *[build_response_body("target", {402: "5"})] * 2
    )
    refreshed_df = extraction.run_refresh(
        store, january(402), "target", manifest_df, payloads_df, seed
    )
    assert merged_series == [(0,)]
    assert [value for *_, value in collect_sorted_rows(refreshed_df)] == [
        7,
        7,
        7,
        5,
        1,
        4,
        4,
        5,
        1,
        4,
        4,
        5,
    ]


@pytest.mark.parametrize("kind", ["bars", "observations"])
def test_refresh_joins_manifest_only_when_series_is_removed(spark, store, capsys, kind):
    manifest_df = create_manifest_df(spark, [kind] * 2)
    seed = create_history(spark, [kind] * 2, {1: 1.0})
    refreshed_df = extraction.run_refresh(
        store, january(1), kind, manifest_df, create_payloads_df(spark), seed
    )
    assert "Exchange" not in get_query_plan(refreshed_df, capsys)
    assert collect_sorted_rows(refreshed_df, "series_id") == [(0,), (1,)]
    duplicated_series_df = manifest_df.union(manifest_df).filter("series_id = 1")
    assert (
        collect_sorted_rows(
            extraction.run_refresh(
                store, january(2), kind, duplicated_series_df, create_payloads_df(spark)
            )
        )
        == collect_sorted_rows(refreshed_df)[1:]
    )


def test_resume_dates_are_computed_without_shuffling_daily_rows(spark, store, capsys):
    manifest_df = create_manifest_df(spark, KINDS)
    seed = create_history(spark, KINDS, {1: 1.0, 2: 2.0})
    stored_days_df = extraction.get_staged_before_run(
        store, str(january(3)), "target", manifest_df, seed
    ).held_days()
    exchanges = [
        node
        for node in get_query_plan(stored_days_df, capsys).split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    assert exchanges and not any("obs_date#" in node for node in exchanges)
    assert collect_sorted_rows(
        stored_days_df.selectExpr("series_id", "bit_count(days)")
    ) == [(1, 2)]


def test_staged_history_is_read_without_shuffle(spark, store, capsys):
    manifest_df = create_manifest_df(spark, KINDS)
    seed = create_history(spark, KINDS, {1: 1.0})
    extraction.run_extraction(
        store, january(1), manifest_df, create_payloads_df(spark), seed
    )
    lines_df = extraction.read_staged_history(
        store, extraction.list_completed_extractions(store)[-1]
    ).lines()
    assert "Exchange" not in get_query_plan(lines_df, capsys)
    assert collect_sorted_rows(lines_df, "series_id", "obs_value") == [
        (i, 1) for i in range(4)
    ]
