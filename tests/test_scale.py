"""Test the hot-key operators and query plan shapes that keep jobs parallel on large, skewed tables."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from troyline.operators.skew import (
    salted_join,
    detect_value_changes,
    with_group_aggregates,
)
from troyline.queries import extraction, features, history
from troyline.runtime import session_setting


@pytest.fixture(autouse=True)
def as_if_too_large_to_broadcast_or_coalesce(spark):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def largest_task_share(rows):
    partition_sizes = [
        size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def test_detects_value_changes_across_hot_key_partition_boundaries(spark):
    rng = Random(0)
    rows = sorted(
        (rng.choice([5] * 30 + [*range(10)]), i // 50, i, rng.randrange(2))
        for i in range(2000)
    )
    expected = [
        (*row, prev[3])
        for prev, row in zip(rows, rows[1:])
        if prev[0] == row[0] and prev[3] != row[3]
    ]
    deliveries_df = create_df(
        spark, "key int, time int, id int, value int", rng.sample(rows, len(rows))
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", 40):
        assert (
            collect_sorted_rows(
                detect_value_changes(deliveries_df, ["key"], ["time", "id"], "value")
            )
            == expected
        )


def test_group_aggregate_join_spreads_hot_key_across_tasks(spark):
    skewed_df = spark.range(3000).withColumn("key", F.least("id", F.lit(100)))
    joined_df = with_group_aggregates(
        skewed_df,
        ["key"],
        [F.count("*").alias("size")],
        F.col("size") > 1,
        "id",
        "left",
    )
    assert collect_sorted_rows(joined_df, "id", "size") == [
        (i, 2900 if i >= 100 else None) for i in range(3000)
    ]
    assert (
        largest_task_share(joined_df.filter("size IS NULL OR size > id - 3000")) < 0.3
    )


def test_salted_join_spreads_hot_key_across_tasks(spark):
    skewed_df = spark.range(400).withColumn("key", F.least("id", F.lit(3)))
    series_df = create_df(
        spark,
        "key bigint, day int",
        [(key, day) for key in (1, 3, 9) for day in range(5)],
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", 32):
        joined_df = salted_join(skewed_df, series_df, ["key"], "id", "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(series_df, "key", "left")
        )
        assert largest_task_share(joined_df) < 0.3


def test_window_runs_after_aggregation_with_map_side_combine(
    spark, small_tables, capsys
):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(history.ewma_daily(spark, small_tables), capsys),
        re.MULTILINE,
    )
    assert [
        node for node in nodes if node in ("HashAggregate", "Exchange", "Sort")
    ] == [
        *["HashAggregate", "Exchange"] * 2,
        *["Sort"] * 2,
    ]


def test_response_body_is_parsed_in_single_plan_node(spark, small_tables, capsys):
    nodes = get_query_plan(
        extraction.bar_restatements(spark, small_tables), capsys
    ).split("\n\n")
    assert sum("from_json" in node for node in nodes) == 1


def get_exchange_nodes(rows, capsys):
    return [
        node
        for node in get_query_plan(rows, capsys).split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node)
    ]


@pytest.mark.parametrize(
    "query",
    [extraction.parse_daily_bars, extraction.parse_records, extraction.refresh_status],
)
def test_response_bodies_are_shuffled_once_on_salted_key(
    spark, small_tables, capsys, query
):
    [exchange] = [
        node
        for node in get_exchange_nodes(query(spark, small_tables), capsys)
        if "body#" in node
    ]
    assert re.search(r"hashpartitioning\(series_id#\w+, _salt#", exchange)
