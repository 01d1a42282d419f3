"""Test that task count grows with the series tables while task size stays bounded."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import april, create_df, collect_sorted_rows
from troyline.domain import OBSERVATION_KEYS
from troyline.operators.dedupe import keep_last, deduplicate_lines
from troyline.plans.history_reports import duplicate_flags, find_gaps, flag_out_of_range
from troyline.queries import extraction
from troyline.runtime import session_setting
from troyline.sources.history import VALUES_SCHEMA
from troyline.streaming.sinks import UpsertTable

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
PARTITION_SIZING_KEYS = [
    MAX_PARTITION_BYTES_KEY,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.shuffle.partitions",
]


def write_series_rows(spark, store, num_series):
    columns = [
        "id div 500 AS series_id",
        "id % 500 AS line_no",
        "date_from_unix_date(id % 500 * 2) AS obs_date",
    ]
    return store.save(
        "lines",
        spark.range(500 * num_series, numPartitions=1).selectExpr(
            *columns, "rand(0) AS obs_value"
        ),
    )


def assert_task_size_bounded(spark, store, build_report):
    def get_max_task_size(num_series):
        report_df = build_report(write_series_rows(spark, store, num_series))
        return (
            report_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 2**16):
        num_series = 16 * spark.sparkContext.defaultParallelism
        assert get_max_task_size(6 * num_series) < min(
            2 * get_max_task_size(num_series), 40 * 500
        )


def test_deduplicate_lines_keeps_last_line_for_arbitrary_line_numbers(spark):
    line_nos_by_day = [
        (1, 2),
        (3, 10**9),
        (10**9 + 1, 10**9 + 2),
        (-5, 4),
        (None, 5),
        (None, -6),
        (None,),
        (6, 7),
    ]
    days = [*map(april, range(1, len(line_nos_by_day))), None]
    rows = [
        (key, line_no, day, float(line_no or 0))
        for key in (1, None)
        for day, line_nos in zip(days, line_nos_by_day)
        for line_no in line_nos
    ]
    lines_df = create_df(spark, "staged_values", rows)
    expected = (
        keep_last(lines_df, OBSERVATION_KEYS, ["line_no"]).drop("line_no").collect()
    )
    assert sorted(
        deduplicate_lines(lines_df, "series_id").collect(), key=str
    ) == sorted(expected, key=str)


def test_find_gaps_has_bounded_task_size(spark, store):
    assert_task_size_bounded(
        spark, store, lambda df: find_gaps(deduplicate_lines(df, "series_id"))
    )


def test_flag_out_of_range_has_bounded_task_size(spark, store):
    assert_task_size_bounded(
        spark, store, lambda df: flag_out_of_range(deduplicate_lines(df, "series_id"))
    )


def test_duplicate_flags_has_bounded_task_size(spark, store):
    assert_task_size_bounded(spark, store, duplicate_flags)


def test_duplicate_flags_match_for_short_and_very_long_series(spark):
    rows = [
        (1, april(1), 1.0),
        (2, april(2), 1.0),
        (3, april(3), 2.0),
        (4, april(3), 2.0),
    ]
    flags = [
        (True, False, True),
        (False, True, False),
        (True, False, False),
        (True, True, False),
        (True, True, True),
    ]
    lines = [
        (key, *row)
        for key, last_line_no in ((1, 5), (2, 10**9))
        for row in (*rows, (last_line_no, april(1), None))
    ]
    expected = [(*line, *line_flags) for line, line_flags in zip(lines, flags * 2)]
    assert (
        collect_sorted_rows(duplicate_flags(create_df(spark, "staged_values", lines)))
        == expected
    )


def test_upsert_table_shuffles_row_versions_by_series(spark, store, capsys):
    table = UpsertTable(store, "days", VALUES_SCHEMA, OBSERVATION_KEYS)
    for batch_no in range(2):
        table.upsert(
            create_df(spark, VALUES_SCHEMA, [(1, april(1), float(batch_no))]), batch_no
        )
    table.read().explain()
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", capsys.readouterr().out
    ) == ["series_id"]
    assert collect_sorted_rows(table.read()) == [(1, april(1), 1.0)]


def test_recorded_responses_are_ranked_in_small_partitions(
    spark, small_tables, monkeypatch
):
    def raise_with_partition_size(*args):
        raise InterruptedError(spark.conf.get(MAX_PARTITION_BYTES_KEY))

    monkeypatch.setattr(
        extraction.SequencedTransport, "prepare", raise_with_partition_size
    )
    with pytest.raises(InterruptedError, match=f"^{2**22}$"):
        extraction.retry_failed_sources(spark, small_tables)
