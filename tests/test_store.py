"""Test stored tables, input tables and the SQL catalog."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.support import (
    april_timestamp,
    create_df,
    stopped_during_write,
    collect_sorted_rows,
)
from troyline.runtime import new_storage_root
from troyline.sources.store import fingerprint
from troyline.sources.tables import Tables


def test_table_can_be_overwritten_from_its_own_rows(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]


def test_interrupted_write_preserves_previous_version(spark, store):
    store.save("numbers", spark.range(1))
    with stopped_during_write("numbers"):
        store.save("numbers", spark.range(5), "second")
    assert collect_sorted_rows(store.table("numbers").read()) == [(0,)]
    assert collect_sorted_rows(store.save("numbers", spark.range(2), "second")) == [
        (0,),
        (1,),
    ]


def test_save_skips_already_committed_label(spark, store):
    store.save("numbers", spark.range(1), "first")
    assert collect_sorted_rows(store.save("numbers", spark.range(5), "first")) == [(0,)]
    assert len(store.table("numbers").versions()) == 1


def test_only_missing_input_table_is_read_as_empty(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    assert tables.read_or_empty("staged_values").isEmpty()
    # Simulate a corrupted Parquet file.
    Path(tables.path("staged_values")).write_text("not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.read_or_empty("staged_values").count()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_storage_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert new_storage_root(configured_session).startswith("hdfs:///shared/troyline/")
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(create_df(spark, "a string, b string", rows))

    assert hash_rows(("x", None), ("y", "z")) == hash_rows(("y", "z"), ("x", None))
    assert (
        len(
            {
                hash_rows(),
                hash_rows(("x", None)),
                hash_rows((None, "x")),
                hash_rows(("x", None), ("x", None)),
            }
        )
        == 4
    )
