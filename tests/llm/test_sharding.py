"""Test jump consistent hashing against a pure Python implementation of the published algorithm."""

import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_overlapping_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from troyline.llm import queries
from troyline.llm.frames import read_table
from troyline.llm.sharding import assign_shards, jump_hash, shard_of, write_shards
from troyline.runtime import session_setting


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    keys = sorted(
        [
            0,
            1,
            -1,
            -(2**63),
            2**63 - 1,
            *[Random(seed).getrandbits(64) - 2**63 for seed in range(300)],
        ]
    )
    result = create_df(spark, "key bigint", zip(keys)).select(
        "key", jump_hash(F.col("key"), shards).alias("shard")
    )
    assert collect_sorted_rows(result) == [
        (key, reference_jump_hash(key, shards)) for key in keys
    ]


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(41_000)
        .select(shard_of(F.col("id"), 40), shard_of(F.col("id"), 41))
        .collect()
    )
    assert all(after in (before, 40) for before, after in assignments)
    shard_sizes = Counter(after for _, after in assignments)
    assert all(870 < shard_sizes[shard] < 1130 for shard in range(41))


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    docs = with_conflicting_columns(
        create_documents_df(spark, generate_overlapping_rows(14))
    )
    sharded = assign_shards(docs, 3)
    assignments = collect_sorted_rows(sharded, "shard", "slot", "doc_id", "text")
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert Counter(row[2:] for row in assignments) == Counter(
        generate_overlapping_rows(14)
    )
    assert_conflicting_columns_preserved(sharded.toArrow(), "shard")

    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        write_shards(assign_shards(docs.repartition(5), 3), str(tmp_path / "shards"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")),
            "shard",
            "slot",
            "doc_id",
            "text",
        )
        == assignments
    )
    assert assign_shards(create_documents_df(spark, []), 3).isEmpty()


def test_shard_layout_returns_record_metadata_without_python_udfs(
    spark, small_tables, capsys
):
    layout = queries.shard_layout(spark, small_tables)
    assert collect_sorted_rows(layout, "doc_id", "size", "text_crc32", "law") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in collect_sorted_rows(
            read_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    ]
    assert layout.where(
        "grown_shard NOT IN (shard, 40) OR shard NOT BETWEEN 0 AND 39"
    ).isEmpty()
    layout.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)
