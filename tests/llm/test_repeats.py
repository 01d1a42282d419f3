"""Test byte- and passage-level deduplication against a reference that indexes every sliding window."""

import hashlib
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    generate_overlapping_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows
from troyline.llm import bwt, queries, suffix_dedup
from troyline.llm.arrays import lengths_to_bounds
from troyline.llm.frames import read_table
from troyline.llm.substring_dedup import remove_repeated_passages
from troyline.llm.suffix_dedup import remove_repeated_bytes

# The defaults, many shards, and a skew threshold that makes nearly every repeated minimiser a hot key.
SHARDING_OPTIONS = [{}, {"shard_bytes": 9000}, {"shard_bytes": 30_000, "crowd": 2}]


def reference_window_dedup(rows, tokenize, window_size):
    """Yield the document id, all tokens, kept tokens and removed spans for each row."""
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        tokens = tokenize(text)
        for start in range(len(tokens) - window_size + 1):
            first_doc_by_window.setdefault(tokens[start : start + window_size], doc_id)
    for doc_id, text in rows:
        tokens, removed = tokenize(text or ""), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tokens[start : start + window_size]] < doc_id
            ):
                removed.update(range(start, start + window_size))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        kept_tokens = [
            token for index, token in enumerate(tokens) if index not in removed
        ]
        yield doc_id, tokens, kept_tokens, tuple((run[0], run[-1] + 1) for run in runs)


def word_units(text):
    return tuple(words(text))


def assert_matches_reference(result, reference_rows, tokenize):
    actual = [
        (doc_id, tokenize(content), *counts, tuple(map(tuple, spans)))
        for doc_id, content, *counts, spans in result
    ]
    expected = [
        (doc_id, tuple(kept_tokens), len(tokens), len(tokens) - len(kept_tokens), spans)
        for doc_id, tokens, kept_tokens, spans in reference_rows
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    "options", [*SHARDING_OPTIONS, {"length": 7, "anchor": 3, "shard_bytes": 50_000}]
)
def test_removes_repeated_bytes(spark, options):
    rows = generate_overlapping_rows(1)
    result = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, rows)), **options
    )
    assert_matches_reference(
        result.collect(),
        reference_window_dedup(rows, str.encode, options.get("length", 50)),
        tuple,
    )


@pytest.mark.parametrize(
    "options", [*SHARDING_OPTIONS, {"window": 2, "minimiser": 1, "shard_bytes": 50_000}]
)
def test_removes_repeated_passages(spark, options):
    rows = generate_overlapping_rows(2)
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), **options
    )
    assert_matches_reference(
        result.collect(),
        reference_window_dedup(rows, word_units, options.get("window", 50)),
        word_units,
    )


def test_preserves_whitespace_between_kept_words(spark):
    docs = create_documents_df(
        spark, [(1, "a b c"), (2, " one\ttwo\na  b\nc \n three\n"), (3, "four a b c ")]
    )
    deduplicated = remove_repeated_passages(docs, window=3, minimiser=1)
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "a b c"),
        (2, " one\ttwo\nthree\n"),
        (3, "four "),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_nulls(spark, remove):
    assert remove(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        remove(create_documents_df(spark, [(None, None)])),
        "doc_id",
        "n_removed",
        "spans",
    ) == [(None, 0, [])]


def test_queries_return_counts_and_digest_of_deduplicated_text(spark, small_tables):
    rows = collect_sorted_rows(
        read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.repeated_bytes(spark, small_tables)) == [
        (
            doc_id,
            len(all_bytes),
            len(all_bytes) - len(kept_bytes),
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, all_bytes, kept_bytes, spans in reference_window_dedup(
            rows, str.encode, 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, small_tables)) == [
        (
            doc_id,
            len(all_words),
            len(all_words) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, all_words, kept_words, _ in reference_window_dedup(
            rows, word_units, 50
        )
    ]


def test_texts_are_scanned_and_shuffled_once(spark, small_tables, capsys):
    result = queries.repeated_bytes(spark, small_tables)
    result.collect()
    result.explain()
    assert capsys.readouterr().out.split("== Initial Plan")[0].count("FileScan") == 1


shards = st.lists(st.text("ab\0", max_size=12), min_size=1, max_size=4)


@settings(deadline=None)
@given(st.lists(shards, min_size=1, max_size=4), st.integers(1, 14))
def test_bwt_merge_returns_suffix_order_and_lcp_array(collections, depth):
    strings = [string.encode() for collection in collections for string in collection]
    data = np.frombuffer(b"".join(strings), np.uint8)
    bwts, bounds = bwt.compute_bwts(
        data,
        lengths_to_bounds([*map(len, strings)]),
        lengths_to_bounds([*map(len, collections)]),
    )
    lf_mapping = bwt.compute_lf_mapping(bwts, bounds)
    interleave, lcp = bwt.merge(bwts, lf_mapping, depth)
    string_ids, offsets = bwt.locate_suffixes(bwts, lf_mapping)

    merged = [strings[string_ids[row]][offsets[row] :][:depth] for row in interleave]
    assert merged == sorted(
        string[start:][:depth] for string in strings for start in range(len(string) + 1)
    )
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@pytest.mark.parametrize("batch_rows", [1, 2, 7])
def test_computes_bwt_only_for_segments_sharing_a_window(batch_rows):
    texts_by_destination = {
        1: [b"abcdefg", b"xxcdexx", b"yycdefy"],
        2: [b"zzzzzzz"],
        3: [b"hijkl", b"mijkn"],
    }
    rows = [
        (destination, text)
        for destination, texts in texts_by_destination.items()
        for text in texts
    ]
    segments = pa.Table.from_pylist(
        [
            {
                "bucket": 0,
                "destination": destination,
                "text": text,
                "shard": 0,
                "doc_id": doc_id,
                "spans": [[0, 5]],
            }
            for doc_id, (destination, text) in enumerate(rows)
        ]
    )
    bwt_batches = suffix_dedup._compute_shard_bwts(segments.to_batches(batch_rows), 4)
    assert [
        doc_id
        for batch in bwt_batches
        for doc_id in batch["doc_id"].flatten().to_pylist()
    ] == [0, 2]
