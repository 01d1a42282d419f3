"""Tests for tokenization, cached token counts and sequence packing, checked against the tokenizer libraries."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_overlapping_rows,
    with_conflicting_columns,
)
from tests.support import create_df, stopped_during_write, collect_sorted_rows
from troyline.llm import packing, queries, tokenizer
from troyline.llm.fill_plan import SumIndex, pack_best_fit_decreasing, plan_sequences
from troyline.llm.frames import read_table
from troyline.llm.token_counts import get_token_count_cache, with_token_counts
from troyline.llm.tokenizer import Tokenizer, resolve_tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_CHARS = [*" \n\t\r.,!'1aZséΣİ🙂\0\x1c\x85\xa0\u0301\u180e\u2003\u3000\ufeff"]
EDGE_CASE_CHARS += ["  ", "'ll", "<|endoftext|>", "the", "..."]


def load_reference_encoder(name):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    model = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_word_memoization_preserves_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 5000)
    memoized_tokenizer = Tokenizer(spark, resolve_tokenizer_path(name))
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join)
            | st.text(),
            max_size=8,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = memoized_tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            list(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, store):
    rows = generate_overlapping_rows(11)
    cache = get_token_count_cache(store)

    def count_and_verify(input_rows, name=BYTES):
        result_df = with_token_counts(
            with_conflicting_columns(create_documents_df(spark, input_rows)),
            resolve_tokenizer_path(name),
            store,
        )
        encode = load_reference_encoder(name)
        expected = Counter(
            (doc_id, len(encode(text or ""))) for doc_id, text in input_rows
        )
        assert Counter(collect_sorted_rows(result_df, "doc_id", "n_tokens")) == expected
        return result_df

    def get_appended_row_counts():
        return [cache.read_versions([version]).count() for version in cache.versions()]

    count_and_verify([])
    with stopped_during_write("token_counts"):
        count_and_verify(rows)
    count_and_verify(rows[:3])
    count_and_verify(rows)
    assert_conflicting_columns_preserved(count_and_verify(rows).toArrow())
    count_and_verify(rows[:3], PIECES)
    assert get_appended_row_counts() == [
        2,
        len({text or "" for _, text in rows}) - 2,
        2,
    ]


def test_texts_with_same_normalized_form_share_cache_entry(spark, store):
    # The third text is deliberately invalid UTF-8.
    docs_df = create_documents_df(spark, [(1, "SPARK"), (2, "Spark")]).union(
        spark.sql("SELECT 3, CAST(X'FF' AS STRING)")
    )
    counts_df = with_token_counts(
        docs_df, resolve_tokenizer_path(BYTES), store, F.lower
    )
    encode = load_reference_encoder(BYTES)
    expected = [len(encode(text)) for text in ("spark", "spark", "\ufffd")]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(expected, 1)
    )
    assert get_token_count_cache(store).read_all().count() == 2


def test_token_counts_query_matches_reference(spark, small_tables):
    encode = load_reference_encoder(BYTES)
    assert collect_sorted_rows(queries.token_counts(spark, small_tables)) == [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 1024)
        for doc_id, text in collect_sorted_rows(
            read_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    ]


def get_sequence_lengths(patterns):
    return sorted(
        sum(lengths.elements())
        for lengths, num_sequences in patterns
        for _ in range(num_sequences)
    )


length_counts_strategy = st.dictionaries(
    st.integers(1, 40), st.integers(1, 30), max_size=12
)


@settings(deadline=None)
@given(length_counts_strategy)
def test_plan_uses_each_piece_once_within_capacity(counts):
    patterns = plan_sequences(counts, 40)
    assert (
        Counter(
            length
            for lengths, num_sequences in patterns
            for length in [*lengths.elements()] * num_sequences
        )
        == counts
    )
    assert all(seq_len <= 40 for seq_len in get_sequence_lengths(patterns))
    assert sum(seq_len <= 20 for seq_len in get_sequence_lengths(patterns)) <= 1


@settings(deadline=None)
@given(length_counts_strategy)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    expected = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit_len = max(
            (seq_len for seq_len in expected if seq_len + length <= 40), default=0
        )
        if best_fit_len:
            expected.remove(best_fit_len)
        expected.append(best_fit_len + length)
    assert get_sequence_lengths(pack_best_fit_decreasing(counts, 40)) == sorted(
        expected
    )


@settings(deadline=None)
@given(length_counts_strategy)
def test_sum_index_incremental_update_matches_rebuild(counts):
    index = SumIndex(counts, 40)
    remaining = dict(counts)
    for length in counts:
        index.take(length, remaining.pop(length))
        np.testing.assert_equal(vars(index), vars(SumIndex(remaining, 40)))


def test_exact_fit_packing_outperforms_best_fit_at_scale():
    counts = {5: 10**12, 4: 2 * 10**12, 3: 10**12, 2: 2 * 10**12}
    assert (
        sum(num_sequences for _, num_sequences in plan_sequences(counts, 10))
        == 2 * 10**12
    )
    assert (
        sum(num_sequences for _, num_sequences in pack_best_fit_decreasing(counts, 10))
        > 2 * 10**12
    )

    rng = Random(12)
    lengths = [min(int(rng.lognormvariate(6.3, 1)) + 1, 4096) for _ in range(20_000)]
    assert (
        len(get_sequence_lengths(plan_sequences(Counter(lengths), 4096)))
        <= -(-sum(lengths) // 4096) + 1
    )


def test_packed_sequences_contain_all_token_ids_at_recorded_offsets(spark):
    encode = load_reference_encoder(WORDS)
    capacity = 256
    rows = [
        *generate_overlapping_rows(13),
        (400, "a " * (capacity - 1)),
        (401, "a " * capacity),
    ]
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)),
        resolve_tokenizer_path(WORDS),
        capacity,
        1,
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    encoded = [(doc_id, [*encode(text or ""), 1]) for doc_id, text in rows]
    assert Counter(actual) == Counter(
        (doc_id, start // capacity, start, *ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    assert max(map(len, sequences.values())) == capacity
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in encoded)
    assert_conflicting_columns_preserved(packed_df.toArrow())


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        packing.pack_pieces(
            create_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 8), (2, 0, length)],
            ),
            8,
        )


def test_packed_pieces_query_matches_reference(spark, small_tables):
    encode = load_reference_encoder(WORDS)
    rows_by_sequence = defaultdict(list)
    texts = dict(
        collect_sorted_rows(
            read_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    for row in queries.packed_pieces(spark, small_tables).orderBy("offset").collect():
        ids = [*encode(texts[row.doc_id]), 1][row.start : row.start + 4096]
        assert (row.length, row.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        rows_by_sequence[row.sequence_id].append(row)
    for rows in rows_by_sequence.values():
        *offsets, end = accumulate([row.length for row in rows], initial=0)
        assert [row.offset for row in rows] == offsets and end <= 4096
    assert len(rows_by_sequence) == -(
        -sum(len(encode(text)) + 1 for text in texts.values()) // 4096
    )
