"""Test line chunking and deduplication against a pure Python reference."""

from collections import Counter
from itertools import pairwise
from random import Random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_sentence,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows
from troyline.llm import line_dedup, queries
from troyline.runtime import session_setting


def reference_chunks(lines):
    hashes = [0, *[xxh64_intdigest(line.encode(), seed=42) for line in lines]]
    rolling_hashes = [
        ((current ^ (previous << 1 | previous >> 63)) + 2**63) % 2**64
        for previous, current in pairwise(hashes)
    ]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if rolling_hashes[i - 1] < min(rolling_hashes[i - 2], rolling_hashes[i])
    ]
    return pairwise([0, *boundaries, len(lines)])


def reference_line_dedup(rows):
    seen, results = set(), {}
    for row in sorted({row for row in rows if None not in row}):
        lines, kept_lines = row[1].split("\n"), []
        for start, end in reference_chunks(lines):
            chunk = tuple(lines[start:end])
            if chunk not in seen or sum(map(bool, map(words, chunk))) < 2:
                kept_lines += chunk
            seen.add(chunk)
        results[row] = (row[0], "\n".join(kept_lines))
    return Counter(results.get(row, row) for row in rows)


def build_corpus():
    rng = Random(9)

    def random_lines(n_lines):
        return [random_sentence(rng, 6) for _ in range(n_lines)]

    block = random_lines(30)
    long_block = random_lines(6000)
    texts = [[*random_lines(offset), *block, *random_lines(3)] for offset in range(6)]
    texts += [
        texts[0],
        [*block[:12], *random_lines(1), *block[12:]],
        long_block * 2,
        ["same"] * 50,
        ["same"] * 50,
    ]
    texts += [
        ["one line"],
        ["one line"],
        ["", "one line", " "],
        ["", "one line", " "],
        [""],
        [*random_lines(4), block[9]],
    ]
    rows = [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    return block, [
        *rows,
        rows[0],
        rows[1],
        (None, rows[0][1]),
        (None, None),
        (99, None),
    ]


def test_removes_duplicate_chunks_at_any_offset(spark):
    block, rows = build_corpus()
    result = line_dedup.remove_repeated_chunks(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).toArrow()
    actual = list(zip(result["doc_id"].to_pylist(), result["text"].to_pylist()))
    assert Counter(actual) == reference_line_dedup(rows)
    assert_conflicting_columns_preserved(result)

    n_block_lines = {
        doc_id: len(set(block) & set(text.split("\n")))
        for doc_id, text in actual
        if text is not None
    }
    assert (
        n_block_lines[0],
        n_block_lines[None],
        n_block_lines[6],
        n_block_lines[16],
    ) == (30, 30, 0, 1)
    assert all(n_block_lines[shifted_doc_id] <= 10 for shifted_doc_id in range(1, 6))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_hashed_chunks = line_dedup._hashed_chunks

    def constant_hash_chunks(lines, window):
        return F.transform(
            original_hashed_chunks(lines, window),
            lambda chunk: chunk.withField("hash", F.lit(0)),
        )

    monkeypatch.setattr(line_dedup, "_hashed_chunks", constant_hash_chunks)
    _, rows = build_corpus()
    assert Counter(
        collect_sorted_rows(
            line_dedup.remove_repeated_chunks(create_documents_df(spark, rows)),
            "doc_id",
            "text",
        )
    ) == reference_line_dedup(rows)


def test_both_joins_reuse_one_text_shuffle(spark, small_tables, capsys):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = queries.deduplicated_lines(spark, small_tables)
        assert any(
            row.n_removed_lines >= 2 * row.n_removed_chunks > 0
            for row in result.collect()
        )
    result.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )
