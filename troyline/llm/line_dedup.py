"""Deduplicate runs of lines using content-defined chunking.

A chunk ends at each strict local minimum of a rolling hash over the last few line hashes. Boundaries depend only on
nearby lines, so a run of lines is chunked the same way wherever it appears, and an edit shifts only the adjacent
boundaries. Chunks have at least two lines, and three on average.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.functions.binding import let
from troyline.llm.frames import (
    WORD_PATTERN,
    index_range,
    row_key,
    materialize,
    unique_column_name,
)
from troyline.operators.skew import with_group_aggregates


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, removed: str = "removed"
) -> DataFrame:
    """Remove byte-identical duplicate chunks from ``docs``, keeping the first occurrence by ``doc_id``, then line.

    Lines are split on ``\\n``, and the rolling hash spans ``window`` lines. Only chunks with at least two non-blank
    lines are eligible, so an isolated duplicate line is kept. The column named by ``removed`` lists the removed chunks
    as half-open line ranges, overwriting any column of that name. All rows and other columns are preserved.

    Null and empty texts are unchanged, and long texts are chunked in full. Rows with the same id and text count as
    one document and get the same result; other ties on id are broken by text hash. Rows with a null id are excluded
    from matching and left unchanged. Empty input returns no rows.
    """
    key_col = unique_column_name(docs, "key")
    chunks_col = unique_column_name(docs, "cuts")
    keyed = docs.withColumn(key_col, row_key())
    lines = F.split("text", "\n")

    hashed = let(lines, lambda all_lines: _hashed_chunks(all_lines, window))
    chunks = materialize(
        docs.filter(F.col("doc_id").isNotNull()).select(
            row_key().alias("owner"), F.inline(hashed)
        )
    )
    copy_count = F.count("*").alias("copies")
    candidates = with_group_aggregates(
        chunks, ["hash"], [copy_count], F.col("copies") > 1, "owner", "inner"
    )

    def group_by_document(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("owner").alias(key_col)).agg(
            F.sort_array(F.collect_set("chunk")).alias(chunks_col)
        )

    def with_content(all_lines: Column) -> Column:
        return F.transform(
            chunks_col,
            lambda chunk: F.struct(
                chunk.alias("chunk"), _chunk_content(all_lines, chunk)
            ),
        )

    candidate_docs = keyed.join(group_by_document(candidates), key_col)
    contents = candidate_docs.select(
        "doc_id", F.col(key_col).alias("owner"), F.inline(let(lines, with_content))
    )
    occurrences = contents.select(
        "content", F.struct("doc_id", "owner", "chunk").alias("place")
    )
    aggregates = [F.min("place").alias("origin"), copy_count]
    matches = with_group_aggregates(
        occurrences, ["content"], aggregates, F.col("copies") > 1, "place", "inner"
    )
    duplicates = group_by_document(
        matches.filter(F.col("place") > F.col("origin")).select("place.*")
    )

    deduped_text = let(
        lines,
        lambda all_lines: F.concat_ws(
            "\n", _lines_outside_chunks(all_lines, F.col(chunks_col))
        ),
    )
    text = F.when(F.col(chunks_col).isNull(), F.col("text")).otherwise(deduped_text)
    output_cols = {"text": text, removed: F.coalesce(chunks_col, F.array())}
    return (
        keyed.join(duplicates, key_col, "left")
        .withColumns(output_cols)
        .drop(*{key_col, chunks_col} - {removed})
    )


def split_line_chunks(lines: Column, window: int = 2) -> Column:
    """Split an array of lines into content-defined chunks, returned as an array of ``start``/``end`` structs."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        def rotate_hash(i: Column, lag: int) -> Column:
            value = F.coalesce(F.get(hashes, i - lag), F.lit(0))
            return F.shiftleft(value, lag).bitwiseOR(
                F.shiftrightunsigned(value, -lag % 64)
            )

        return F.transform(
            hashes,
            lambda _, i: reduce(
                lambda a, b: a.bitwiseXOR(b),
                [rotate_hash(i, lag) for lag in range(window)],
            ),
        )

    def find_boundaries(hashes: Column) -> Column:
        split_points = F.filter(
            index_range(2, F.size(hashes) - 1),
            lambda i: hashes[i - 1] < F.least(hashes[i - 2], hashes[i]),
        )
        return F.concat(F.array(F.lit(0)), split_points, F.array(F.size(hashes)))

    def to_ranges(bounds: Column) -> Column:
        return F.transform(
            index_range(1, F.size(bounds)),
            lambda i: F.struct(bounds[i - 1].alias("start"), bounds[i].alias("end")),
        )

    return let(
        let(
            let(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_boundaries,
        ),
        to_ranges,
    )


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    # Avoid slice(): inside a lambda, it copies the whole array on every call.
    return F.transform(index_range(start, end), lambda i: lines[i])


def _chunk_content(lines: Column, chunk: Column) -> Column:
    return (
        F.concat_ws("\n", _slice_lines(lines, chunk["start"], chunk["end"]))
        .cast("binary")
        .alias("content")
    )


def _hashed_chunks(lines: Column, window: int) -> Column:
    def has_two_nonblank_lines(chunk: Column) -> Column:
        return (
            F.size(
                F.filter(
                    _slice_lines(lines, chunk["start"], chunk["end"]),
                    lambda line: line.rlike(WORD_PATTERN),
                )
            )
            >= 2
        )

    def with_hash(chunk: Column) -> Column:
        return F.struct(
            chunk.alias("chunk"), F.xxhash64(_chunk_content(lines, chunk)).alias("hash")
        )

    return F.transform(
        F.filter(split_line_chunks(lines, window), has_two_nonblank_lines), with_hash
    )


def _lines_outside_chunks(lines: Column, chunks: Column) -> Column:
    """Return the lines not covered by ``chunks``, which must be sorted."""
    starts = F.concat(F.array(F.lit(0)), chunks["end"])
    ends = F.concat(chunks["start"], F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(starts, ends, lambda start, end: _slice_lines(lines, start, end))
    )
