"""Word-level substring deduplication using super-k-mer partitioning.

Consecutive windows that share a minimiser form a super-k-mer, which is shuffled to that minimiser's bucket as one
string of words joined by single spaces. Each bucket unpacks and sorts its windows so that duplicates are adjacent.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from troyline.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    segment_indices,
    concat_ranges,
    find_run_bounds,
    split_words,
    find_window_starts,
    hash_words,
)
from troyline.llm.census import SHARD_BYTES
from troyline.llm.stretches import (
    HOT_KEY_THRESHOLD,
    SPANS_SCHEMA,
    RemovalResult,
    WindowConfig,
    find_duplicate_spans,
    remove_repeated_windows,
)

_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser: int = 12,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row: ``doc_id``, the
    ``text`` without the removed words and their trailing whitespace, ``n_words``, ``n_removed`` and the maximal
    removed ``spans`` as half-open word ranges. The result is exact; ``minimiser`` (in words), ``shard_bytes`` and
    ``crowd`` (the hot key threshold) only affect partitioning.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id, including duplicate rows,
    are not deduplicated against each other. Rows with a null id are kept but excluded from matching. Other columns
    are ignored, and empty input produces empty output.
    """

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        words = pc.split_pattern(bucket["content"].combine_chunks(), b" ")
        # A super-k-mer's trailing space produces one empty element, which must be excluded from every window.
        starts, counts = find_window_starts(
            lengths_to_bounds(words.value_lengths().to_numpy()), window + 1
        )
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        windows = (
            sliding_window_view(word_ids, window)[starts]
            .view(f"S{word_ids.itemsize * window}")
            .ravel()
        )
        order = np.argsort(windows)
        group_bounds = find_run_bounds(windows[order])
        return find_duplicate_spans(
            bucket,
            segment_indices(counts)[order],
            concat_ranges(0, counts)[order],
            group_bounds,
            window,
        )

    def find_spans(super_kmers: DataFrame) -> DataFrame:
        return (
            super_kmers.drop("destination")
            .groupBy("bucket")
            .applyInArrow(find_bucket_duplicates, SPANS_SCHEMA)
        )

    config = WindowConfig(
        _to_word_hashes, _serialize_words, window, minimiser, 1, crowd
    )
    return remove_repeated_windows(
        docs, config, shard_bytes, find_spans, _drop_removed_words, _RESULT_SCHEMA
    )


def _to_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_words(words), words.bounds


def _serialize_words(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Serialize each word with exactly one trailing space, and return the bytes and word bounds."""
    words = split_words(texts)
    data = words.data.copy()
    data[words.ends] = ord(" ")
    gap_starts = np.append(0, words.ends + 1)
    extra_whitespace = concat_ranges(
        gap_starts, np.append(words.starts, len(data)) - gap_starts
    )
    return np.delete(data, extra_whitespace).tobytes(), lengths_to_bounds(
        words.ends - words.starts + 1
    )


def _drop_removed_words(removal: RemovalResult) -> pa.Table:
    words = split_words(removal.rows["text"])
    text_ends = words.byte_bounds[1:] - 1
    removed_indices = np.flatnonzero(removal.removed)
    removed_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1],
        np.repeat(text_ends, removal.n_removed),
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(
            words.starts[removed_indices], removed_ends - words.starts[removed_indices]
        )
    ] = False
    keep_mask[text_ends] = False
    sizes = np.add.reduceat(keep_mask, words.byte_bounds[:-1], dtype=np.int32)
    return pa.table(
        {
            "doc_id": removal.rows["doc_id"],
            "text": to_binary_array(
                words.data[keep_mask], lengths_to_bounds(sizes)
            ).cast(pa.string()),
            "n_words": removal.n_units,
            "n_removed": removal.n_removed,
            "spans": removal.spans,
        }
    )
