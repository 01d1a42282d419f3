"""Byte-level substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Each task computes one BWT per bucket over its shard of candidate segments, and shuffles the BWTs instead of the text.
Each bucket merges the BWTs of all shards by interleave refinement, which yields the longest common prefix (LCP) of
adjacent suffixes. An interval of suffixes with a long enough LCP corresponds to one repeated substring.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from troyline.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    find_run_bounds,
    split_batches,
)
from troyline.llm.bwt import compute_lf_mapping, locate_suffixes, merge, compute_bwts
from troyline.llm.census import SHARD_BYTES
from troyline.llm.stretches import (
    HOT_KEY_THRESHOLD,
    SPANS_SCHEMA,
    RemovalResult,
    WindowConfig,
    find_duplicate_spans,
    remove_repeated_windows,
    filter_candidate_segments,
)

# Duplicate passages are shuffled in segments of about this many bytes, which keeps the overlap overhead low.
_BLOCK_SIZE = 256
_BATCH_BYTES = 2**17
_SOURCE_COLUMNS = ("shard", "doc_id", "spans")
_BWT_SCHEMA = "bucket bigint, bwt binary, shard array<int>, doc_id array<bigint>, spans array<array<array<bigint>>>"
_RESULT_SCHEMA = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    anchor: int = 32,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes (removal may split a character), ``n_bytes``,
    ``n_removed`` and the maximal removed ``spans`` as half-open byte ranges. The result is exact; ``anchor`` (the
    minimiser length), ``shard_bytes`` and ``crowd`` (the hot key threshold) only affect partitioning.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id, including duplicate rows,
    are not deduplicated against each other. Rows with a null id are kept but excluded from matching. Other columns
    are ignored, and empty input produces empty output.
    """

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        bwt, bounds = flat_bytes(bucket["bwt"].combine_chunks())
        lf_mapping = compute_lf_mapping(bwt, bounds)
        interleave, lcp = merge(bwt, lf_mapping, length)
        matches_previous = np.append(lcp >= length, False)
        matched_ranks = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        interval_bounds = np.append(
            np.flatnonzero(~matches_previous[matched_ranks]), len(matched_ranks)
        )
        segment_ids, offsets = (
            values[interleave[matched_ranks]]
            for values in locate_suffixes(bwt, lf_mapping)
        )
        sources = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in _SOURCE_COLUMNS}
        )
        return find_duplicate_spans(
            sources, segment_ids, offsets, interval_bounds, length
        )

    def find_spans(segments: DataFrame) -> DataFrame:
        sorted_segments = segments.withColumnRenamed(
            "content", "text"
        ).sortWithinPartitions("bucket", "destination")
        bwts = sorted_segments.mapInArrow(
            lambda batches: _compute_shard_bwts(batches, length), _BWT_SCHEMA
        )
        return bwts.groupBy("bucket").applyInArrow(find_bucket_duplicates, SPANS_SCHEMA)

    config = WindowConfig(
        flat_bytes, _serialize_bytes, length, anchor, _BLOCK_SIZE, crowd
    )
    return remove_repeated_windows(
        docs, config, shard_bytes, find_spans, _drop_removed_bytes, _RESULT_SCHEMA
    )


def _serialize_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    data, _ = flat_bytes(texts)
    return data.tobytes(), np.arange(len(data) + 1)


def _batch_by_destination(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted segments in small batches without splitting a destination across batches."""
    pending = []
    for batch in split_batches(batches, _BATCH_BYTES):
        if last_group_start := find_run_bounds(batch["destination"].to_numpy())[-2]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _compute_shard_bwts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    candidates = (
        filter_candidate_segments(batch, length)
        for batch in _batch_by_destination(batches)
    )
    for batch in split_batches(candidates, _BATCH_BYTES):
        bucket_bounds = find_run_bounds(batch["bucket"].to_numpy())
        bwt = to_binary_array(*compute_bwts(*flat_bytes(batch["text"]), bucket_bounds))
        sources = {
            name: to_list_array(batch[name], bucket_bounds) for name in _SOURCE_COLUMNS
        }
        yield pa.record_batch(
            {"bucket": batch["bucket"].take(bucket_bounds[:-1]), "bwt": bwt, **sources}
        )


def _drop_removed_bytes(removal: RemovalResult) -> pa.Table:
    data, _ = flat_bytes(removal.rows["text"])
    return pa.table(
        {
            "doc_id": removal.rows["doc_id"],
            "kept": to_binary_array(
                data[~removal.removed],
                lengths_to_bounds(removal.n_units - removal.n_removed),
            ),
            "n_bytes": removal.n_units,
            "n_removed": removal.n_removed,
            "spans": removal.spans,
        }
    )
