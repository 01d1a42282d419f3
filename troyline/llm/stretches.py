"""Co-locate identical windows from different documents without shuffling each window individually.

A window is a fixed number of consecutive units (bytes or words). Its minimiser is the lowest hash among the shorter
n-grams inside it, so identical windows have the same minimiser, and adjacent windows usually share one.

1. Count the minimisers and filter out every window whose minimiser occurs only once.
2. Extract consecutive windows with the same destination (the shuffle key) as a single string, called a segment.
3. Partition the windows of a hot minimiser individually by content, since they would otherwise skew its bucket.
4. Deduplicate segments within each shard and then across shards, keeping the one from the earliest document.

The calling operator decides how to process the segments in a bucket. Positions are unit offsets into a whole shard,
whose rows are always sorted in the same order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troyline.llm.arrays import (
    flat_bytes,
    flatten_list_array,
    to_list_array,
    mix64,
    segment_indices,
    concat_ranges,
    rolling_hash,
    find_run_bounds,
    find_window_starts,
)
from troyline.llm.census import Census
from troyline.llm.frames import text_or_empty

SPANS_SCHEMA = "shard int, start bigint, end bigint"

# A minimiser that occurs more often than this is treated as a hot key.
HOT_KEY_THRESHOLD = 4096

_BUCKETS_PER_SHARD = 4
_MAX_WINDOWS = 512
# Sized so that a batch's window hashes fit in the CPU cache.
_WINDOWS_PER_BATCH = 15_000
_PER_WINDOW_SENTINEL = -2
_SEGMENTS_SCHEMA = "shard int, doc_id bigint, destination bigint, content binary, spans array<array<bigint>>"


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for windows of ``width`` units, with minimisers of ``anchor`` units.

    ``symbols`` maps texts to one integer per unit and the text bounds; ``packed`` serializes them to bytes and the
    unit bounds. Minimisers that first occur in the same ``block`` units of a shard share a destination. ``crowd`` is
    the hot key threshold.
    """

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    packed: Callable[[pa.Array], tuple[bytes, np.ndarray]]
    width: int
    anchor: int
    block: int
    crowd: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor < self.width:
            raise ValueError(
                f"a minimiser must be shorter than the window of {self.width}, not {self.anchor}"
            )


class RemovalResult(NamedTuple):
    """A shard's rows and removal mask, with each row's unit count, removed count and maximal removed spans."""

    rows: pa.RecordBatch
    removed: np.ndarray
    n_units: np.ndarray
    n_removed: np.ndarray
    spans: pa.Array


def remove_repeated_windows(
    docs: DataFrame,
    config: WindowConfig,
    shard_bytes: int,
    find_spans: Callable[[DataFrame], DataFrame],
    rewrite: Callable[[RemovalResult], pa.Table],
    schema: str,
) -> DataFrame:
    """Find duplicate spans with ``find_spans``, then ``rewrite`` each shard into ``schema`` to remove them.

    ``find_spans`` maps distinct segments to ``SPANS_SCHEMA`` rows. Its input has ``bucket``, ``destination``,
    ``content``, and the ``shard``, ``doc_id`` and ``spans`` of the earliest document with that content. Identical
    windows have the same destination, whose rows share a partition and a bucket. Texts are shuffled once, by shard.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    census = Census.sized_for(texts, F.octet_length("text"), shard_bytes)
    shards = texts.withColumn("shard", census.shard_of("doc_id", "text"))

    def extract_minimisers(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        symbols, bounds = config.symbols(_sort_by_doc_id(rows).drop_null()["text"])
        hashes, starts, _ = _find_minimiser_runs(symbols, bounds, config)
        return hashes, starts // config.block

    def segment_shard(key: tuple, rows: pa.Table, key_stats: pa.Table) -> pa.Table:
        return _extract_segments(
            key[0], _sort_by_doc_id(rows).drop_null(), config, census, key_stats
        )

    def remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
        return rewrite(_build_removal_result(_sort_by_doc_id(rows), spans, config))

    key_stats = census.repeated_keys(shards, extract_minimisers)
    segments = (
        shards.groupBy("shard")
        .cogroup(key_stats.groupBy("shard"))
        .applyInArrow(segment_shard, _SEGMENTS_SCHEMA)
    )
    shuffle_key = F.when(
        F.col("destination") == _PER_WINDOW_SENTINEL, F.xxhash64("content")
    ).otherwise(F.col("destination"))
    segments = segments.withColumn("destination", shuffle_key).repartition(
        "destination"
    )
    # Rows with null content are already known to be duplicates.
    min_doc_id = F.min(F.when(F.col("content").isNotNull(), F.col("doc_id")))
    segments = segments.withColumn(
        "is_first",
        min_doc_id.over(Window.partitionBy("destination", "content")).eqNullSafe(
            F.col("doc_id")
        ),
    )
    bucket = F.pmod(
        F.xxhash64("destination"), F.lit(census.shards * _BUCKETS_PER_SHARD)
    ).alias("bucket")
    matched_spans = find_spans(
        segments.filter("is_first").select(
            bucket, "destination", "content", "shard", "doc_id", "spans"
        )
    )
    duplicates = segments.filter(~F.col("is_first")).select(
        "shard", F.explode_outer("spans").alias("span")
    )
    spans = matched_spans.union(
        duplicates.select("shard", F.col("span")[0], F.col("span")[1])
    )
    return (
        shards.groupBy("shard")
        .cogroup(spans.groupBy("shard"))
        .applyInArrow(remove_spans, schema)
    )


def filter_candidate_segments(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the segments whose ``text`` may share a ``width``-byte window with another, with no false negatives.

    All rows of each ``destination`` must be present and contiguous. As a corpus grows, more of its minimisers repeat
    by chance even though the surrounding windows differ.
    """
    group_sizes = np.diff(find_run_bounds(segments["destination"].to_numpy()))
    segments = segments.filter(np.repeat(group_sizes > 1, group_sizes))
    if not len(segments):
        return segments
    data, bounds = flat_bytes(segments["text"])
    starts, counts = find_window_starts(bounds, width)
    # Each key packs the window hash into the high bits and the segment index into the low bits.
    bits = len(segments).bit_length()
    keys = np.sort(
        mix64(rolling_hash(data, width)[starts]) >> bits << bits
        | segment_indices(counts).view(np.uint64)
    )
    hashes = keys >> bits
    segment_ids = (keys & 2**bits - 1).view(np.int64)
    pairs = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (segment_ids[1:] != segment_ids[:-1])
    )
    is_candidate = np.zeros(len(segments), bool)
    is_candidate[segment_ids[pairs]] = is_candidate[segment_ids[pairs + 1]] = True
    return segments.filter(is_candidate)


def find_duplicate_spans(
    segments: pa.Table,
    segment_ids: np.ndarray,
    offsets: np.ndarray,
    group_bounds: np.ndarray,
    width: int,
) -> pa.Table:
    """Return ``SPANS_SCHEMA`` rows for the windows that also occur in an earlier document.

    ``segment_ids`` and ``offsets`` locate each window. Identical windows must be adjacent, in groups delimited by
    ``group_bounds``.
    """
    doc_ids = segments["doc_id"].to_numpy()[segment_ids]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
    positions = np.sort(
        segment_ids[is_duplicate].astype(np.int64) << 32 | offsets[is_duplicate]
    )
    run_bounds = find_run_bounds(positions - np.arange(len(positions)))
    run_segment_ids, run_offsets = np.divmod(positions[run_bounds[:-1]], 2**32)
    occurrences = segments["spans"].take(run_segment_ids).combine_chunks()
    run_ids = segment_indices(occurrences.value_lengths().to_numpy())
    starts = flatten_list_array(occurrences.flatten())[0][::2] + run_offsets[run_ids]
    ends = starts + np.diff(run_bounds)[run_ids] + width - 1
    return pa.table(
        {
            "shard": segments["shard"].take(run_segment_ids[run_ids]),
            "start": starts,
            "end": ends,
        }
    )


def _sort_by_doc_id(rows: pa.Table) -> pa.RecordBatch:
    """Sort a shard's rows by ``doc_id``. Null ids sort last, so dropping them doesn't shift any position."""
    sorted_rows = rows.select(["doc_id", "text"]).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    return sorted_rows.combine_chunks().to_batches()[0]


def _compute_minimisers(symbols: np.ndarray, config: WindowConfig) -> np.ndarray:
    min_hashes = rolling_hash(symbols, config.anchor)
    covered = 1
    while step := min(covered, config.width - config.anchor + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_minimiser_runs(
    symbols: np.ndarray, bounds: np.ndarray, config: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return the minimiser, start and exclusive end of each maximal run of windows that share a minimiser."""
    batch_length = _WINDOWS_PER_BATCH + config.width - 1
    batch_starts = range(0, len(symbols) + 1, _WINDOWS_PER_BATCH)
    minimisers = np.concatenate(
        [
            _compute_minimisers(symbols[start : start + batch_length], config)
            for start in batch_starts
        ]
    )
    # Set the low bit of every minimiser so that 0 can mark windows that cross a text boundary.
    minimisers |= 1
    cross_boundary = concat_ranges(
        bounds[1:] - config.width + 1, np.full(len(bounds) - 1, config.width - 1)
    )
    minimisers[
        cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(minimisers))]
    ] = 0
    run_bounds = find_run_bounds(minimisers)
    hashes = minimisers[run_bounds[:-1]]
    return hashes[hashes > 0], run_bounds[:-1][hashes > 0], run_bounds[1:][hashes > 0]


def _extract_segments(
    shard: pa.Scalar,
    rows: pa.RecordBatch,
    config: WindowConfig,
    census: Census,
    key_stats: pa.Table,
) -> pa.Table:
    """Extract a shard's distinct segments, using the global minimiser counts and origins in ``key_stats``."""
    symbols, bounds = config.symbols(rows["text"])
    hashes, run_starts, run_ends = _find_minimiser_runs(symbols, bounds, config)
    totals, origins = census.look_up(hashes, key_stats, "totals", "origins")
    destinations = np.where(totals > config.crowd, _PER_WINDOW_SENTINEL, origins)

    # Within each text, merge adjacent runs that have the same destination.
    merged_bounds = find_run_bounds(
        destinations, np.searchsorted(bounds, run_starts, "right")
    )
    is_repeated = totals[merged_bounds[:-1]] > 1
    first_run = merged_bounds[:-1][is_repeated]
    last_run = merged_bounds[1:][is_repeated] - 1

    # Split each merged run into segments of one or more windows. Consecutive segments overlap by width - 1 units.
    step = np.where(destinations[first_run] == _PER_WINDOW_SENTINEL, 1, _MAX_WINDOWS)
    segment_counts = (run_ends[last_run] - run_starts[first_run] + step - 1) // step
    run_ids = segment_indices(segment_counts)
    starts = (
        run_starts[first_run][run_ids]
        + concat_ranges(0, segment_counts) * step[run_ids]
    )
    ends = (
        np.minimum(starts + step[run_ids], run_ends[last_run][run_ids])
        + config.width
        - 1
    )
    doc_ids = rows["doc_id"].to_numpy()[np.searchsorted(bounds, starts, "right") - 1]

    # Dictionary-encode segments by content, in order of first appearance and therefore of doc_id.
    data, unit_bounds = config.packed(rows["text"])
    content_to_id: dict[bytes, int] = {}
    byte_ranges = zip(unit_bounds[starts].data, unit_bounds[ends].data)
    content_ids = np.fromiter(
        (
            content_to_id.setdefault(data[start:end], len(content_to_id))
            for start, end in byte_ranges
        ),
        np.int64,
    )
    segments = _deduplicate_segments(
        list(content_to_id),
        content_ids,
        doc_ids,
        destinations[first_run][run_ids],
        starts,
        ends,
    )
    return segments.add_column(0, "shard", pa.repeat(shard, len(segments)))


def _deduplicate_segments(
    contents: list[bytes],
    content_ids: np.ndarray,
    doc_ids: np.ndarray,
    destinations: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Return one row per content with its spans in the earliest document, plus null-content rows for duplicates."""
    first_indices = np.unique(content_ids, return_index=True)[1]
    is_duplicate = doc_ids > doc_ids[first_indices][content_ids]
    original_indices = np.flatnonzero(~is_duplicate)[
        np.argsort(content_ids[~is_duplicate], kind="stable")
    ]
    originals = {
        "doc_id": doc_ids[first_indices],
        "destination": destinations[first_indices],
        "content": pa.array(contents, pa.binary()),
        "spans": to_list_array(
            _to_pair_array(
                np.column_stack(
                    [starts[original_indices], ends[original_indices]]
                ).ravel()
            ),
            find_run_bounds(content_ids[original_indices]),
        ),
    }
    duplicate_mask = _span_coverage_mask(
        starts[is_duplicate], ends[is_duplicate], ends.max(initial=0) + 1
    )
    span_bounds = np.flatnonzero(np.diff(duplicate_mask, prepend=False))
    n_spans = len(span_bounds) // 2
    duplicates = {
        "doc_id": doc_ids[np.searchsorted(starts, span_bounds[::2])],
        "destination": span_bounds[::2],
        "content": pa.nulls(n_spans, pa.binary()),
        "spans": to_list_array(_to_pair_array(span_bounds), np.arange(n_spans + 1)),
    }
    return pa.concat_tables(
        [pa.table(originals), pa.table(duplicates)]
    ).combine_chunks()


def _to_pair_array(values: np.ndarray) -> pa.Array:
    return to_list_array(values, np.arange(0, len(values) + 1, 2))


def _span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _build_removal_result(
    rows: pa.RecordBatch, spans: pa.Table, config: WindowConfig
) -> RemovalResult:
    bounds = config.symbols(rows["text"])[1]
    is_removed = _span_coverage_mask(
        spans["start"].to_numpy(), spans["end"].to_numpy(), bounds[-1]
    )
    split_points = np.union1d(find_run_bounds(is_removed), bounds)
    starts = split_points[:-1][is_removed[split_points[:-1]]]
    ends = split_points[1:][is_removed[split_points[:-1]]]
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    row_spans = pa.StructArray.from_arrays(
        [starts - bounds[row_indices], ends - bounds[row_indices]], ["start", "end"]
    )
    n_removed = np.bincount(row_indices, ends - starts, len(rows)).astype(np.int64)
    return RemovalResult(
        rows,
        is_removed,
        np.diff(bounds),
        n_removed,
        to_list_array(row_spans, np.searchsorted(starts, bounds)),
    )
