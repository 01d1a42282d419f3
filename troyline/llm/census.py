"""Count hashed keys across a corpus without creating one Spark row per key.

Documents are hash-partitioned into shards of a fixed target size. Each shard pre-aggregates its keys and emits one
array per bucket; each bucket sums the partial counts and returns only keys that occur more than once. Even a hot key
contributes just one entry per shard to its bucket. Keys with colliding hashes are counted together, so totals may be
overestimated but never underestimated.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.llm.arrays import (
    flatten_list_array,
    to_list_array,
    mix64,
    segment_indices,
    find_run_bounds,
)

# Bytes of text per shard. A task needs about 40x this much memory; larger shards produce fewer, larger rows.
SHARD_BYTES = 2**21

_SHARDS_PER_BUCKET = 4
_UNIQUE_CODE_DEFAULTS = {"totals": 1, "origins": -1}
_PARTIAL_COUNTS_SCHEMA = (
    "shard int, bucket int, codes array<int>, counts array<int>, places array<smallint>"
)
_GLOBAL_COUNTS_SCHEMA = "shard int, bucket int, codes array<int>, totals array<bigint>, origins array<bigint>"


@dataclass(frozen=True)
class Census:
    """Distributed key frequency counter over ``shards`` shards."""

    shards: int

    @classmethod
    def sized_for(cls, rows: DataFrame, n_bytes: Column, shard_bytes: int) -> "Census":
        """Create a counter with about ``shard_bytes`` per shard. Every row adds a fixed overhead, even if empty."""
        total_bytes = rows.agg(F.sum(n_bytes + 64)).first()[0] or 0
        return cls(total_bytes // shard_bytes + 1)

    def shard_of(self, *columns: str) -> Column:
        """Assign each row to a shard by hashing ``columns``."""
        return F.pmod(F.hash(*columns), F.lit(self.shards)).alias("shard")

    def repeated_keys(
        self,
        rows: DataFrame,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return, for each ``shard`` of ``rows``, the global counts of its keys that repeat anywhere in the corpus.

        ``extract_keys`` returns a shard's key hashes and their positions. Only the low 16 bits of a position are kept.
        """

        def count_shard(group_key: tuple, table: pa.Table) -> pa.Table:
            return self._counts(group_key[0], *extract_keys(table))

        partial_counts = rows.groupBy("shard").applyInArrow(
            count_shard, _PARTIAL_COUNTS_SCHEMA
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_bucket_counts, _GLOBAL_COUNTS_SCHEMA
        )

    def look_up(
        self, hashes: np.ndarray, global_counts: pa.Table, *fields: str
    ) -> list[np.ndarray]:
        """Look up each key's ``totals`` or ``origins`` in the global counts returned for a shard.

        An origin encodes the shard and position of the key's first occurrence.
        """
        codes, lengths = flatten_list_array(global_counts["codes"])
        addresses = np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64) << 32, lengths
        ) | codes.view(np.uint32)
        indices = (
            pc.index_in(self._addresses(hashes), value_set=pa.array(addresses))
            .fill_null(len(addresses))
            .to_numpy()
        )
        return [
            np.append(
                flatten_list_array(global_counts[field])[0],
                _UNIQUE_CODE_DEFAULTS[field],
            )[indices]
            for field in fields
        ]

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each key's bucket into the high 32 bits and its hash code within the bucket into the low 32 bits."""
        hashes = mix64(hashes)
        return (hashes >> 32) % (
            self.shards // _SHARDS_PER_BUCKET + 1
        ) << 32 | hashes & 0xFFFFFFFF

    def _counts(
        self, shard: pa.Scalar, hashes: np.ndarray, positions: np.ndarray
    ) -> pa.Table:
        """Return one row per bucket with the shard's distinct hash codes, their counts and minimum positions."""
        addresses = self._addresses(hashes)
        order = np.argsort(addresses)
        run_bounds = find_run_bounds(addresses[order])
        distinct_addresses = addresses[order[run_bounds[:-1]]]
        bucket_bounds = find_run_bounds(distinct_addresses >> 32)
        return pa.table(
            {
                "shard": pa.repeat(shard, len(bucket_bounds) - 1),
                "bucket": (distinct_addresses[bucket_bounds[:-1]] >> 32).astype(
                    np.int32
                ),
                "codes": to_list_array(
                    distinct_addresses.astype(np.int32), bucket_bounds
                ),
                "counts": to_list_array(
                    np.diff(run_bounds).astype(np.int32), bucket_bounds
                ),
                "places": to_list_array(
                    np.minimum.reduceat(positions[order], run_bounds[:-1]).astype(
                        np.int16
                    ),
                    bucket_bounds,
                ),
            }
        )


def _aggregate_bucket_counts(counts: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts by hash code and return each shard's row filtered to the repeated codes."""
    codes, lengths = flatten_list_array(counts["codes"])
    row_idx = segment_indices(lengths)
    shards = counts["shard"].to_numpy().astype(np.int64)
    global_positions = shards[row_idx] << 16 | flatten_list_array(counts["places"])[
        0
    ].view(np.uint16)
    order = np.argsort(codes)
    run_bounds = find_run_bounds(codes[order])
    totals = np.add.reduceat(
        flatten_list_array(counts["counts"])[0][order], run_bounds[:-1], dtype=np.int64
    )
    origins = np.minimum.reduceat(global_positions[order], run_bounds[:-1])
    key_idx = np.empty_like(order)
    key_idx[order] = segment_indices(np.diff(run_bounds))
    repeated_idx = np.flatnonzero(totals[key_idx] > 1)
    row_bounds = find_run_bounds(row_idx[repeated_idx])
    selected_rows = row_idx[repeated_idx[row_bounds[:-1]]]
    return pa.table(
        {
            "shard": counts["shard"].take(selected_rows),
            "bucket": counts["bucket"].take(selected_rows),
            "codes": to_list_array(codes[repeated_idx], row_bounds),
            "totals": to_list_array(totals[key_idx[repeated_idx]], row_bounds),
            "origins": to_list_array(origins[key_idx[repeated_idx]], row_bounds),
        }
    )
