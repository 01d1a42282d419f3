"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Spark computes a histogram of piece lengths, which is used to build a packing plan for the whole corpus. Each piece
is then assigned to a sequence by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    segment_indices,
    concat_ranges,
    split_batches,
)
from troyline.llm.fill_plan import PackingPattern, plan_sequences
from troyline.llm.frames import (
    nest_row,
    materialize,
    text_or_empty,
    unnest_row,
    with_rank,
)
from troyline.llm.tokenizer import Tokenizer

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "size",
    "from_rank",
    "to_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. Each output row has ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields only
    ``eos_token_id``. Every row is tokenized regardless of its id, including duplicates. Other columns are ignored,
    and empty input returns no rows.
    """
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**22):
            ids, bounds = tokenizer.encode(batch["text"])
            n_tokens = np.diff(bounds) + 1
            n_pieces = (n_tokens + capacity - 1) // capacity
            row_idx = segment_indices(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[row_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], eos_token_id).astype("<u4"),
                        lengths_to_bounds(lengths),
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``pieces`` contiguously into sequences of up to ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; a null or out-of-range length raises
    ``ValueError``. Pieces of equal length are ordered by a hash of id and piece, and each duplicate row gets its own
    position. The two columns overwrite any of the same name, and empty input returns no rows.
    """
    pieces = materialize(nest_row(pieces, "doc_id", "piece", "length"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    # Safe to collect: there is at most one count per length, and the plan has only a few patterns per length.
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_sequences(counts, capacity))
    )

    rank, length = F.col("rank"), F.col("length")
    join_condition = (
        (length == F.col("size"))
        & (rank >= F.col("from_rank"))
        & (rank < F.col("to_rank"))
    )
    assigned = with_rank(pieces, "length", ["doc_id", "piece"]).join(
        F.broadcast(placements), join_condition
    )
    relative_rank = rank - F.col("from_rank")
    per_sequence = F.col("per_sequence")
    return unnest_row(
        assigned,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_rank, per_sequence),
        offset=F.col("first_offset") + relative_rank % per_sequence * length,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    columns = [
        ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ]
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table from rank ranges to sequence positions, with one row per pattern and piece length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, count in patterns:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * count,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        first_sequence += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )
