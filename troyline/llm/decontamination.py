"""Detect benchmark contamination in training documents, even when an item's passages were reordered or edited.

Tokens are lowercased alphanumeric runs, and a seed is an n-gram of ``min_match`` tokens. Documents and benchmark
items are joined on their seeds. Candidate pairs whose shared seeds could meet the coverage threshold are verified
with greedy string tiling. Only a size-bounded Bloom filter is broadcast, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.llm.arrays import (
    to_list_array,
    mix64,
    segment_indices,
    rolling_hash,
    find_run_bounds,
    split_batches,
    split_words,
    find_window_starts,
    hash_words,
)
from troyline.llm.frames import (
    ROW_KEY_TYPE,
    nest_row,
    row_key,
    materialize,
    text_or_empty,
    unnest_row,
)
from troyline.llm.tiling import Tile, greedy_string_tiling

_TOKEN_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# The Bloom filter uses 64-bit cells, up to 64 MB in total. A seed sets the bits indexed by its hash at these shifts.
_MOST_CELLS = 2**23
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)
# Seeds found in more items than this are treated as template text, such as an instruction prefixed to every question.
_TEMPLATE_ITEM_THRESHOLD = 16

_KEY_SCHEMA = f"key {ROW_KEY_TYPE}"
_TILE_TYPE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_TILES_SCHEMA = f"{_KEY_SCHEMA}, item_id bigint, n_tokens bigint, tiles array<struct<item_start int, doc_start int, length int>>"


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage_pct: int = 50,
) -> DataFrame:
    """Add a ``leaks`` column listing benchmark items with at least ``min_coverage_pct`` percent token coverage.

    ``benchmark`` must have ``item_id`` and ``text``. Each leak contains ``coverage`` (a fraction), ``item_id`` and
    the matching ``tiles``. Leaks are sorted by coverage, then by id, both descending. Tiles never overlap and span at
    least ``min_match`` tokens, so shorter items are never reported.

    Null text is treated as empty on both sides, and long texts are not truncated. Each row is evaluated on its own
    text, regardless of its id or any duplicates; duplicate items count once. An existing ``leaks`` column is replaced.
    Empty ``docs`` yields no rows, and an empty benchmark yields no leaks.
    """
    leaks = _find_leaks(docs, benchmark, min_match, min_coverage_pct)
    sorted_leaks = F.sort_array(
        F.collect_list(F.struct("coverage", "item_id", "tiles")), asc=False
    ).alias("leaks")
    joined = nest_row(docs, row_key().alias("key")).join(
        leaks.groupBy("key").agg(sorted_leaks), "key", "left"
    )
    return unnest_row(joined, leaks=F.coalesce("leaks", F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage_pct: int = 50,
) -> DataFrame:
    """Drop documents in which ``with_leaks`` finds a leak, leaving the other rows unchanged."""
    contaminated_keys = materialize(
        _find_leaks(docs, benchmark, min_match, min_coverage_pct).select("key")
    )
    return unnest_row(
        nest_row(docs, row_key().alias("key")).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage_pct: int
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage_pct <= 100:
        raise ValueError(
            f"tiles of {min_match} tokens can't be held against a coverage of {min_coverage_pct}%"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty()
    ).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    seeds = materialize(_build_seed_index(items, min_match))
    candidate_docs = materialize(_prefilter_documents(docs, seeds, min_match))

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_columns = (_tokens(batch[name]) for name in ("item_text", "text"))
            pairs = zip(
                *(np.split(tokens, bounds[1:-1]) for tokens, bounds in token_columns)
            )
            tiles = pa.array(
                [greedy_string_tiling(item, doc, min_match) for item, doc in pairs],
                pa.list_(_TILE_TYPE),
            )
            yield batch.select(["key", "item_id", "n_tokens"]).append_column(
                "tiles", tiles
            )

    pairs = _find_candidate_pairs(candidate_docs, seeds, min_coverage_pct).join(
        items.withColumnRenamed("text", "item_text"), "item"
    )
    tiled = pairs.join(candidate_docs.drop("seeds"), "key").mapInArrow(
        compute_tiles, _TILES_SCHEMA
    )
    n_covered = F.aggregate(
        "tiles.length", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    return tiled.filter(
        _meets_coverage_threshold(n_covered, min_coverage_pct)
    ).withColumn("coverage", n_covered / F.col("n_tokens"))


def _meets_coverage_threshold(tokens: Column, min_coverage_pct: int) -> Column:
    return 100 * tokens.cast("bigint") >= min_coverage_pct * F.col("n_tokens")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise ``texts`` and return a 64-bit hash per token, along with the token bounds of each text."""
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        _TOKEN_BYTE_MASK,
    )
    return hash_words(words), words.bounds


def _compute_seed_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, ...]:
    """Return each seed's hash, text index and offset in the flattened tokens, plus the token bounds of each text."""
    tokens, bounds = _tokens(texts)
    starts, counts = find_window_starts(bounds, ngram_size)
    return (
        mix64(rolling_hash(tokens, ngram_size)[starts]).view(np.int64),
        segment_indices(counts),
        starts,
        bounds,
    )


def _build_seed_index(items: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per ``item`` and distinct ``seed``, with the token positions it covers in ``places``."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            seeds, row_idx, starts, bounds = _compute_seed_hashes(
                batch["text"], ngram_size
            )
            item_columns = {
                "item": batch["item"].take(row_idx),
                "n_tokens": np.diff(bounds)[row_idx],
            }
            yield pa.record_batch(
                item_columns | {"seed": seeds, "start": starts - bounds[row_idx]}
            )

    seeds = items.mapInArrow(
        extract_seeds, "item bigint, n_tokens bigint, seed bigint, start bigint"
    )
    positions = _collect_distinct_positions(
        F.sequence("start", F.col("start") + ngram_size - 1)
    )
    return seeds.groupBy("item", "n_tokens", "seed").agg(positions.alias("places"))


def _collect_distinct_positions(places: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(places)))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    cells = np.zeros(min(8 << seeds.count().bit_length(), _MOST_CELLS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    cell_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _prefilter_documents(
    docs: DataFrame, item_seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Use a Bloom filter to select the distinct documents that may share ``seeds`` with a benchmark item."""
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            seeds, row_idx, *_ = _compute_seed_hashes(batch["text"], ngram_size)
            for shift in _BLOOM_BIT_SHIFTS:
                is_set = (
                    bloom.value[seeds & len(bloom.value) - 1] >> (seeds >> shift & 63)
                    & 1
                    == 1
                )
                seeds, row_idx = seeds[is_set], row_idx[is_set]
            bounds = find_run_bounds(row_idx)
            yield batch.take(row_idx[bounds[:-1]]).append_column(
                "seeds", to_list_array(seeds, bounds)
            )

    texts = docs.select(row_key().alias("key"), text_or_empty())
    return texts.mapInArrow(
        apply_bloom_filter, f"{_KEY_SCHEMA}, text string, seeds array<bigint>"
    ).dropDuplicates(["key"])


def _find_candidate_pairs(
    candidate_docs: DataFrame, seeds: DataFrame, min_coverage_pct: int
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could meet the coverage threshold.

    Joining on template seeds would pair every item that uses a template with every document that contains it. If these
    seeds can't meet an item's threshold alone, they are excluded from the join, and their coverage is instead added
    to the pairs matched by other seeds.
    """
    template_seeds = (
        seeds.groupBy("seed").count().filter(F.col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    flagged_seeds = seeds.join(template_seeds, "seed", "left").withColumn(
        "is_template", F.col("count").isNotNull()
    )
    template_coverage = (
        flagged_seeds.filter("is_template")
        .groupBy("item", "n_tokens")
        .agg(F.size(_collect_distinct_positions("places")).alias("granted"))
    )
    join_seeds = flagged_seeds.join(
        template_coverage.filter(
            ~_meets_coverage_threshold(F.col("granted"), min_coverage_pct)
        ),
        ["item", "n_tokens"],
        "left",
    )
    join_seeds = join_seeds.filter(
        ~F.col("is_template") | F.col("granted").isNull()
    ).fillna({"granted": 0})

    shared_seeds = candidate_docs.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    ).join(join_seeds, "seed")
    pair_coverage = shared_seeds.groupBy("key", "item", "n_tokens", "granted").agg(
        F.size(_collect_distinct_positions("places")).alias("covered")
    )
    return pair_coverage.filter(
        _meets_coverage_threshold(F.col("covered") + F.col("granted"), min_coverage_pct)
    ).select("key", "item", "n_tokens")
